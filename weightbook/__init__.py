"""Collect, refine and analyse the daily composition of stock indices on Apache Spark."""

__version__ = "0.1.0"
