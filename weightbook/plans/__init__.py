"""Batch jobs that write data: extract, trigger, refine, recovery and maintenance. All are safe to rerun."""
