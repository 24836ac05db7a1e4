"""Queries that run the paginated source against the tables in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weightbook.scratch import new_scratch_path
from weightbook.sources import paged
from weightbook.sources.tables import InputTables


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL for every page of every collected index."""
    return paged.build_page_requests(InputTables(spark, data_dir).feeds)


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every run's page requests, replaying logged responses instead of calling the service."""
    tables = InputTables(spark, data_dir)
    fetch = partial(paged.fetch_from_log, responses=tables.responses)
    pages_df = paged.collect_pages(
        tables.feeds,
        tables.runs,
        fetch,
        new_scratch_path(spark, "pages"),
        all_pages=True,
    )
    return pages_df.drop("truncated")
