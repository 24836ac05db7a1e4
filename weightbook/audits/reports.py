"""Persist extraction audits as data lake tables. Each function returns the full table after the upsert."""

from pyspark.sql import DataFrame

from weightbook.audits import extraction
from weightbook.operators.pages import PAGE_KEY, with_run_date
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.sinks.folders import by_month, upsert_table


def store_ingest_counts(
    runs: DataFrame, responses: DataFrame, lake_path: str
) -> DataFrame:
    """Upsert the counts for the given runs into ``lake_path/ingest_counts``."""
    return upsert_table(
        extraction.compute_ingest_counts(runs, responses),
        f"{lake_path}/ingest_counts",
        ["run_id"],
        by_month(),
    )


def store_parse_failures(responses: DataFrame, lake_path: str) -> DataFrame:
    """Update the reject table ``lake/parse_failures`` for these pages."""
    return upsert_table(
        extraction.find_parse_failures(responses),
        f"{lake_path}/parse_failures",
        PAGE_KEY,
        by_month("fetched_at"),
    )


def store_retry_plan(
    runs: DataFrame, responses: DataFrame, lake_path: str
) -> DataFrame:
    """Upsert the plan into ``lake_path/retry_plan``. An index-day is removed once one of its runs is complete."""
    plan = extraction.build_retry_plan(runs, responses)
    return upsert_table(
        plan,
        f"{lake_path}/retry_plan",
        INDEX_DAY_KEY,
        by_month(),
        scope=with_run_date(runs),
    )
