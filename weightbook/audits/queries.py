"""Entry points that run the audits on the tables in ``data_dir``. Persisted audits write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from weightbook.audits import deliveries, extraction, history, reports
from weightbook.operators.refinement import refine, refine_range
from weightbook.operators.succession import get_snapshots_with_calendar
from weightbook.scratch import new_scratch_path
from weightbook.sources.tables import InputTables


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract run's stop reason and its counts of read items, deduplicated rows and unread items."""
    tables = InputTables(spark, data_dir)
    return reports.store_ingest_counts(
        tables.runs, tables.responses, new_scratch_path(spark, "audit")
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities and weights that failed to parse and were coerced to zero."""
    rejects = reports.store_parse_failures(
        InputTables(spark, data_dir).responses, new_scratch_path(spark, "audit")
    )
    return rejects.drop("fetched_at")


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index-days to retry because they have no complete run."""
    tables = InputTables(spark, data_dir)
    return reports.store_retry_plan(
        tables.runs, tables.responses, new_scratch_path(spark, "audit")
    )


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items dropped by deduplication, each with the position of the retained item."""
    return extraction.find_dropped_duplicates(InputTables(spark, data_dir).responses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of API response items per day."""
    return extraction.profile_schema_drift(InputTables(spark, data_dir).responses)


def event_listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's notification counts and whether it still exists."""
    tables = InputTables(spark, data_dir)
    return deliveries.reconcile_notifications(tables.events, tables.listing)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long after 03:00 each day's first data files arrived."""
    return deliveries.compute_arrival_lateness(InputTables(spark, data_dir).listing)


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a collected index has no snapshot."""
    tables = InputTables(spark, data_dir)
    return deliveries.find_snapshot_gaps(tables.feeds, tables.raw)


def portfolio_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's current portfolio file as of 10:00 on each day."""
    return deliveries.get_point_in_time_portfolios(InputTables(spark, data_dir).raw)


def stale_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight deltas invalidated by a late or redelivered file for the previous day."""
    return history.find_stale_deltas(InputTables(spark, data_dir).raw)


def delta_null_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reasons for null weight deltas in refined rows, per index and month."""
    return history.delta_null_reasons(
        refine(get_snapshots_with_calendar(InputTables(spark, data_dir).raw))
    )


def frozen_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which an index's portfolio was unchanged."""
    return history.find_unchanged_snapshots(
        refine_range(InputTables(spark, data_dir).raw)
    )


def security_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings whose name or type differs from the majority value across indices on the same day."""
    return history.find_security_conflicts(
        refine_range(InputTables(spark, data_dir).raw)
    )


def implied_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing weight from the sum of the other weights in its snapshot."""
    return history.compute_implied_weights(
        refine_range(InputTables(spark, data_dir).raw)
    )


def export_raw_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON exports with the stored snapshots for the same days."""
    tables = InputTables(spark, data_dir)
    return history.reconcile_exports(tables.exports, tables.raw)
