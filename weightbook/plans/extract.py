"""Extract job: parse service responses and store them as raw snapshots or JSON exports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.pages import (
    PAGE_KEY,
    decode_pages,
    extract,
    extract_with_stops,
    is_valid_page,
    prune_responses,
    build_run_lookup,
)
from weightbook.schemas import EXTRACTED_SCHEMA, RUNS_SCHEMA, SNAPSHOT_SCHEMA
from weightbook.scratch import materialize
from weightbook.sinks.folders import FolderTable, by_index, by_month
from weightbook.sources import paged

EXTRACTED_KEY = ["run_id", "codigo"]
RUN_REPORT_SCHEMA = f"{RUNS_SCHEMA}, anomesdia date, n_rows bigint, status string, stop_page int, stop_reason string, stopped_at timestamp_ntz"


def get_raw_table(spark: SparkSession, lake: str) -> FolderTable:
    """Return the table of snapshots from all runs, partitioned by day."""
    return FolderTable(spark, f"{lake}/raw", EXTRACTED_SCHEMA)


def get_run_table(spark: SparkSession, lake: str) -> FolderTable:
    """Return the table of started runs."""
    return FolderTable(spark, f"{lake}/runs", RUNS_SCHEMA, by_month("started_at"))


def get_run_report_table(spark: SparkSession, lake: str) -> FolderTable:
    """Return the table of extract results per run. A run is recorded only after its rows are stored."""
    return FolderTable(spark, f"{lake}/run_report", RUN_REPORT_SCHEMA, by_month())


def start_runs(feeds_df: DataFrame, lake: str, started_at: dt.datetime) -> DataFrame:
    """Create a run for each feed and append any new runs to ``lake/runs``."""
    runs_df = paged.create_runs(feeds_df, started_at)
    get_run_table(feeds_df.sparkSession, lake).append_missing(runs_df, ["run_id"])
    return runs_df


def collect(
    feeds_df: DataFrame,
    lake: str,
    fetch: paged.Fetcher,
    service_url: str,
    started_at: dt.datetime,
    all_pages: bool = False,
) -> DataFrame:
    """Call `start_runs`, store the runs' pages in ``lake/pages`` and return the `paged.collect_pages` result."""
    runs_df = start_runs(feeds_df, lake, started_at)
    return paged.collect_pages(
        feeds_df, runs_df, fetch, f"{lake}/pages", service_url, all_pages
    )


def store_snapshots(runs_df: DataFrame, responses: DataFrame, lake: str) -> DataFrame:
    """Append each run's snapshot to ``lake/raw`` and return the run report rows for these runs.

    Only runs from `_find_pending_runs` are parsed, so cost scales with new data rather than the full log. Existing
    rows are skipped, making restarts idempotent. A run with no items writes no rows and is marked ``failed``.
    A run that stopped at a missing or failed page, rather than an empty one, is marked ``truncated``.
    """
    raw_table = get_raw_table(runs_df.sparkSession, lake)
    report_table = get_run_report_table(runs_df.sparkSession, lake)
    pending_runs = build_run_lookup(
        _find_pending_runs(runs_df, responses, report_table.read())
        if report_table.holds()
        else runs_df
    )
    if not pending_runs.is_empty:
        extracted_df, stops_df = extract_with_stops(pending_runs, responses)
        raw_table.append_missing(extracted_df, EXTRACTED_KEY)
        counts_df = (
            raw_table.read(pending_runs.figures.days)
            .groupBy("run_id")
            .agg(F.count("*").alias("n_rows"))
        )
        status = F.when(F.col("n_rows") == 0, "failed").when(
            F.col("stop_reason") == "empty", "succeeded"
        )
        report_df = stops_df.join(counts_df, "run_id", "left").fillna(0, ["n_rows"])
        report_table.upsert(
            report_df.withColumn("status", status.otherwise("truncated")),
            ["run_id"],
            known_keys=pending_runs.rows,
        )
    return report_table.read().join(runs_df, "run_id", "left_semi")


def _find_pending_runs(
    runs_df: DataFrame, responses: DataFrame, report_df: DataFrame
) -> DataFrame:
    """Return runs that have not been extracted or whose missing or failed page has a new response.

    The check for new responses reads no response bodies and skips days on which all runs completed.
    """
    incomplete_df = report_df.filter(F.col("stop_reason") != "empty").join(
        runs_df, "run_id", "left_semi"
    )
    stop_pages = build_run_lookup(
        incomplete_df.select(
            "run_id", F.col("stop_page").alias("page"), "started_at", "stopped_at"
        )
    )
    stop_responses_df = prune_responses(responses, stop_pages).join(
        stop_pages.hinted, PAGE_KEY
    )
    new_responses_df = stop_responses_df.filter(
        ~F.col("fetched_at").eqNullSafe(F.col("stopped_at"))
    )
    return runs_df.join(
        report_df.join(new_responses_df, "run_id", "left_anti"), "run_id", "left_anti"
    )


def get_export_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the JSON Lines table that holds each index's latest snapshot."""
    return FolderTable(
        spark, path, SNAPSHOT_SCHEMA, by_index(spark, path), file_format="json"
    )


def export_latest_runs(
    runs_df: DataFrame, responses: DataFrame, lake: str
) -> DataFrame:
    """Replace each index's rows in ``lake/export`` with those of its latest non-empty run.

    The export is UTF-8 JSON Lines. Other indices are left unchanged. Unlike the Parquet job, this job
    treats a weight with a ``%`` sign as unparseable. Returns the full export.
    """
    valid_first_pages_df = decode_pages(responses.filter(F.col("page") == 1)).filter(
        is_valid_page()
    )
    latest_runs_df = materialize(
        runs_df.join(valid_first_pages_df, "run_id", "left_semi")
        .groupBy("indice")
        .agg(F.max(F.struct("started_at", "run_id")).alias("run"))
        .select("indice", "run.*")
    )
    extracted_df = extract(latest_runs_df, responses, strip_percent=False)
    export_table = get_export_table(runs_df.sparkSession, f"{lake}/export")
    export_table.upsert(extracted_df, ["indice"], known_keys=latest_runs_df)
    return export_table.read()
