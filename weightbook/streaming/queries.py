"""Run each streaming job by replaying its full input tables from ``data_dir`` in several micro-batches.

Each call writes its state and tables to a new directory and returns the output table after the last batch.
"""

from pyspark.sql import DataFrame, SparkSession

from weightbook.plans.trigger import REFINED_WITH_FILE_SCHEMA
from weightbook.schemas import REFINED_SCHEMA
from weightbook.scratch import new_scratch_path
from weightbook.sinks.catalog import open_refined, create_scratch_lake
from weightbook.sinks.folders import FolderTable
from weightbook.sources.tables import InputTables
from weightbook.streaming import arrivals, extraction, refinement
from weightbook.streaming.job import replay


def refine_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined table, updated incrementally as raw files arrive."""
    folder = new_scratch_path(spark, "on_arrival")
    table = FolderTable(spark, f"{folder}/refined", REFINED_SCHEMA, bucketed=True)
    return refinement.refine_on_arrival(
        _replay_raw_source(spark, data_dir), folder, table
    ).run_available()


def stream_tier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size tier change alerts that remain valid after all reruns."""
    return refinement.build_tier_alerts_job(
        _replay_raw_source(spark, data_dir), new_scratch_path(spark, "alerts")
    ).run_available()


def _replay_raw_source(
    spark: SparkSession, data_dir: str
) -> refinement.RawStreamSource:
    raw_df = InputTables(spark, data_dir).raw
    return refinement.RawStreamSource(
        InputTables(spark, data_dir, replay).raw, history=lambda _: raw_df
    )


def publish_from_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog table, updated by the refine requests that storage notifications trigger."""
    lake, table_name = create_scratch_lake(spark, "publishing")
    table = open_refined(spark, lake, table_name, REFINED_WITH_FILE_SCHEMA)
    events_df = InputTables(spark, data_dir, replay).events
    raw_df = InputTables(spark, data_dir).raw
    return arrivals.publish_on_notification(
        events_df, lambda _: raw_df, lake, table
    ).run_available()


def stream_current_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with each index's current portfolio."""
    job = refinement.current_portfolios(
        InputTables(spark, data_dir, replay).raw, new_scratch_path(spark, "serving")
    )
    return job.run_available().drop("file_path", "modified_at")


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshots assembled from the stream of page responses."""
    responses_df = InputTables(spark, data_dir, replay).responses
    runs_df = InputTables(spark, data_dir).runs
    job = extraction.extract_pages(
        responses_df, runs_df, new_scratch_path(spark, "assembly")
    )
    return job.run_available().drop("started_at")


def stream_dispatch_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one refine request per data file referenced in a notification."""
    return arrivals.dispatch_once(
        InputTables(spark, data_dir, replay).events, new_scratch_path(spark, "dispatch")
    ).run_available()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals of the trigger's messages, failures and reported bytes."""
    return arrivals.hourly_traffic(
        InputTables(spark, data_dir, replay).events, new_scratch_path(spark, "traffic")
    ).run_available()


def stream_rerun_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's bursts of files, which trigger overlapping refinement runs."""
    return arrivals.rerun_bursts(
        InputTables(spark, data_dir, replay).listing, new_scratch_path(spark, "bursts")
    ).run_available()


def stream_unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files whose refinement was not triggered within ten minutes."""
    streams = InputTables(spark, data_dir, replay)
    job = arrivals.unannounced_files(
        streams.listing, streams.events, new_scratch_path(spark, "unannounced")
    )
    return job.run_available()
