"""Entry points that run each batch job end to end on the tables in ``data_dir``.

Each call is isolated: it writes to a new folder under ``spark.checkpoint.dir`` and publishes to a new
database. To run a job against your own lake, use the CLI or the job's module.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.audits.extraction import compute_ingest_counts
from weightbook.functions.dates import timestamp_ntz_lit
from weightbook.operators.arrivals import decode_distinct_messages
from weightbook.operators.refinement import ONE_DAY
from weightbook.plans import (
    daily,
    extract,
    recovery,
    refine,
    retraction,
    retries,
    trigger,
    upkeep,
    versions,
)
from weightbook.plans.run_log import RunLog
from weightbook.scratch import new_scratch_path
from weightbook.sinks.catalog import open_refined, create_scratch_lake
from weightbook.sinks.folders import FolderTable
from weightbook.sinks.progress import ProcessedFileLog
from weightbook.sources.paged import fetch_from_log
from weightbook.sources.tables import InputTables
from weightbook.storage import path_exists


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's cleaned, deduplicated snapshot and read it back from the raw table."""
    tables = InputTables(spark, data_dir)
    lake = new_scratch_path(spark, "extract")
    extract.store_snapshots(tables.runs, tables.responses, lake)
    return extract.get_raw_table(spark, lake).read().drop("started_at")


def extract_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each index's latest snapshot to JSON and read it back."""
    tables = InputTables(spark, data_dir)
    return extract.export_latest_runs(
        tables.runs, tables.responses, new_scratch_path(spark, "export")
    )


def trigger_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and the input file to refine for each arrival message."""
    requests_df = trigger.record_requests(
        InputTables(spark, data_dir).events, new_scratch_path(spark, "trigger")
    )
    return requests_df.select("event_id", "sent_at", "status_code", "input_file")


def refine_triggered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each triggered run's output, refined from the new file and the previous day's file as of arrival."""
    tables = InputTables(spark, data_dir)
    return trigger.refine_each_arrival(
        tables.events, tables.raw, new_scratch_path(spark, "triggered")
    )


def refine_day(
    spark: SparkSession, data_dir: str, target: dt.date | str = dt.date(2024, 3, 1)
) -> DataFrame:
    """Refine one day and read it back with SQL from a table partitioned by day and ticker."""
    table = open_refined(
        spark, *create_scratch_lake(spark, "refine_day"), by_ticker=True
    )
    return table.read(
        [refine.publish_day(InputTables(spark, data_dir).raw, table, target)]
    )


def refine_history(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Backfill and return the refined table, first copying the raw history into day partitions if needed."""
    tables = InputTables(spark, data_dir)
    lake, table_name = create_scratch_lake(spark, "backfill")
    is_partitioned = path_exists(
        spark, f"{tables.path('raw_constituents')}/anomesdia=*"
    )
    raw_df = (
        tables.raw
        if is_partitioned
        else _copy_partitioned_history(spark, data_dir, lake).read()
    )
    table = open_refined(spark, lake, table_name)
    refine.publish_range(raw_df, table, first, last)
    return table.read()


def daily_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the refined rows, comparing new runs with each other and the history."""
    tables = InputTables(spark, data_dir)
    lake, table_name = create_scratch_lake(spark, "daily")
    table = open_refined(spark, lake, table_name, daily.REFINED_WITH_RUN_SCHEMA)
    daily.run_daily(tables.runs, tables.responses, lake, table, tables.raw)
    return table.read()


def refine_catch_up(
    spark: SparkSession,
    data_dir: str,
    stopped_at: dt.datetime = dt.datetime(2024, 3, 1, 3, 5),
) -> DataFrame:
    """Simulate a refine job restart and return the rows it publishes, with the reason for each."""
    raw_df = InputTables(spark, data_dir).raw
    lake, table_name = create_scratch_lake(spark, "catch_up")
    table = open_refined(spark, lake, table_name)
    file_log = ProcessedFileLog(spark, f"{lake}/progress")
    refine.publish_incremental(
        raw_df.filter(F.col("modified_at") < timestamp_ntz_lit(stopped_at)),
        table,
        file_log,
    )
    resume_time = file_log.resume_time(lookback=ONE_DAY) or stopped_at
    return refine.publish_incremental(
        raw_df,
        table,
        file_log,
        recent=raw_df.filter(F.col("modified_at") >= timestamp_ntz_lit(resume_time)),
    )


def catalog_schema_update(
    spark: SparkSession, data_dir: str, tiers_from: dt.date = dt.date(2024, 2, 1)
) -> DataFrame:
    """Return daily row and tier counts for a table whose schema gains the tier column at ``tiers_from``."""
    raw_df = InputTables(spark, data_dir).raw
    lake, table_name = create_scratch_lake(spark, "schema_update")
    refine.publish_range(
        raw_df,
        open_refined(spark, lake, table_name, schemas.UNTIERED_SCHEMA),
        last=tiers_from - ONE_DAY,
    )
    refine.publish_range(
        raw_df,
        open_refined(spark, lake, table_name, schemas.REFINED_SCHEMA),
        first=tiers_from,
    )
    return refine.query_tier_coverage(spark, table_name)


def sql_over_refined(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2024, 2, 1),
    last: dt.date = dt.date(2024, 2, 29),
) -> DataFrame:
    """Publish the history and query market breadth for a date range with SQL."""
    table = open_refined(spark, *create_scratch_lake(spark, "breadth"))
    refine.publish_range(InputTables(spark, data_dir).raw, table)
    return refine.query_market_breadth(spark, table.name, first, last)


def import_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all valid JSON exports into Parquet and read the rows back."""
    return recovery.import_exports(
        InputTables(spark, data_dir).exports, new_scratch_path(spark, "import")
    )


def merge_exports_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing days in a copy of the raw history from JSON exports and return the added rows."""
    history_table = _copy_partitioned_history(
        spark, data_dir, new_scratch_path(spark, "recovery")
    )
    recovered_df = recovery.recover_missing_days(
        InputTables(spark, data_dir).exports, history_table.path
    )
    return recovered_df.drop("file_path", "modified_at")


def snapshot_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each raw file's rows and return the validation results per file."""
    return upkeep.apply_quality_gate(
        InputTables(spark, data_dir).raw, new_scratch_path(spark, "gate")
    ).drop("broken_rules")


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the raw history and return daily counts of files and rows kept and dropped."""
    return upkeep.compact(
        InputTables(spark, data_dir).raw, new_scratch_path(spark, "compaction")
    )


def rerun_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reruns into a table of first deliveries and return the inserts, updates and deletes."""
    raw_df = InputTables(spark, data_dir).raw
    table = FolderTable(
        spark, new_scratch_path(spark, "deliveries"), schemas.SNAPSHOT_SCHEMA
    )
    upkeep.store_first_deliveries(raw_df, table)
    return upkeep.merge_reruns(raw_df, table).select(
        *schemas.INDEX_DAY_KEY,
        F.col("codigo").alias("ticker"),
        "action",
        F.col("old.qtde_teorica").alias("old_qtde"),
        F.col("new.qtde_teorica").alias("new_qtde"),
        F.col("old.part_pct").alias("old_part_pct"),
        F.col("new.part_pct").alias("new_part_pct"),
    )


def constituent_versions(
    spark: SparkSession, data_dir: str, merged_from: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Return the version history after an initial load and an incremental merge of the later days."""
    raw_df = InputTables(spark, data_dir).raw
    lake = new_scratch_path(spark, "versions")
    versions.merge_versions(raw_df, lake, last=merged_from - ONE_DAY)
    return versions.merge_versions(raw_df, lake, first=merged_from)


def collect_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each index-day's snapshot, resuming each retry from the page where the previous run failed."""
    tables = InputTables(spark, data_dir)
    lake = new_scratch_path(spark, "retries")
    retries.collect_with_retry(
        tables.runs,
        partial(fetch_from_log, responses=tables.responses),
        f"{lake}/pages",
        lake,
    )
    assembled_df = retries.get_assembled_table(spark, lake).read()
    return assembled_df.drop("run_id", "started_at").withColumnRenamed(
        "read_by", "run_id"
    )


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the raw history's snapshots as JSON exports, then restore and return them."""
    lake = new_scratch_path(spark, "backup")
    restored_df, _ = recovery.restore(
        recovery.back_up(InputTables(spark, data_dir).raw, f"{lake}/backup"), lake
    )
    return restored_df.drop("file_path").withColumnRenamed("modified_at", "exported_at")


def job_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the outcome and row count of every extract, trigger and refine run, and read the log back."""
    tables = InputTables(spark, data_dir)
    run_log = RunLog(spark, new_scratch_path(spark, "log"))
    run_log.add_extract_runs(
        compute_ingest_counts(tables.runs, tables.responses).join(
            tables.runs, ["run_id", "indice"]
        )
    )
    run_log.add_trigger_runs(decode_distinct_messages(tables.events))
    run_log.add_refine_runs(trigger.plan_runs(tables.events, tables.raw))
    return run_log.entries.read()


def retract_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the files that fail the quality gate and return the published rows that change."""
    raw_df = InputTables(spark, data_dir).raw
    lake, table_name = create_scratch_lake(spark, "retraction")
    table = open_refined(spark, lake, table_name)
    refine.publish_range(raw_df, table)
    return retraction.retract(
        raw_df, upkeep.validate_files(raw_df).filter(~F.col("passed")), table, lake
    ).drop("withdrawal_id")


def _copy_partitioned_history(
    spark: SparkSession, data_dir: str, lake: str
) -> FolderTable:
    history_table = FolderTable(spark, f"{lake}/history", schemas.RAW_SCHEMA)
    raw_df = InputTables(spark, data_dir).raw
    history_table.append(raw_df, history_table.is_clustered(raw_df))
    return history_table
