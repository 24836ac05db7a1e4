"""End-to-end daily pipeline: extract new runs, detect their output files, refine and publish.

Stages communicate only through persisted data, so rerunning after an interruption at any point completes
the work without creating duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.backlog import get_required_days
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.operators.refinement import ONE_DAY, refine
from weightbook.operators.snapshots import with_run_file_metadata, get_snapshots
from weightbook.plans.extract import (
    get_raw_table,
    get_run_report_table,
    store_snapshots,
)
from weightbook.schemas import INDEX_DAY_KEY, REFINED_SCHEMA
from weightbook.sinks.folders import FolderTable
from weightbook.sinks.progress import ProcessedFileLog

REFINED_WITH_RUN_SCHEMA = f"{REFINED_SCHEMA}, run_id bigint"


def run_daily(
    runs: DataFrame,
    responses: DataFrame,
    lake: str,
    table: FolderTable,
    history: DataFrame | None = None,
) -> DataFrame:
    """Extract into ``lake``, publish to ``table`` and return the extract job's report.

    ``history`` is an older raw dataset that supplies previous-day snapshots not covered by any run.
    """
    report_df = store_snapshots(runs, responses, lake)
    refine_new_files(lake, table, history)
    return report_df


def refine_new_files(
    lake: str, table: FolderTable, history: DataFrame | None = None
) -> None:
    """Refine each day with unprocessed files in ``lake/raw``, along with the following day.

    New files are detected from the run report to avoid listing the raw folder. A run that gains rows is reprocessed.
    """
    spark = table.spark
    raw_table = get_raw_table(spark, lake)
    file_log = ProcessedFileLog(spark, f"{lake}/refined_files")
    files_df = with_run_file_metadata(
        get_run_report_table(spark, lake).read().filter(F.col("n_rows") > 0)
    )
    new_files = file_log.pending(
        files_df.withColumn("file_path", F.concat_ws("-", "file_path", "n_rows"))
    )
    if new_files.is_empty:
        return

    days = new_files.figures.days
    raw_df = with_run_file_metadata(raw_table.read(get_required_days(days)))
    extracted_keys = build_lookup(raw_df.select(*INDEX_DAY_KEY).distinct())
    if history is not None:
        fallback_df = history.filter(F.col("anomesdia").isin(get_required_days(days)))
        raw_df = raw_df.unionByName(
            lookup_join(fallback_df, extracted_keys, INDEX_DAY_KEY, "left_anti"),
            allowMissingColumns=True,
        )
    is_affected = F.col("anomesdia").isin([*days, *(day + ONE_DAY for day in days)])
    refined_df = refine(get_snapshots(raw_df)).filter(
        is_affected & F.col("run_id").isNotNull()
    )
    table.upsert(
        refined_df, INDEX_DAY_KEY, known_keys=extracted_keys.rows.filter(is_affected)
    )
    file_log.append(new_files.rows)
