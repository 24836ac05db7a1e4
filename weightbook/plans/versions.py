"""Slowly changing dimension (SCD Type 2) of each constituent's name, type and quantity."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start, in_date_range
from weightbook.operators.joins import coded_join, build_lookup, lookup_join
from weightbook.operators.snapshots import get_latest_files, list_raw_files
from weightbook.operators.succession import streak_start_date, with_calendar
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY
from weightbook.scratch import materialize
from weightbook.sinks.folders import FolderTable, Partitioning
from weightbook.sinks.progress import ProcessedFileLog

VERSIONS_SCHEMA = (
    "indice string, ticker string, valid_from date, valid_to date, version_no int, "
    "acao string, tipo string, qtde_teorica bigint"
)
TRACKED_COLUMNS = ["acao", "tipo", "qtde_teorica"]
# Versions are partitioned by the month in which they ended. Open versions use this sentinel partition value.
OPEN_VERSION_DATE = dt.date(9999, 12, 1)


def merge_versions(
    raw: DataFrame, lake: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Merge a date range of the raw history into ``lake/versions`` and return that table.

    ``valid_to`` is the date of the first snapshot without the version, or null while the version is open. Each
    index is recomputed from its earliest new snapshot onward, so ranges can be loaded in any order, reruns and
    late-arriving files are handled, and the merge is idempotent. Monthly partitions of versions that ended
    before that snapshot are not rewritten.
    """
    spark = raw.sparkSession
    day = F.col("anomesdia")
    restart_date = F.col("restart")
    partitioning = Partitioning(
        "ended_in",
        F.coalesce(month_start("valid_to"), F.lit(OPEN_VERSION_DATE)),
        "valid_to",
    )
    table = FolderTable(
        spark, f"{lake}/versions", VERSIONS_SCHEMA, partitioning, bucketed=True
    )
    processed_log = ProcessedFileLog(spark, f"{lake}/versioned_files")
    pending = processed_log.pending(
        list_raw_files(raw.filter(in_date_range(day, first, last)))
    )
    if pending.is_empty:
        return table.read()

    restart_lookup = build_lookup(
        pending.rows.groupBy("indice").agg(F.min(day).alias("restart"))
    )
    files = lookup_join(
        processed_log.read().unionByName(pending.rows), restart_lookup, ["indice"]
    ).filter(day >= restart_date)
    replay_files = build_lookup(
        get_latest_files(files.drop("restart")).select(*INDEX_DAY_KEY, "file_path")
    )
    pruned_raw = raw.filter(day >= min(pending.figures.days))
    snapshot_rows = coded_join(
        pruned_raw, replay_files, ["file_path"], "left_semi", spread_by="codigo"
    )
    existing = lookup_join(table.read(), restart_lookup, ["indice"])
    index_days = replay_files.rows.select(*INDEX_DAY_KEY).union(
        restart_lookup.rows.select("indice", F.date_sub(restart_date, 1))
    )
    recomputed = materialize(_recompute_versions(existing, snapshot_rows, index_days))
    overwrite_scope = recomputed.union(
        existing.filter(~_is_finalized()).select(*recomputed.columns)
    )
    table.replace_groups(
        recomputed, [*HOLDING_KEY, "valid_from"], scope=overwrite_scope
    )
    processed_log.append(pending.rows)
    return table.read()


def _is_finalized() -> Column:
    """Return whether a version ended before its index's ``restart`` date and therefore cannot change."""
    return F.coalesce(F.col("valid_to") < F.col("restart"), F.lit(False))


def _recompute_versions(
    existing: DataFrame, snapshot_rows: DataFrame, index_days: DataFrame
) -> DataFrame:
    """Recompute the non-finalized versions from the snapshot rows on or after each index's ``restart`` date.

    Versions that were open at that point are treated as a synthetic snapshot of the previous day.
    """
    seed_date = F.date_sub("restart", 1)
    was_open = ~_is_finalized() & (F.col("valid_from") < F.col("restart"))
    open_versions = (
        existing.filter(was_open)
        .select(
            *HOLDING_KEY, *TRACKED_COLUMNS, "valid_from", seed_date.alias("anomesdia")
        )
        .distinct()
    )
    incoming = snapshot_rows.withColumns(
        {"ticker": F.col("codigo"), "valid_from": F.col("anomesdia")}
    )
    versions = (
        with_calendar(
            open_versions.union(incoming.select(*open_versions.columns)), index_days
        )
        .withColumn("stay", streak_start_date(TRACKED_COLUMNS))
        .groupBy(*HOLDING_KEY, "stay", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_day", "anomesdia").alias("valid_to"),
        )
        .drop("stay")
    )
    finalized_counts = (
        existing.filter(_is_finalized())
        .groupBy(*HOLDING_KEY)
        .agg(F.max("version_no").alias("n_settled"))
    )
    version_no = F.zeroifnull("n_settled") + F.row_number().over(
        Window.partitionBy(*HOLDING_KEY).orderBy("valid_from")
    )
    return (
        versions.join(finalized_counts, HOLDING_KEY, "left")
        .withColumn("version_no", version_no)
        .drop("n_settled")
    )
