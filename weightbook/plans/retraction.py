"""Retract raw files that have already been published. The raw files themselves are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.backlog import get_required_days
from weightbook.operators.joins import coded_join, build_lookup, lookup_join
from weightbook.operators.refinement import refine
from weightbook.operators.snapshots import (
    build_file_lookup,
    get_latest_files,
    list_raw_files,
    join_snapshot_lookup,
)
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.sinks.folders import FolderTable, by_month
from weightbook.sinks.progress import ProcessedFileLog

ROW_KEY = [*INDEX_DAY_KEY, "ticker"]
COMPARED_COLUMNS = ["acao", "tipo", "n_acoes_teoricas", "part_pct", "diff_part_pct"]
CHANGES_SCHEMA = (
    "indice string, anomesdia date, ticker string, action string, reason string, old_part_pct double, "
    "new_part_pct double, old_diff_part_pct double, new_diff_part_pct double, withdrawal_id bigint"
)


def withdrawn_files(spark: SparkSession, lake: str) -> ProcessedFileLog:
    """Return the log of retracted files, which later publish runs must also exclude."""
    return ProcessedFileLog(spark, f"{lake}/withdrawn_files")


def exclude_retracted_files(raw: DataFrame, lake: str) -> DataFrame:
    """Filter out raw rows that come from retracted files."""
    retraction_log = withdrawn_files(raw.sparkSession, lake)
    if not retraction_log.holds():
        return raw
    paths = retraction_log.read().select("file_path")
    return lookup_join(
        raw, paths, ["file_path"], "left_anti", spread_by="codigo"
    ).select(*raw.columns)


def retract(
    raw: DataFrame, bad_files: DataFrame, table: FolderTable, lake: str
) -> DataFrame:
    """Update ``table`` as if the files whose ``file_path`` is in ``bad_files`` had never been ingested.

    An index-day whose source file is retracted falls back to its latest remaining file, or is cleared if there is
    none, and the next day's weight changes are recomputed. Every changed row is first appended to
    ``lake/retracted_rows``, which is returned. The files are logged as retracted last, so the operation is
    restartable and idempotent.
    """
    spark, is_bad = raw.sparkSession, F.col("is_bad")
    retraction_log = withdrawn_files(spark, lake)
    change_log = FolderTable(
        spark, f"{lake}/retracted_rows", CHANGES_SCHEMA, by_month()
    )
    bad_paths = (
        bad_files.select("file_path").distinct().withColumn("is_bad", F.lit(True))
    )
    files, metrics = materialize_with_metrics(
        list_raw_files(raw)
        .join(retraction_log.read(), "file_path", "left_anti")
        .join(bad_paths, "file_path", "left"),
        digest=F.bit_xor(F.when(is_bad, F.xxhash64("file_path"))),
        days=F.collect_set(F.when(is_bad, F.col("anomesdia"))),
    )
    if not metrics.days:
        return change_log.read()

    day_offsets = (
        get_latest_files(files)
        .filter(is_bad)
        .select(*INDEX_DAY_KEY, F.explode(F.lit([-1, 0, 1])).alias("step"))
    )
    input_keys = materialize(
        day_offsets.withColumn("anomesdia", F.date_add("anomesdia", "step"))
    )
    offset = F.col("step")
    reason = (
        F.when(F.min(offset) == 0, "own_file").otherwise("previous_day").alias("reason")
    )
    affected_keys = build_lookup(
        input_keys.filter(offset >= 0).groupBy(*INDEX_DAY_KEY).agg(reason),
        days=F.collect_set("anomesdia"),
    )

    remaining_files = build_file_lookup(
        get_latest_files(files.filter(is_bad.isNull())).join(
            input_keys, INDEX_DAY_KEY, "left_semi"
        )
    )
    rows = join_snapshot_lookup(
        raw.filter(F.col("anomesdia").isin(get_required_days(metrics.days))),
        remaining_files,
    )
    new_rows = materialize(
        coded_join(refine(rows), affected_keys, INDEX_DAY_KEY, "left_semi")
    )
    old_rows = coded_join(
        table.read(affected_keys.figures.days),
        affected_keys,
        INDEX_DAY_KEY,
        "left_semi",
    )
    changes = lookup_join(
        materialize(_diff_rows(old_rows, new_rows).drop("old", "new")),
        affected_keys,
        INDEX_DAY_KEY,
    )
    retraction_id = F.lit(metrics.digest).cast("bigint")
    change_log.append_missing(
        changes.withColumn("withdrawal_id", retraction_id), [*ROW_KEY, "withdrawal_id"]
    )
    table.replace_groups(new_rows, INDEX_DAY_KEY, scope=affected_keys.rows)
    retraction_log.append(files.filter(is_bad))
    return change_log.read()


def _diff_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    join_key = ROW_KEY
    old = F.col("old")
    new = F.col("new")
    before = old_rows.select(*join_key, F.struct(*COMPARED_COLUMNS).alias("old"))
    after = new_rows.select(*join_key, F.struct(*COMPARED_COLUMNS).alias("new"))
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    value_columns = {
        f"{side}_{name}": F.col(side)[name]
        for name in ("part_pct", "diff_part_pct")
        for side in ("old", "new")
    }
    return (
        before.join(after, join_key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumns({"action": action, **value_columns})
    )
