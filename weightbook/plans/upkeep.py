"""Raw history maintenance: validation, compaction and merging of reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import coded_join, build_lookup, lookup_join
from weightbook.operators.snapshots import (
    count_rows_per_file,
    get_latest_files,
    newest_file_sort_key,
    list_raw_files,
    build_snapshot_lookup,
    join_snapshot_lookup,
)
from weightbook.schemas import INDEX_DAY_KEY, RAW_SCHEMA
from weightbook.scratch import materialize
from weightbook.sinks.folders import FolderTable, by_month, upsert_table

# Accepted range, in percent, for the sum of the weights in a complete file.
TOTAL_WEIGHT_RANGE = (99.5, 100.5)


def validate_files(raw: DataFrame) -> DataFrame:
    """Return one row per raw file with its invalid row counts, total weight and ``broken_rules``."""
    weight = F.col("part_pct")
    row_rules = {
        "blank_text": F.lit("").isin(F.col("codigo"), F.col("acao"), F.col("tipo")),
        "bad_quantity": F.col("qtde_teorica") <= 0,
        "bad_weight": weight.isNull() | ~weight.between(0, 100),
    }
    violations = F.array(
        *(F.when(F.col(f"n_{rule}") > 0, rule) for rule in row_rules),
        F.when(~F.col("total_weight").between(*TOTAL_WEIGHT_RANGE), "total_weight"),
    )
    return (
        raw.groupBy("file_path", *INDEX_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(is_violated).alias(f"n_{rule}")
                for rule, is_violated in row_rules.items()
            ),
            F.round(F.coalesce(F.sum(weight), F.lit(0.0)), 6).alias("total_weight"),
        )
        .withColumn("broken_rules", F.array_compact(violations))
        .withColumn("passed", F.size("broken_rules") == 0)
    )


def apply_quality_gate(raw: DataFrame, lake: str) -> DataFrame:
    """Route each file's rows to ``lake/accepted`` or ``lake/quarantine``, and return the `validate_files` results.

    Raw files are immutable, so a file that has already been routed is not written again.
    """
    spark = raw.sparkSession
    row_key = ["file_path", "codigo"]
    results = materialize(validate_files(raw))
    failed_files = build_lookup(
        results.filter(~F.col("passed")).select(
            "file_path", F.array_join("broken_rules", ",").alias("broken_rules")
        )
    )
    accepted = FolderTable(spark, f"{lake}/accepted", RAW_SCHEMA)
    quarantine = FolderTable(
        spark, f"{lake}/quarantine", f"{RAW_SCHEMA}, broken_rules string", by_month()
    )
    accepted.append_missing(
        lookup_join(raw, failed_files, ["file_path"], "left_anti"), row_key
    )
    quarantine.append_missing(lookup_join(raw, failed_files, ["file_path"]), row_key)
    return results


def compact(raw: DataFrame, lake: str) -> DataFrame:
    """Compact the snapshots into a few large files in ``lake/compact`` and return daily reconciliation counts.

    The source is not modified. Files excluded from the copy are listed in ``lake/superseded_files``.
    """
    files = materialize(count_rows_per_file(raw))
    superseded = build_lookup(
        files.join(get_latest_files(files), "file_path", "left_anti")
    )
    compacted_table = FolderTable(raw.sparkSession, f"{lake}/compact", RAW_SCHEMA)
    days = compacted_table.replace_partitions(
        lookup_join(raw, superseded, ["file_path"], "left_anti")
    )
    upsert_table(superseded.rows, f"{lake}/superseded_files", ["file_path"], by_month())

    file_counts = files.groupBy("anomesdia").agg(F.count("*").alias("n_files"))
    retained_counts = (
        compacted_table.read(days)
        .groupBy("anomesdia")
        .agg(F.count("*").alias("n_rows_kept"))
    )
    dropped_counts = superseded.rows.groupBy("anomesdia").agg(
        F.count("*").alias("n_files_superseded"),
        F.sum("n_rows").alias("n_rows_dropped"),
    )
    return (
        file_counts.join(retained_counts, "anomesdia", "left")
        .join(dropped_counts, "anomesdia", "left")
        .fillna(0)
        .select(
            "anomesdia",
            "n_files",
            "n_files_superseded",
            "n_rows_kept",
            "n_rows_dropped",
        )
    )


def store_first_deliveries(raw: DataFrame, table: FolderTable) -> None:
    """Append the rows of the earliest file for each index-day that is missing from ``table``."""
    earliest_path = F.max(newest_file_sort_key())["file_path"].alias("file_path")
    earliest_files = (
        list_raw_files(raw)
        .groupBy(*INDEX_DAY_KEY)
        .agg(earliest_path, F.count("*").alias("n_files"))
    )
    missing_files = earliest_files.join(
        table.read().select(*INDEX_DAY_KEY).distinct(), INDEX_DAY_KEY, "left_anti"
    )
    rows = join_snapshot_lookup(raw, build_snapshot_lookup(missing_files))
    table.append(rows, table.is_clustered(rows))


def merge_reruns(raw: DataFrame, table: FolderTable) -> DataFrame:
    """Upsert the latest file of each index-day that was delivered more than once.

    ``table`` uses `schemas.SNAPSHOT_SCHEMA`. Returns each ``insert``, ``update`` and ``delete`` that was
    applied to it, with the ``old`` and ``new`` values.
    """
    join_key = [*INDEX_DAY_KEY, "codigo"]
    values = F.struct("acao", "tipo", "qtde_teorica", "part_pct")
    old, new = F.col("old"), F.col("new")
    reruns = build_snapshot_lookup(
        get_latest_files(list_raw_files(raw)).filter(F.col("n_files") > 1),
        days=table.partitioning.values,
    )
    partition_rows = table.read(reruns.figures.days).select(
        *join_key, values.alias("old")
    )
    existing = coded_join(partition_rows, reruns, INDEX_DAY_KEY, "left_semi")
    latest_rows = join_snapshot_lookup(raw, reruns)
    incoming = latest_rows.select(*join_key, values.alias("new"))
    changes = materialize(
        existing.join(incoming, join_key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "action",
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update"),
        )
    )
    changed_keys = build_lookup(changes.select(*INDEX_DAY_KEY).distinct())
    if not changed_keys.is_empty:
        rows = coded_join(
            latest_rows, changed_keys, INDEX_DAY_KEY, "left_semi", spread_by="codigo"
        )
        table.upsert(rows, INDEX_DAY_KEY, known_keys=changed_keys.rows)
    return changes
