"""Back up the raw history as JSON exports, restore exports to Parquet, and backfill missing days from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.exports import (
    decode_exports,
    encode_exports,
    explode_exports,
    get_latest_exported_snapshots,
)
from weightbook.operators.joins import lookup_join
from weightbook.operators.snapshots import get_snapshots
from weightbook.plans.extract import get_export_table
from weightbook.schemas import (
    EXPORTS_SCHEMA,
    INDEX_DAY_KEY,
    RAW_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.sinks.folders import (
    BUCKET_COLUMN_PREFIX,
    FolderTable,
    by_month,
    upsert_table,
)
from weightbook.sources.tables import DEFAULT_INDEX, read_export_files, read_table
from weightbook.storage import path_exists

IMPORTED_SCHEMA = f"export_id bigint, pos int, {SNAPSHOT_SCHEMA}, date_assumed boolean"
RESTORED_SCHEMA = f"{RAW_SCHEMA}, pos int, n_objects int"


def read_exports(
    spark: SparkSession, path: str, default_index: str = DEFAULT_INDEX
) -> DataFrame:
    """Read exports from a backup, the extract job's JSON Lines export, or a folder of JSON array files."""
    if path.endswith(".parquet") or path_exists(
        spark, f"{path}/anomesdia=*/{{*.parquet,{BUCKET_COLUMN_PREFIX}*}}"
    ):
        return read_table(spark, path, EXPORTS_SCHEMA)
    if path_exists(spark, f"{path}/{BUCKET_COLUMN_PREFIX}*"):
        snapshots_df = (
            get_export_table(spark, path)
            .read()
            .withColumn("exported_at", F.col("anomesdia").cast("timestamp_ntz"))
        )
        return encode_exports(snapshots_df).drop("anomesdia")
    return read_export_files(spark, path, default_index)


def back_up(raw_df: DataFrame, path: str) -> DataFrame:
    """Upsert one export per snapshot into the backup table at ``path`` and return its contents."""
    backup_table = FolderTable(
        raw_df.sparkSession, path, f"{EXPORTS_SCHEMA}, anomesdia date", bucketed=True
    )
    exports_df = encode_exports(
        get_snapshots(raw_df).withColumnRenamed("modified_at", "exported_at")
    )
    backup_table.upsert(exports_df, INDEX_DAY_KEY, known_keys=raw_df, clustered=True)
    return backup_table.read().drop("anomesdia")


def restore(exports_df: DataFrame, lake: str) -> tuple[DataFrame, DataFrame]:
    """Restore a backup as raw history in ``lake/restored``. Return that table's rows and the quarantined exports.

    Each export is treated as a file written at export time and replaces previously restored rows for its index-day.
    """
    valid_df, quarantined_df = _decode_and_quarantine(exports_df, lake)
    restored_table = FolderTable(
        exports_df.sparkSession, f"{lake}/restored", RESTORED_SCHEMA, bucketed=True
    )
    restored_df = _with_file_metadata(explode_exports(valid_df))
    restored_table.upsert(
        restored_df, INDEX_DAY_KEY, clustered=restored_table.is_clustered(restored_df)
    )
    return restored_table.read(), quarantined_df


def import_exports(exports_df: DataFrame, lake: str) -> DataFrame:
    """Load valid exports into ``lake/imported`` and return its rows. Invalid exports are quarantined."""
    imported_table = FolderTable(
        exports_df.sparkSession, f"{lake}/imported", IMPORTED_SCHEMA
    )
    imported_table.append_missing(
        explode_exports(_decode_and_quarantine(exports_df, lake)[0]),
        ["export_id", "pos"],
    )
    return imported_table.read()


def _decode_and_quarantine(
    exports_df: DataFrame, lake: str
) -> tuple[DataFrame, DataFrame]:
    """The readable exports, decoded, and ``lake/quarantined_exports``, which gets the others and the reasons."""
    is_valid = F.col("error").isNull()
    decoded_df = materialize(
        decode_exports(exports_df).withColumn(
            "content", F.when(~is_valid, F.col("content"))
        )
    )
    invalid_df = decoded_df.filter(~is_valid).drop("elements")
    quarantined_df = upsert_table(
        invalid_df,
        f"{lake}/quarantined_exports",
        ["export_id"],
        by_month("exported_at"),
    )
    return decoded_df.filter(is_valid), quarantined_df


def _with_file_metadata(df: DataFrame) -> DataFrame:
    path = F.concat_ws("-", F.lit("export"), "export_id", "anomesdia")
    return df.withColumn("file_path", path).withColumnRenamed(
        "exported_at", "modified_at"
    )


def recover_missing_days(
    exports_df: DataFrame, history_path: str, default_index: str = DEFAULT_INDEX
) -> DataFrame:
    """Backfill a day-partitioned history with exported snapshots for index-days that have no rows.

    Each recovered snapshot is treated as a separate file written at export time. As in the extract job,
    null strings become ``""`` and null numbers become 0. Existing rows with a null index are treated as
    belonging to ``default_index``. Returns the added rows.
    """
    history_table = FolderTable(
        exports_df.sparkSession, history_path, f"{RAW_SCHEMA}, export_id bigint"
    )
    candidates_df, metrics = materialize_with_metrics(
        get_latest_exported_snapshots(exports_df),
        days=history_table.partitioning.values,
    )
    existing_keys_df = (
        history_table.read(metrics.days)
        .select(*INDEX_DAY_KEY)
        .fillna(default_index)
        .distinct()
    )
    recovered_df = materialize(
        _with_file_metadata(
            lookup_join(candidates_df, existing_keys_df, INDEX_DAY_KEY, "left_anti")
        )
        .fillna({"acao": "", "tipo": "", "qtde_teorica": 0, "part_pct": 0.0})
        .select(*history_table.schema.names)
    )
    history_table.append(recovered_df)
    return recovered_df
