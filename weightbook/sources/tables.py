"""Readers for the input tables, each with an explicit schema."""

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weightbook import schemas
from weightbook.functions.dates import timestamp_ntz_lit
from weightbook.functions.paths import decode_path, partition_index
from weightbook.operators.snapshots import run_file_name
from weightbook.storage import build_partition_glob, glob_paths, path_exists

DEFAULT_INDEX = "default"
# Lake directory names for the tables that the jobs write themselves.
LAKE_FOLDERS = {
    "extract_runs": "runs",
    "page_responses": "pages",
    "raw_constituents": "raw",
    "json_exports": "backup",
}
STORED_RAW_SCHEMA = f"{schemas.RAW_SCHEMA}, run_id bigint, started_at timestamp_ntz"

# Reads the raw history as of the time of the call. It may omit days that were not requested.
HistoryReader = Callable[[Collection[dt.date]], DataFrame]


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with exactly the columns in ``schema``, regardless of partitioning."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


@dataclass(frozen=True)
class InputTables:
    """The input tables in a directory, each stored as ``NAME.parquet`` or, in a lake, under `LAKE_FOLDERS`.

    ``scan`` is the function that reads a table; pass `streaming.job.replay` to read the tables as streams.
    """

    spark: SparkSession
    data_dir: str
    scan: Callable[[SparkSession, str, str], DataFrame] = read_table

    def path(self, name: str) -> str:
        """Resolve a table name to its storage path."""
        parquet_path = f"{self.data_dir}/{name}.parquet"
        lake_path = f"{self.data_dir}/{LAKE_FOLDERS.get(name, name)}"
        return (
            lake_path
            if not path_exists(self.spark, parquet_path)
            and path_exists(self.spark, lake_path)
            else parquet_path
        )

    @property
    def feeds(self) -> DataFrame:
        """The indices to extract and their request parameters."""
        return self._read("index_feeds", schemas.FEEDS_SCHEMA)

    @property
    def runs(self) -> DataFrame:
        """One row per extract job run for a single index."""
        return self._read("extract_runs", schemas.RUNS_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """The logged API response for each page request."""
        return self._read("page_responses", schemas.RESPONSES_SCHEMA)

    @property
    def raw(self) -> DataFrame:
        """The rows of all stored raw files, including superseded files."""
        if self.path("raw_constituents").endswith(".parquet"):
            return self._read("raw_constituents", schemas.RAW_SCHEMA)
        return normalize_raw(
            self._read("raw_constituents", STORED_RAW_SCHEMA), DEFAULT_INDEX
        )

    @property
    def listing(self) -> DataFrame:
        """Every object in the raw store."""
        return self._read("object_listing", schemas.LISTING_SCHEMA)

    @property
    def events(self) -> DataFrame:
        """Storage event notifications for new objects."""
        return self._read("storage_events", schemas.EVENTS_SCHEMA)

    @property
    def exports(self) -> DataFrame:
        """Whole JSON export files, one per row."""
        return self._read("json_exports", schemas.EXPORTS_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.scan(self.spark, self.path(name), schema)


def read_raw(
    spark: SparkSession,
    path: str,
    index: str = DEFAULT_INDEX,
    days: Collection[dt.date] = (),
    written_since: dt.datetime | None = None,
) -> DataFrame:
    """Read the raw history and apply `normalize_raw`, taking ``anomesdia`` from partition paths if present.

    ``days`` restricts the read to those days and, if the history is partitioned by day, lists only their partitions.
    ``written_since`` skips files with an earlier modification time without opening them.
    """
    reader = spark.read.schema(STORED_RAW_SCHEMA).option("pathGlobFilter", "*.parquet")
    partition_paths = list_day_partitions(spark, path, days)
    raw_df = (
        reader.option("basePath", path).parquet(*partition_paths)
        if partition_paths
        else reader.parquet(path)
    )
    if days:
        raw_df = raw_df.filter(F.col("anomesdia").isin(list(days)))
    if written_since:
        raw_df = raw_df.filter(
            F.col("_metadata.file_modification_time")
            >= timestamp_ntz_lit(written_since).cast("timestamp")
        )
    return normalize_raw(raw_df, index)


def list_day_partitions(
    spark: SparkSession, path: str, days: Collection[dt.date]
) -> list[str]:
    """List the partition paths for ``days`` in a history partitioned by day, or by index and then day."""
    patterns = [
        f"{path}/{prefix}{build_partition_glob('anomesdia', days)}"
        for prefix in ("", "indice=*/")
        if days
    ]
    return [
        partition_path
        for pattern in patterns
        for partition_path in glob_paths(spark, pattern)
    ]


def normalize_raw(raw_df: DataFrame, index: str) -> DataFrame:
    """Normalize a file scan or stream from `STORED_RAW_SCHEMA` to `schemas.RAW_SCHEMA`. The input may mix:

    * files whose rows already contain ``file_path`` and ``modified_at``;
    * extract job output, where each run is treated as one file;
    * plain single-snapshot files, whose path and modification time come from file metadata.

    A null ``indice``, as in a single-index store, defaults to ``index``.
    """
    source_path = decode_path(F.col("_metadata.file_path"))
    file_modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw_df.withColumns(
        {
            "indice": F.coalesce("indice", F.lit(index)),
            "file_path": F.coalesce(
                "file_path", run_file_name(F.col("run_id")), source_path
            ),
            "modified_at": F.coalesce("modified_at", "started_at", file_modified_at),
        }
    ).select(*StructType.fromDDL(schemas.RAW_SCHEMA).names)


def _scan_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.withColumn(
        "modificationTime", F.col("modificationTime").cast("timestamp_ntz")
    )


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the Parquet files under ``root`` as `schemas.LISTING_SCHEMA` rows, without opening them."""
    files_df = _scan_files(spark, root, "*.parquet")
    return files_df.select("path", "modificationTime", "length").toDF(
        "file_path", "modified_at", "size_bytes"
    )


def read_export_files(
    spark: SparkSession, root: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Read the ``*.json`` files under ``root`` as `schemas.EXPORTS_SCHEMA` rows.

    Each file's index comes from its ``indice=CODE`` partition directory, falling back to ``index``.
    """
    return _scan_files(spark, root, "*.json").select(
        F.xxhash64("path", "modificationTime").alias("export_id"),
        F.coalesce(partition_index(F.col("path")), F.lit(index)).alias("indice"),
        F.col("modificationTime").alias("exported_at"),
        F.col("content").cast("string").alias("content"),
    )
