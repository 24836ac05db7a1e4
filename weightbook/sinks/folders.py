"""Partitioned Parquet or JSON directories with idempotent writes.

Every write is a standard Spark append or partition overwrite, so a lost executor only causes a retry.
Plain directories are not transactional: a table must have only one writer at a time.
"""

import datetime as dt
import math
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weightbook.operators.joins import (
    Lookup,
    coded_join,
    requires_shuffle,
    build_lookup,
    lookup_join,
)
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.settings import FILE_ROWS, INDEX_BUCKETS
from weightbook.storage import build_partition_glob, glob_paths, path_exists

# Bucket directory names encode the bucket count, e.g. ``bucket_of_16=3``, so it stays fixed for the table's lifetime.
BUCKET_COLUMN_PREFIX = "bucket_of_"
CORES_PER_BUCKET = 16
# Minimum bucket count for a table with no other partition column.
MIN_STANDALONE_BUCKETS = 16


class Partitioning(NamedTuple):
    """A partition column and the expression that derives its value from a source ``column``.

    Values are days, months or hash buckets, so their cardinality is bounded regardless of data volume.
    """

    name: str
    value: Column
    column: str

    @property
    def values(self) -> Column:
        """Aggregate expression that collects the distinct partition values."""
        return F.collect_set(self.value)


def by_day(column: str = "anomesdia") -> Partitioning:
    """Partition by the value of a date column."""
    return Partitioning(column, F.col(column), column)


def by_month(column: str = "anomesdia") -> Partitioning:
    """Partition by the month of a date or timestamp column, for tables with few rows per day."""
    return Partitioning("month", F.trunc(F.col(column).cast("date"), "month"), column)


def by_bucket(
    buckets: int = MIN_STANDALONE_BUCKETS, column: str = "indice"
) -> Partitioning:
    """Hash-partition a key column into a fixed number of buckets."""
    return Partitioning(
        f"{BUCKET_COLUMN_PREFIX}{buckets}",
        F.pmod(F.hash(column), F.lit(buckets)),
        column,
    )


def by_index(spark: SparkSession, path: str) -> Partitioning:
    """Bucket by index, using the bucket count of the table at ``path`` or the session default for a new table."""
    return by_bucket(
        _get_stored_bucket_count(spark, path)
        or max(_get_default_bucket_count(spark), MIN_STANDALONE_BUCKETS)
    )


def _get_stored_bucket_count(spark: SparkSession, path: str) -> int | None:
    bucket_path = next(glob_paths(spark, f"{path}/{BUCKET_COLUMN_PREFIX}*=*"), None)
    return bucket_path and int(
        bucket_path.rpartition(BUCKET_COLUMN_PREFIX)[2].partition("=")[0]
    )


def _get_default_bucket_count(spark: SparkSession) -> int:
    return INDEX_BUCKETS.of(spark) or math.ceil(
        spark.sparkContext.defaultParallelism / CORES_PER_BUCKET
    )


def collect_partition_values(
    df: DataFrame, partitioning: Partitioning | None = None
) -> set:
    """Return the distinct partition values in ``df`` (days by default)."""
    partition_expr = (partitioning or by_day()).value
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


class FolderTable:
    """A directory-backed table with a declared schema, partitioned by day by default.

    A ``bucketed`` table subdivides each partition by index, so a change to one index rewrites only its bucket.
    The *leaves* are the lowest-level partition directories, which hold the data files and are overwritten as a unit.

    Rows are shuffled by leaf partition before writing, unless the caller marks them as ``clustered``, meaning
    each task holds rows for only a few leaves. This affects the number of files, never the table's contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning or by_day()
        self.file_format = file_format
        self.levels = [self.partitioning]
        if bucketed:
            partition_path = next(
                glob_paths(spark, f"{self.path}/{self.partitioning.name}=*"), None
            )
            n_buckets = (
                (_get_stored_bucket_count(spark, partition_path) or 1)
                if partition_path
                else _get_default_bucket_count(spark)
            )
            self.levels += [by_bucket(n_buckets)] if n_buckets > 1 else []

    @property
    def buckets(self) -> dict[str, Column]:
        """The bucket subpartition column, if any, as a mapping from name to expression."""
        return {level.name: level.value for level in self.levels[1:]}

    def is_clustered(self, df: DataFrame) -> bool:
        """Check whether writing ``df`` without a shuffle would produce large enough files. This scans ``df``.

        A DataFrame whose plan requires a shuffle is too expensive to compute twice and is treated as unclustered.
        """
        if requires_shuffle(df):
            return False
        file_keys_df = df.select(
            F.spark_partition_id(),
            *(level.value.alias(level.name) for level in self.levels),
        )
        avg_rows_per_file = (
            file_keys_df.groupBy(*file_keys_df.columns)
            .count()
            .agg(F.avg("count"))
            .first()[0]
        )
        return (avg_rows_per_file or 0) >= FILE_ROWS.of(self.spark)

    def holds(self, partitions: Collection | None = None) -> bool:
        """Check whether the table, or any of the given partitions, exists in storage."""
        return path_exists(self.spark, self._folders(partitions))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, listing files only in the given partitions. The result is empty before the first write."""
        return self._load(glob_paths(self.spark, self._folders(partitions)))

    def append(self, df: DataFrame, clustered: bool = False) -> set:
        """Append ``df`` and return the partitions written."""
        return set(self._write(df, "append", clustered).partitions)

    def append_missing(
        self, df: DataFrame, key_columns: list[str], clustered: bool = False
    ) -> None:
        """Append only rows whose key is not already in the table. This also completes an interrupted append."""
        if self.holds():
            df, metrics = materialize_with_metrics(
                df.select(*self.schema.names), partitions=self.partitioning.values
            )
            if not metrics.partitions:
                return
            df = df.join(self.read(metrics.partitions), key_columns, "left_anti")
            clustered = False
        self.append(df, clustered)

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> set:
        """Fully overwrite the partitions present in ``df`` and return their values."""
        metrics = self._write(df, "overwrite", clustered)
        if len(self.levels) > 1:
            for leaf in self._stored_leaves(metrics.partitions) - set(metrics.leaves):
                self._clear(leaf)
        return set(metrics.partitions)

    def replace_days(
        self,
        df: DataFrame,
        start_date: dt.date | None,
        end_date: dt.date | None,
        clustered: bool = False,
    ) -> None:
        """Overwrite an inclusive date range with ``df``, clearing any day in the range that has no new rows.

        A missing bound defaults to the earliest or latest day in ``df``. ``df`` must not be read from this table.
        """
        written_days = self.replace_partitions(df, clustered)
        start_date, end_date = start_date or min(
            written_days, default=dt.date.max
        ), end_date or max(written_days, default=dt.date.min)
        existing_days = {
            dt.date.fromisoformat(path.rpartition("=")[2])
            for path in glob_paths(self.spark, self._folders(["*"]))
        }
        for leaf in self._stored_leaves(
            [
                day
                for day in existing_days - written_days
                if start_date <= day <= end_date
            ]
        ):
            self._clear(leaf)

    def upsert(
        self,
        df: DataFrame,
        key_columns: list[str],
        known_keys: DataFrame | None = None,
        clustered: bool = False,
    ) -> None:
        """Insert ``df``, replacing all existing rows with a matching key. Only affected leaves are rewritten.

        If a cheaper source of exactly these keys and their partition column is available, pass it as
        ``known_keys`` to avoid materializing ``df``.
        """
        if self.holds():
            if known_keys is None:
                df = known_keys = materialize(self._conformed(df))
            keys_to_replace, leaves = self._keys(known_keys, key_columns)
            if leaves:
                self._rewrite(
                    self._others(keys_to_replace, leaves),
                    self._conformed(df),
                    clustered,
                )
                return
        self._write(df, "overwrite", clustered)

    def replace_groups(
        self, df: DataFrame, key_columns: list[str], scope: DataFrame
    ) -> None:
        """Like `upsert`, but replace every key in ``scope``, deleting those that have no rows in ``df``.

        ``scope`` must include all keys in ``df`` and the columns that the table is partitioned on.
        """
        if not self.holds():
            self._write(df, "overwrite")
            return
        df, metrics = materialize_with_metrics(
            self._conformed(df), leaves=self._leaves()
        )
        keys_to_replace, leaves = self._keys(scope, key_columns)
        delete_only_leaves = leaves - set(metrics.leaves)
        nonempty_leaves = delete_only_leaves and set(
            self._others(keys_to_replace, delete_only_leaves)
            .agg(self._leaves())
            .first()[0]
        )
        self._rewrite(self._others(keys_to_replace, leaves), df)
        for leaf in delete_only_leaves - nonempty_leaves:
            self._clear(leaf)

    def _rewrite(
        self, retained_df: DataFrame, new_df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite leaves with their retained and new rows. Retained rows are shuffled only to compact small files."""
        if self.is_clustered(retained_df):
            self._write(
                retained_df.union(new_df if clustered else self._rebalanced(new_df)),
                "overwrite",
                True,
            )
        elif clustered:
            self._write(self._rebalanced(retained_df).union(new_df), "overwrite", True)
        else:
            self._write(retained_df.union(new_df), "overwrite")

    def _leaves(self) -> Column:
        """Build an aggregate expression that collects the distinct leaf paths, relative to the table root."""
        path_format = "/".join(f"{level.name}=%s" for level in self.levels)
        if len(self.levels) == 1:
            return F.transform(
                self.partitioning.values,
                lambda value: F.format_string(path_format, value.cast("string")),
            )
        return F.transform(
            F.collect_set(
                F.struct(*(level.value.alias(level.name) for level in self.levels))
            ),
            lambda leaf: F.format_string(
                path_format, *(leaf[level.name].cast("string") for level in self.levels)
            ),
        )

    def _stored_leaves(self, partitions: Collection) -> set[str]:
        pattern = "/".join(
            [
                self._folders(partitions),
                *(f"{level.name}=*" for level in self.levels[1:]),
            ]
        )
        return {
            "/".join(path.split("/")[-len(self.levels) :])
            for path in glob_paths(self.spark, pattern)
        }

    def _keys(self, df: DataFrame, key_columns: list[str]) -> tuple[Lookup, set[str]]:
        """Return a lookup of the distinct keys in ``df`` and the existing leaf partitions they map to."""
        columns = dict.fromkeys(
            [*key_columns, *(level.column for level in self.levels)]
        )
        keys = build_lookup(
            df.select(*columns).distinct(),
            partitions=self.partitioning.values,
            leaves=self._leaves(),
        )
        leaves = self._stored_leaves(keys.figures.partitions) & set(keys.figures.leaves)
        return keys._replace(rows=keys.rows.select(*key_columns)), leaves

    def _others(self, keys: Lookup, leaves: Collection[str]) -> DataFrame:
        """Anti-join the given leaf partitions against a lookup from `_keys`, returning the rows to retain."""
        join_fn = coded_join if keys.rows.columns == INDEX_DAY_KEY else lookup_join
        return self._conformed(
            join_fn(self._read_leaves(leaves), keys, keys.rows.columns, "left_anti")
        )

    def _read_leaves(self, leaves: Collection[str]) -> DataFrame:
        return self._load(f"{self.path}/{leaf}" for leaf in sorted(leaves))

    def _load(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return self._no_rows()
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load(paths).select(*self.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _observed(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Attach an Observation that reports the ``partitions`` and ``leaves`` of ``df`` once it is written."""
        observation = Observation()
        return (
            df.observe(
                observation,
                self.partitioning.values.alias("partitions"),
                self._leaves().alias("leaves"),
            ),
            observation,
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small leaf goes to one task (and one file) and a skewed leaf is split across tasks."""
        partition_exprs = {level.name: level.value for level in self.levels}
        return self._conformed(
            self._conformed(df)
            .withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
        )

    def _write(self, df: DataFrame, mode: str, clustered: bool = False) -> Row:
        """Append to or overwrite the leaves present in ``df``, and return the ``partitions`` and ``leaves`` written."""
        partition_exprs = {level.name: level.value for level in self.levels}
        df = self._conformed(df) if clustered else self._rebalanced(df)
        observed_df, observation = self._observed(df.withColumns(partition_exprs))
        observed_df.write.partitionBy(*partition_exprs).save(
            self.path, self.file_format, mode, partitionOverwriteMode="dynamic"
        )
        return Row(**observation.get)

    def _clear(self, leaf: str) -> None:
        """Truncate a leaf by overwriting its path directly, since dynamic overwrite skips leaves with no new rows."""
        empty_df = self._no_rows().drop(self.partitioning.name)
        empty_df.write.save(f"{self.path}/{leaf}", self.file_format, "overwrite")

    def _folders(self, partitions: Collection | None) -> str:
        return (
            self.path
            if partitions is None
            else f"{self.path}/{build_partition_glob(self.partitioning.name, partitions)}"
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


def upsert_table(
    df: DataFrame,
    path: str,
    key_columns: list[str],
    partitioning: Partitioning | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``df`` on ``key_columns`` into a table with the same schema, and return the table's contents."""
    table = FolderTable(df.sparkSession, path, df.schema, partitioning)
    if scope is None:
        table.upsert(df, key_columns)
    else:
        table.replace_groups(df, key_columns, scope)
    return table.read()
