"""Parquet directories registered in the session catalog so they can be queried by name."""

import datetime as dt
from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from weightbook.schemas import REFINED_SCHEMA
from weightbook.scratch import materialize, materialize_with_metrics, new_scratch_path
from weightbook.settings import SHUFFLE_PARTITIONS, overridden
from weightbook.sinks.folders import (
    BUCKET_COLUMN_PREFIX,
    FolderTable,
    by_bucket,
    collect_partition_values,
)
from weightbook.sinks.small_files import (
    HIVE_DEFAULT_PARTITION,
    can_write_partitions,
    write_partitions,
)
from weightbook.storage import glob_paths, path_exists, qualify_path

# Catalog name of the refined table.
REFINED_TABLE = "acoes_refined"

# Matches tickers that are safe as a directory name on any file system, even after Spark escapes them.
SAFE_PARTITION_VALUE_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__)[ -~]{1,64}\z"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
PARTITIONS_PER_STATEMENT = 2_000


class CatalogTable(FolderTable):
    """An external catalog table partitioned by ``anomesdia``, and then by bucket if it has more than one.

    Instantiating it creates the table or adds any missing columns. Existing files are never rewritten for
    a new column, which reads as null. Columns added by other jobs come after the declared ones.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, schema: str | StructType
    ) -> None:
        # Qualify the path, or the catalog would resolve a relative one against the warehouse directory.
        super().__init__(spark, qualify_path(spark, path), schema, bucketed=True)
        self.name = name
        self.foreign_fields = self._publish()
        self.schema = StructType([*self.schema, *self.foreign_fields])

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to the given partitions."""
        df = self.spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", {"name": self.name}
        ).select(*self.schema.names)
        return (
            df
            if partitions is None
            else df.filter(F.col("anomesdia").isin(list(partitions)))
        )

    def _publish(self) -> list[StructField]:
        """Create or update the catalog entry, and return the columns added by other jobs."""
        if self.spark.catalog.tableExists(self.name):
            # While a table is empty, its bucket count is recorded only in the catalog.
            bucket_columns = [
                column
                for column in self.spark.table(self.name).columns
                if column.startswith(BUCKET_COLUMN_PREFIX)
            ]
            self.levels[1:] = [
                by_bucket(int(column.removeprefix(BUCKET_COLUMN_PREFIX)))
                for column in bucket_columns
            ]
        bucket_fields = [
            StructField(level.name, IntegerType()) for level in self.levels[1:]
        ]
        return self._register(
            self.name, bucket_fields, [level.name for level in self.levels]
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        missing_fields = [
            field for field in self.foreign_fields if field.name not in df.columns
        ]
        return super()._conformed(
            df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in missing_fields
                }
            )
        )

    def _write(self, df: DataFrame, mode: str, clustered: bool = False) -> Row:
        metrics = super()._write(df, mode, clustered)
        if metrics.leaves:
            partition_clauses = " ".join(
                f"PARTITION ({_partition_spec(leaf)})"
                for leaf in sorted(metrics.leaves)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.catalog.refreshTable(self.name)
        return metrics

    def _clear(self, leaf: str) -> None:
        super()._clear(leaf)
        self.spark.catalog.refreshTable(self.name)

    def _register(
        self, name: str, helper_fields: list[StructField], partition_columns: list[str]
    ) -> list[StructField]:
        catalog = self.spark.catalog
        expected_schema = StructType([*self.schema.toNullable(), *helper_fields])
        if not catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE {name} ({expected_schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_sql_literal(self.path)}"
            )
            if self.holds():
                catalog.recoverPartitions(name)
            return []

        catalog.refreshTable(name)
        location = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }.get("Location")
        partitioned_by = [
            column.name for column in catalog.listColumns(name) if column.isPartition
        ]
        if (
            partitioned_by != partition_columns
            or qualify_path(self.spark, location) != self.path
        ):
            raise ValueError(
                f"Table {name} lies in {location} and is partitioned by {partitioned_by}, "
                f"but this job writes to {self.path} by {partition_columns}."
            )
        existing_schema = self.spark.table(name).schema
        new_fields = [
            field
            for field in expected_schema
            if field.name not in existing_schema.names
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        return [
            field
            for field in existing_schema
            if field.name not in expected_schema.names
        ]


class open_refined_table(CatalogTable):
    """A table ``NAME_files`` partitioned by ``anomesdia`` and then ``ticker``, exposed through the view ``NAME``.

    A ticker that is not a safe directory name, such as ``""``, goes to the null partition and is preserved in the
    ``odd_ticker`` column. The view restores the original ticker, and filtering on it still prunes partitions.
    """

    @property
    def files_table(self) -> str:
        return f"{self.name}_files"

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the view, coalescing so that Spark does not launch a task for every few tickers, however small."""
        n_tasks = max(
            SHUFFLE_PARTITIONS.of(self.spark),
            self.spark.sparkContext.defaultParallelism,
        )
        return super().read(partitions).coalesce(n_tasks)

    def replace_days(
        self,
        df: DataFrame,
        start_date: dt.date | None,
        end_date: dt.date | None,
        clustered: bool = False,
    ) -> None:
        if start_date and start_date == end_date:
            self._overwrite_day(df, f"anomesdia={start_date}")
        else:
            super().replace_days(df, start_date, end_date, clustered)

    def _publish(self) -> list[StructField]:
        self.levels = [self.partitioning]
        extra_fields = self._register(
            self.files_table,
            [StructField("odd_ticker", StringType())],
            ["anomesdia", "ticker"],
        )
        columns = [f"`{field.name}`" for field in [*self.schema, *extra_fields]]
        fallback_columns = [
            "odd_ticker" if name == "`ticker`" else name for name in columns
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS "
            f"SELECT {', '.join(columns)} FROM {self.files_table} WHERE ticker IS NOT NULL UNION ALL "
            f"SELECT {', '.join(fallback_columns)} FROM {self.files_table} WHERE ticker IS NULL"
        )
        return extra_fields

    def _read_leaves(self, leaves: Collection[str]) -> DataFrame:
        return self.read(
            [dt.date.fromisoformat(leaf.partition("=")[2]) for leaf in leaves]
        )

    def _write(self, df: DataFrame, mode: str, clustered: bool = False) -> Row:
        """Write all days in one job, except those where dynamic overwrite would leave a stale ticker partition."""
        if mode == "append" or not self.holds():
            observed_df, observation = self._observed(self._in_folders(df))
            observed_df.write.insertInto(self.files_table)
            return Row(**observation.get)

        df, metrics = materialize_with_metrics(
            self._conformed(df),
            partitions=self.partitioning.values,
            leaves=self._leaves(),
        )
        day_col = F.col("anomesdia")
        days_with_deletes = collect_partition_values(
            self.read(metrics.partitions).join(df, ["anomesdia", "ticker"], "left_anti")
        )
        with overridden(self.spark, {OVERWRITE_MODE: "dynamic"}):
            self._in_folders(
                df.filter(~day_col.isin(list(days_with_deletes)))
            ).write.insertInto(self.files_table, overwrite=True)
        for day in sorted(days_with_deletes):
            self._overwrite_day(df.filter(day_col == day), f"anomesdia={day}")
        return metrics

    def _clear(self, leaf: str) -> None:
        self._insert_day(self._no_rows(), leaf)

    def _in_folders(self, df: DataFrame) -> DataFrame:
        ticker = F.col("ticker")
        is_safe = ticker.rlike(SAFE_PARTITION_VALUE_PATTERN)
        return (
            self._conformed(df)
            .withColumns(
                {
                    "ticker": F.when(is_safe, ticker),
                    "odd_ticker": F.when(~is_safe, ticker),
                }
            )
            .select(*self.spark.table(self.files_table).columns)
            .repartition(
                SHUFFLE_PARTITIONS.of(self.spark), "anomesdia", "ticker", "odd_ticker"
            )
        )

    def _overwrite_day(self, df: DataFrame, leaf: str) -> None:
        """Overwrite one day, keeping the old data until the new rows are computed.

        Ticker partitions are registered in the catalog only after all of them are written.
        """
        output_df = self._in_folders(df).drop("anomesdia")
        if not can_write_partitions(output_df, self.path):
            self._insert_day(df, leaf)
            return
        output_df = materialize(output_df)
        self._clear(leaf)
        tickers = write_partitions(output_df, f"{self.path}/{leaf}", "ticker")
        day_spec = _partition_spec(leaf)
        while batch := list(islice(tickers, PARTITIONS_PER_STATEMENT)):
            partition_clauses = " ".join(
                f"PARTITION ({day_spec}, ticker = {_sql_literal(ticker or HIVE_DEFAULT_PARTITION)})"
                for ticker in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.files_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.catalog.refreshTable(self.files_table)

    def _insert_day(self, df: DataFrame, leaf: str) -> None:
        target = f"{self.files_table} PARTITION ({_partition_spec(leaf)}, ticker)"
        with overridden(self.spark, {OVERWRITE_MODE: "static"}):
            output_df = self._in_folders(df).drop("anomesdia")
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{stored}}", stored=output_df
            )


def open_refined(
    spark: SparkSession,
    lake_path: str,
    name: str = REFINED_TABLE,
    schema: str = REFINED_SCHEMA,
    by_ticker: bool = False,
) -> CatalogTable:
    """Open the refined table, stored in the ``refined`` directory under ``lake_path``.

    Partitioning by day and ticker speeds up single-security lookups at the cost of many small files.
    A table created with that layout keeps it.
    """
    path = f"{lake_path}/refined"
    first_day_path = next(glob_paths(spark, f"{path}/anomesdia=*"), None)
    if (
        first_day_path
        and by_ticker
        and path_exists(spark, f"{first_day_path}/*.parquet")
    ):
        raise ValueError(f"{path} is partitioned by day only.")
    by_ticker = by_ticker or (
        first_day_path and path_exists(spark, f"{first_day_path}/ticker=*")
    )
    return (open_refined_table if by_ticker else CatalogTable)(
        spark, name, path, schema
    )


def create_scratch_lake(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a scratch database for an isolated run, and return its path and qualified refined table name."""
    lake_path = new_scratch_path(spark, label)
    database = lake_path.rpartition("/")[2]
    spark.sql(f"CREATE DATABASE {database} LOCATION {_sql_literal(lake_path)}")
    return lake_path, f"{database}.{REFINED_TABLE}"


def _sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping ``${name}`` to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def _partition_spec(leaf: str) -> str:
    return ", ".join(
        f"{name} = {_sql_literal(value)}"
        for name, value in (part.split("=") for part in leaf.split("/"))
    )
