"""Helpers for passing rows to NumPy code in bounded batches, regardless of partition or group size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weightbook.llm.arrays import byte_offsets, list_offsets, run_offsets
from weightbook.operators.joins import lookup_join
from weightbook.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS, overridden

# Target input size per batch function call. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 2 << 20
# Use a lower broadcast threshold: text rows are wide and the Python workers need memory alongside the JVM.
MAX_BROADCAST_BYTES = 8 << 20

Arrays = Sequence[pa.Array | np.ndarray | list]


def limit_resource_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps broadcast size and removes shuffle files once a job's result is stored."""
    return overridden(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            BROADCAST_BYTES.key: min(BROADCAST_BYTES.of(spark), MAX_BROADCAST_BYTES),
        },
    )


class _PickleByValue:
    """Wrapper that unpickles as its value, using cloudpickle. A plain broadcast pickles classes only by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so that each worker receives it once and reuses it across tasks."""
    # The training sample has been freed by now, but Arrow's pool would retain that memory for the whole job.
    pa.default_memory_pool().release_unused()
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_batches(
    df: DataFrame,
    func: Callable[..., Arrays],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each batch of about ``max_bytes``. It may return columns of any length."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _split_batch(batch.columns, max_bytes):
                yield pa.record_batch(list(func(*columns)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def batch_column(
    func: Callable[..., Arrays], schema: str, *input_cols: Column
) -> Column:
    """Like `map_batches`, but return a struct column. ``func`` must produce one output row per input row."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(list(func(*chunk)), schema=arrow_schema)
            for chunk in _split_batch(arrays, BATCH_BYTES)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(*input_cols)


def _split_batch(
    columns: Sequence[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield consecutive slices of about ``max_bytes``. An oversized row is never split."""
    row_offsets = sum(map(_cumulative_byte_offsets, columns))[:-1]
    for start, end in pairwise(run_offsets(row_offsets // max_bytes)):
        yield [column[start:end] for column in columns]
    # Workers are reused across tasks, and Arrow's pool would keep each idle worker at its peak memory usage.
    pa.default_memory_pool().release_unused()


def _cumulative_byte_offsets(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _cumulative_byte_offsets(column.flatten())[list_offsets(column)]
    if pa.types.is_primitive(column.type):
        return 8 * np.arange(len(column) + 1)
    return byte_offsets(column)


def with_salt(
    df: DataFrame, key: str, id_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Salt each key by hashing its rows to a ``slice``, one of ``slices`` buckets weighing about ``capacity`` each."""
    bucket_counts = df.groupBy(key).agg(
        F.ceil(F.sum(weight) / capacity).alias("slices")
    )
    joined_df = lookup_join(
        df, bucket_counts.where(F.col("slices") > 1), [key], "left", spread_by=id_col
    )
    return joined_df.fillna(1, ["slices"]).withColumn(
        "slice", F.pmod(F.xxhash64(key, id_col), "slices")
    )


def with_grid(
    df: DataFrame, key: str, id_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate rows across a grid so that each ``host``/non-host pair within a key shares exactly one ``cell``.

    Both sides of a large group are hashed into buckets of about ``capacity``, and each cell pairs two buckets.
    """
    is_host = F.col("host")
    grid_sizes = df.groupBy(key).agg(
        F.ceil(F.sum(F.when(is_host, weight)) / capacity).alias("rows"),
        F.ceil(F.sum(F.when(~is_host, weight)) / capacity).alias("columns"),
    )
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    other_bucket = F.col("across")
    bucket = F.pmod(F.xxhash64(id_col), F.when(is_host, n_rows).otherwise(n_cols))
    return (
        lookup_join(
            df,
            grid_sizes.where(F.greatest(n_rows, n_cols) > 1),
            [key],
            "left",
            spread_by=id_col,
        )
        .fillna(1, ["rows", "columns"])
        .withColumn(
            "across",
            F.explode(
                F.sequence(F.lit(0), F.when(is_host, n_cols).otherwise(n_rows) - 1)
            ),
        )
        .withColumn(
            "cell",
            F.when(is_host, bucket * n_cols + other_bucket).otherwise(
                other_bucket * n_cols + bucket
            ),
        )
        .drop("rows", "columns", "across")
    )


def map_cells(
    df: DataFrame,
    cell_keys: list[str],
    columns: list[str],
    func: Callable[..., Iterable[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cell's ``columns``, passed as NumPy arrays. It returns the output columns.

    The caller must bound cell sizes with `with_salt` or `with_grid`. Each Arrow batch holds many cells.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = batch.column(0)
            arrays = [
                field.to_numpy(zero_copy_only=False)
                for field in cells.flatten().flatten()
            ]
            cell_bounds = pairwise(list_offsets(cells))
            results = [
                func(*(column[start:end] for column in arrays))
                for start, end in cell_bounds
            ]
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in zip(*results)],
                schema=arrow_schema,
            )

    partitioned_df = df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), *cell_keys)
    grouped_df = partitioned_df.groupBy(*cell_keys).agg(
        F.collect_list(F.struct(*columns)).alias("members")
    )
    return grouped_df.select("members").mapInArrow(process_partition, schema)
