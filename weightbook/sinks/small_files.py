"""Writer for large numbers of small partitions on a mounted file system.

On such file systems, Spark's writer spends far longer opening and committing a small file than writing its rows, and
moves directories into place sequentially. Here Spark only distributes the rows, and each task writes its own partitions.
"""

import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

LOCAL_FILE_SCHEME = "file:"
# Types that Spark reads identically whether the Parquet file was written by Arrow or by Spark.
SUPPORTED_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
}
# Encoding of printable ASCII special characters and nulls in partition directory names.
PARTITION_PATH_ESCAPES = {
    ord(character): f"%{ord(character):02X}" for character in "\"#%'*/:=?[\\]^{"
}
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def can_write_partitions(df: DataFrame, path: str) -> bool:
    """Check whether `write_partitions` can write ``df`` under the given fully qualified path."""
    return path.startswith(LOCAL_FILE_SCHEME) and all(
        dtype in SUPPORTED_TYPES for _, dtype in df.dtypes
    )


def write_partitions(df: DataFrame, path: str, column: str) -> Iterator[str | None]:
    """Write ``df`` as Parquet partitioned by a printable ASCII ``column``, and return the partition values.

    ``df`` must be deterministically partitioned by that column. Each file is renamed into place only once it is
    complete, and a retried task uses the same final name, so retries do not create duplicates.
    """
    root = path.removeprefix(LOCAL_FILE_SCHEME)
    write_id = uuid.uuid4().hex

    def split_by_partition_value(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[column])
            data_batch = batch.drop_columns([column])
            bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
            for value, (start, end) in zip(
                runs.values.to_pylist(), bounds, strict=True
            ):
                yield value, data_batch.slice(start, end - start)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for value, slices in itertools.groupby(
            split_by_partition_value(batches), lambda pair: pair[0]
        ):
            partition_dir = Path(
                root,
                f"{column}={value.translate(PARTITION_PATH_ESCAPES) if value else HIVE_DEFAULT_PARTITION}",
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path, (_, first_batch) = (
                partition_dir / f".{write_id}-{task_context.taskAttemptId()}",
                next(slices),
            )
            with pa.OSFile(str(temp_path), "wb") as file, pq.ParquetWriter(
                file, first_batch.schema, store_schema=False
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in slices:
                    writer.write_batch(batch)
            temp_path.replace(
                partition_dir
                / f"part-{task_context.partitionId():05d}-{write_id}.snappy.parquet"
            )
        yield from ()

    df.sortWithinPartitions(column).mapInArrow(write_batches, df.schema).write.save(
        format="noop", mode="append"
    )
    return (row[0] for row in df.select(column).distinct().toLocalIterator())
