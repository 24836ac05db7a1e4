"""Streaming job runner and file stream sources."""

import datetime as dt
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from weightbook.functions.paths import decode_path, partition_date, partition_index
from weightbook.scratch import new_scratch_path
from weightbook.session import get_missing_defaults
from weightbook.settings import overridden
from weightbook.sources.tables import (
    DEFAULT_INDEX,
    STORED_RAW_SCHEMA,
    normalize_raw,
    list_day_partitions,
    read_table,
)

# State is unbounded without watermarks, so store it on disk rather than on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
POLL_SECONDS = 10


@dataclass(frozen=True)
class StreamJob:
    """A job's unstarted streaming queries and a reader for their output table.

    ``prepare`` is called before each start, for work that a new batch would not trigger.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] = lambda: None

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the queries with a trigger such as ``processingTime="1 minute"``."""
        self.prepare()
        with overridden(
            self.spark, STATE_STORE_CONFIG | get_missing_defaults(self.spark)
        ):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def run_available(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output table."""
        return self.run(availableNow=True)

    def run(self, **trigger: object) -> DataFrame:
        """Start the queries and block until all terminate or one fails. Return the output table."""
        queries = self.start(**trigger)
        try:
            while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent."""
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_handler)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. Rows that share a key must be identical, and the schema must be flat.

    Spark's streaming deduplication shuffles all rows for a key to one task, so a heavily duplicated message would
    stall that task. To limit this skew, duplicates are first dropped map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def _create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark ignores files whose modification time is more than a week older than the latest file's.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox`` or any of its subdirectories."""
    reader = _create_file_stream_reader(spark, schema, files_per_batch)
    return reader.parquet(inbox, recursiveFileLookup=True, pathGlobFilter="*.parquet")


def read_raw_stream(
    spark: SparkSession, inbox: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Stream the raw history, which may initially be empty, in the same format as `read_raw`.

    Files with no date in either their rows or their path are not snapshots and are skipped.
    """
    return _normalize_raw_with_path_dates(
        read_parquet_stream(spark, inbox, STORED_RAW_SCHEMA), index
    )


def arrived_raw(
    spark: SparkSession, inbox: str, index: str, days: Collection[dt.date]
) -> DataFrame:
    """Batch-read the same rows as `read_raw_stream`, pruning to ``days`` if the history is partitioned by day."""
    paths = list_day_partitions(spark, inbox, days) or [inbox]
    raw_df = spark.read.schema(STORED_RAW_SCHEMA).parquet(
        *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return _normalize_raw_with_path_dates(raw_df, index)


def _normalize_raw_with_path_dates(raw_df: DataFrame, index: str) -> DataFrame:
    path = decode_path(F.col("_metadata.file_path"))
    partition_columns = {
        "indice": F.coalesce("indice", decode_path(partition_index(path))),
        "anomesdia": F.coalesce("anomesdia", partition_date(path)),
    }
    return normalize_raw(raw_df.withColumns(partition_columns), index).filter(
        F.col("anomesdia").isNotNull()
    )


def replay(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, to rebuild a job's state.

    The table is streamed in place unless it has too few files, in which case it is first copied into smaller ones.
    """
    df = read_table(spark, path, schema)
    n_target_files = n_batches * spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < n_batches:
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / n_target_files)
        ).parquet(path)
        df = read_table(spark, path, schema)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / n_batches))
    return (
        _create_file_stream_reader(spark, schema, files_per_batch)
        .parquet(path)
        .select(*df.columns)
    )
