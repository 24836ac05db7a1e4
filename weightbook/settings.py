"""Thresholds at which operators switch execution strategies. They are session configs and never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer session config and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size is below this threshold.
BROADCAST_BYTES = IntSetting("spark.weightbook.broadcastBytes", 64 * 1024 * 1024)
# A join key or ordered group with more rows than this is treated as skewed and split across tasks.
HOT_GROUP_ROWS = IntSetting("spark.weightbook.hotGroupRows", 200_000)
# A join is not treated as many-to-many unless some row has more matches than this.
JOIN_FAN_OUT = IntSetting("spark.weightbook.joinFanOut", 32)
# Approximate rows per key, from each side, in one block of a many-to-many join.
JOIN_BLOCK_ROWS = IntSetting("spark.weightbook.joinBlockRows", 1_000)
# Number of index hash buckets for a new table; 0 means one bucket per 16 cores.
INDEX_BUCKETS = IntSetting("spark.weightbook.indexBuckets", 0)
# Skip the shuffle before a write if the output files would average at least this many rows.
FILE_ROWS = IntSetting("spark.weightbook.fileRows", 10_000)
# Sorting a history uses more tasks than there are shuffle partitions if each would otherwise exceed this many rows.
SORT_ROWS = IntSetting("spark.weightbook.sortRows", 500_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
