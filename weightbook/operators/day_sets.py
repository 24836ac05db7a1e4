"""Date sets encoded as bitmasks, so that each key needs one row per *span* of days instead of one per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.joins import FIELD_BYTES, build_lookup
from weightbook.settings import BROADCAST_BYTES

# One bit of the 64-bit long is reserved for the sign or for the day before the span.
SPAN_DAYS = 63


def span_start(day: Column) -> Column:
    """Return the first day of the span containing ``day``."""
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(SPAN_DAYS)))


def day_bit(day: Column, start: Column) -> Column:
    """Return a bitmask with only the bit for ``day`` set, where bit 0 represents ``start``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(day, start))


def bitmask_to_days(bitmask: Column, start: Column) -> Column:
    """Decode a bitmask into an array of dates."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(SPAN_DAYS)),
        lambda offset: F.getbit(bitmask, offset) == 1,
    )
    return F.transform(offsets, lambda offset: F.date_add(start, offset))


def get_max_filter_slots(spark: SparkSession) -> int:
    """Return the maximum number of bitmasks that `prefilter_by_key_and_day` may broadcast."""
    return BROADCAST_BYTES.of(spark) // (2 * FIELD_BYTES)


def prefilter_by_key_and_day(
    df: DataFrame, target_keys: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose ``key`` and ``anomesdia`` may be in ``target_keys``, without shuffling ``df``.

    Keys are hashed into as many slots as can be broadcast, regardless of the number of keys. There are no
    false negatives, but hash collisions cause false positives, so an exact filter must follow.
    """
    n_slots = get_max_filter_slots(df.sparkSession)
    if n_slots < 1:
        return df
    day = F.col("anomesdia")
    slot = F.pmod(F.xxhash64(key, span_start(day)), F.lit(n_slots))
    bit = day_bit(day, span_start(day))
    slot_masks = build_lookup(
        target_keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_days"))
    )
    return df.join(
        slot_masks.hinted,
        (slot == F.col("_slot")) & (F.col("_days").bitwiseAND(bit) != 0),
        "left_semi",
    )
