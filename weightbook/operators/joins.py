"""Join strategies that handle growing inputs and skewed keys."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.settings import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    JOIN_BLOCK_ROWS,
    JOIN_FAN_OUT,
    SHUFFLE_PARTITIONS,
)

# Size of a field in a broadcast hash table, excluding variable-length data.
FIELD_BYTES = 16
# Logical plan operators that make recomputing a result more expensive than materializing it.
SHUFFLE_OPERATOR_PATTERN = re.compile(r"(?m)^[ :+-]*(Aggregate|Window|Repartition\w*) ")


class Lookup(NamedTuple):
    """A materialized join side and its metrics, including its estimated size."""

    rows: DataFrame
    figures: Row

    @property
    def is_empty(self) -> bool:
        return not self.figures.n_bytes

    @property
    def fits(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return self.is_empty or self.figures.n_bytes <= BROADCAST_BYTES.of(
            self.rows.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The rows with a broadcast hint if they are small enough, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.fits else "merge")


def build_lookup(rows: DataFrame, **metrics: Column) -> Lookup:
    """Materialize a join side, computing its estimated size and any extra ``metrics`` in the same pass."""
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    return Lookup(*materialize_with_metrics(rows, n_bytes=F.sum(row_bytes), **metrics))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType | ArrayType | MapType):
        value = F.to_json(value)
    elif not isinstance(data_type, StringType | BinaryType):
        return F.lit(FIELD_BYTES)
    return F.zeroifnull(F.octet_length(value)) + FIELD_BYTES


def lookup_join(
    rows: DataFrame,
    side: DataFrame | Lookup,
    key: list[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run a skew-tolerant inner, left, semi or anti join to a lookup of any size with few rows per key.

    ``side`` is measured first and broadcast if small enough, avoiding the shuffle of ``rows`` that adaptive
    query execution would already have started. Otherwise ``rows`` is counted by key, hot keys are salted,
    and their lookup rows are replicated for each salt. The salt is a hash of the ``spread_by`` column or, by
    default, of all columns, which prevents column pruning. Counting reads only the key columns of a scan;
    if computing ``rows`` requires a shuffle, it is materialized first to avoid recomputation.
    """
    side = side if isinstance(side, Lookup) else build_lookup(side)
    if side.fits:
        return rows.join(side.hinted, key, how)
    if SHUFFLE_OPERATOR_PATTERN.search(
        rows._jdf.queryExecution().optimizedPlan().toString()
    ):
        rows = materialize(rows)
    n_salts = F.ceil(F.count("*") / HOT_GROUP_ROWS.of(rows.sparkSession)).alias(
        "_salts"
    )
    hot_keys = build_lookup(rows.groupBy(*key).agg(n_salts).filter(F.col("_salts") > 1))
    if hot_keys.is_empty:
        return rows.join(side.hinted, key, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys.hinted, key, "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    row_salt = F.pmod(
        F.xxhash64(*([spread_by] if spread_by else rows.columns)), "_salts"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated_side = add_salt(side.rows, all_salts).hint("merge")
    return (
        add_salt(rows, row_salt)
        .join(replicated_side, [*key, "_salt"], how)
        .drop("_salt")
    )


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the plan for ``rows`` matches `SHUFFLE_OPERATOR_PATTERN` or has a sort-merge join hint."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return bool(SHUFFLE_OPERATOR_PATTERN.search(plan)) or "strategy=merge" in plan


def coded_join(
    rows: DataFrame,
    side: DataFrame | Lookup,
    key: list[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run a dictionary-encoded `lookup_join`, for keys that have many rows and mostly map to the same values.

    If ``side`` is too large to broadcast, only the distinct keys are joined to it, and the outcomes are applied
    without shuffling ``rows``. This scans ``rows`` an extra time, so its keys must be deterministic.
    """
    side = side if isinstance(side, Lookup) else build_lookup(side)
    joined = (
        None
        if side.fits
        else apply_join_outcomes(
            rows, compute_join_outcomes(rows.select(*key), side, key, how), key
        )
    )
    if joined is None:
        return lookup_join(rows, side, key, how, spread_by)
    return joined.select(*rows.join(side.rows, key, how).columns)


def compute_join_outcomes(
    probe_keys: DataFrame, side: Lookup, key: list[str], how: str
) -> DataFrame:
    """Return the distinct ``probe_keys`` with their joined columns and ``_kept``, true if the join retains the key."""
    lookup_df = (
        side.hinted.select(*key) if how in ("left_semi", "left_anti") else side.hinted
    )
    is_matched = F.col("_kept").isNotNull()
    is_retained = {
        "inner": is_matched,
        "left_semi": is_matched,
        "left_anti": ~is_matched,
        "left": F.lit(True),
    }[how]
    return (
        probe_keys.distinct()
        .join(lookup_df.withColumn("_kept", F.lit(True)), key, "left")
        .withColumn("_kept", is_retained)
    )


def apply_join_outcomes(
    rows: DataFrame, outcomes: DataFrame, key: list[str]
) -> DataFrame | None:
    """Apply the result of `compute_join_outcomes`, which must cover every key, without shuffling ``rows``.

    The most frequent outcome (per day, if the key includes a date) is the default. Keys with other outcomes are
    broadcast as a 64-bit hash and an outcome code. This is exact as long as the hashes are unique. Returns None
    on a hash collision or if the encoded data is too large to broadcast.
    """
    if not BROADCAST_BYTES.of(rows.sparkSession):
        return None
    value_columns = [name for name in outcomes.columns if name not in (*key, "_kept")]
    key_hash = F.xxhash64(*key)
    outcome = F.struct(
        "_kept",
        *(F.when(F.col("_kept"), F.col(name)).alias(name) for name in value_columns),
    )
    day_hash = F.xxhash64(
        F.lit(0),
        *(name for name, dtype in rows.dtypes if name in key and dtype == "date"),
    )
    hashed_keys = materialize(
        outcomes.select(
            key_hash.alias("_digest"), day_hash.alias("_day"), outcome.alias("_outcome")
        )
    )
    outcome_codes = (
        hashed_keys.select("_outcome")
        .distinct()
        .withColumn("_code", F.monotonically_increasing_id())
    )
    dictionary = build_lookup(
        outcome_codes, n_outcomes=F.count("*"), both_codes=F.bit_xor("_code")
    )
    if (
        dictionary.is_empty
        or not dictionary.fits
        or not hashed_keys.groupBy("_digest").count().filter("count > 1").isEmpty()
    ):
        return None
    encoded = hashed_keys.join(dictionary.hinted, "_outcome")
    most_frequent_code = F.max(F.struct("count", "_code"))["_code"].alias("_usual")
    defaults = build_lookup(
        encoded.groupBy("_day", "_code").count().groupBy("_day").agg(most_frequent_code)
    )
    non_default = encoded.join(defaults.hinted, "_day").filter(
        F.col("_code") != F.col("_usual")
    )
    # With only two outcomes, the non-default code is implied and does not need to be broadcast.
    is_binary = dictionary.figures.n_outcomes <= 2
    overrides = build_lookup(
        non_default.select("_digest")
        if is_binary
        else non_default.select("_digest", "_code")
    )
    if not (defaults.fits and overrides.fits):
        return None
    override_code = (
        F.col("_usual").bitwiseXOR(dictionary.figures.both_codes)
        if is_binary
        else F.col("_code")
    )
    return (
        rows.join(defaults.hinted, day_hash == F.col("_day"))
        .join(overrides.hinted, key_hash == F.col("_digest"), "left")
        .withColumn(
            "_code",
            F.when(F.col("_digest").isNull(), F.col("_usual")).otherwise(override_code),
        )
        .join(dictionary.hinted.filter("_outcome._kept"), "_code")
        .select(*rows.columns, *(f"_outcome.{name}" for name in value_columns))
    )


def grid_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Run an inner equi-join on keys that may be many-to-many.

    Uses `lookup_join` if ``left`` has only a few rows for every key, and `blocked_join` otherwise.
    """
    left_lookup = build_lookup(left)
    if (
        left_lookup.rows.groupBy(*key)
        .count()
        .filter(F.col("count") > JOIN_FAN_OUT.of(left.sparkSession))
        .isEmpty()
    ):
        return lookup_join(right, left_lookup, key).select(
            *left.join(right, key).columns
        )
    return blocked_join(left_lookup.rows, right, key)


def blocked_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Run an inner equi-join that distributes each hot key's *output* across tasks. Both sides are read twice.

    Adaptive query execution detects skew by input size, so it misses keys with high fan-out. Here each side
    of a hot key is salted into blocks, and every pair of blocks is joined as a separate grid cell.
    """
    spark = left.sparkSession
    block_rows = JOIN_BLOCK_ROWS.of(spark)
    is_left = F.col("_is_left")
    hot_keys = build_lookup(
        left.select(*key, F.lit(True).alias("_is_left"))
        .union(right.select(*key, F.lit(False)))
        .groupBy(*key)
        .agg(
            F.ceil(F.count_if(is_left) / block_rows).alias("_rows"),
            F.ceil(F.count_if(~is_left) / block_rows).alias("_columns"),
        )
        .filter(F.col("_rows") + F.col("_columns") > 2)
    )
    join_key = key if hot_keys.is_empty else [*key, "_row", "_column"]

    def partition_by_block(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        if hot_keys.is_empty:
            return side.repartition(SHUFFLE_PARTITIONS.of(spark), *join_key)
        n_salts, n_replicas = (
            F.greatest(F.col(f"{name}s"), F.lit(1)) for name in (salt_col, replica_col)
        )
        return (
            side.join(hot_keys.hinted, key, "left")
            .withColumn(salt_col, F.pmod(F.xxhash64(*side.columns), n_salts))
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .drop("_rows", "_columns")
            .repartition(SHUFFLE_PARTITIONS.of(spark), *join_key)
        )

    joined = partition_by_block(left, "_row", "_column").join(
        partition_by_block(right, "_column", "_row").hint("merge"), join_key
    )
    return joined.drop("_row", "_column")
