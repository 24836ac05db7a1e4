"""Exact set-similarity join: find every pair of sets whose Jaccard similarity meets a threshold.

Sets are given as distinct ``(set_id, member)`` rows and are never collected into arrays. A self-join on all
shared members is avoided, since one frequent member would produce nearly a cross join. Instead:

* Deduplication: identical sets are compared only once, through a representative.
* Prefix filtering: sufficiently similar sets must share one of their *rarest* members, so only those are
  joined, and only where set sizes and member positions allow the required overlap (Xiao et al., 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import blocked_join, grid_join, lookup_join
from weightbook.operators.running import with_running_sums
from weightbook.scratch import materialize


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size``, number of ``copies`` (including itself) and ``representative`` (their minimum id).

    Sets are treated as identical if their sizes and 128-bit order-independent fingerprints match.
    """
    fingerprint_columns = ["size", "first_half", "second_half"]
    fingerprints = materialize(
        members.groupBy("set_id").agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(1), "member")).alias("first_half"),
            F.bit_xor(F.xxhash64(F.lit(2), "member")).alias("second_half"),
        )
    )
    groups = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("set_id").alias("representative"), F.count("*").alias("copies")
    )
    return materialize(
        lookup_join(fingerprints, groups, fingerprint_columns).drop(
            *fingerprint_columns[1:]
        )
    )


def find_similar_representatives(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each similar pair of representatives from `group_identical_sets` exactly once.

    Columns: ``small`` and ``large`` (set ids), ``n_common`` and ``jaccard``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The Jaccard threshold must be above 0 and at most 1.")
    ranked_members = _rank_members_by_rarity(members, sets)
    combined_size = F.col("small_size") + F.col("large_size")
    min_overlap = _ceil_with_tolerance(combined_size * threshold / (1 + threshold))
    candidates = materialize(
        grid_join(
            _select_prefixes(ranked_members, "small", 2 * threshold / (1 + threshold)),
            _select_prefixes(ranked_members, "large", threshold),
            ["member"],
        )
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(F.least("small_left", "large_left") >= min_overlap)
        .select("small", "large", combined_size.alias("both_sizes"))
        .distinct()
    )
    memberships = ranked_members.select("set_id", "member")
    return (
        blocked_join(candidates, memberships.toDF("small", "member"), ["small"])
        .join(memberships.toDF("large", "member"), ["large", "member"])
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("n_common"))
        .withColumn(
            "jaccard", F.col("n_common") / (F.col("both_sizes") - F.col("n_common"))
        )
        .filter(F.col("jaccard") >= threshold)
        .drop("both_sizes")
    )


def _rank_members_by_rarity(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rank each representative's shared members. ``left`` is the inclusive suffix length in rarest-first order."""
    representatives = sets.filter(F.col("set_id") == F.col("representative")).select(
        "set_id", "size"
    )
    memberships = lookup_join(
        members.select("set_id", "member"), representatives, ["set_id"]
    )
    shared_members = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    with_frequency = lookup_join(memberships, shared_members, ["member"])
    return materialize(
        with_running_sums(
            with_frequency, ["set_id"], [F.desc("holders"), "member"], left=F.lit(1)
        )
    )


def _select_prefixes(
    ranked_members: DataFrame, side: str, min_overlap_ratio: float
) -> DataFrame:
    """Select each set's prefix: the members whose suffix covers at least ``min_overlap_ratio`` of the set."""
    prefix = ranked_members.filter(
        F.col("left") >= _ceil_with_tolerance(F.col("size") * min_overlap_ratio)
    )
    return prefix.select("member", "set_id", "size", "left").toDF(
        "member", side, f"{side}_size", f"{side}_left"
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Return the ceiling of ``value``, biased slightly low so that floating-point error never drops a pair."""
    return F.ceil(value * (1 - 1e-12))
