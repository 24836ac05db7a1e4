"""Cosine k-nearest-neighbour search over sparse, non-negative vectors, without an all-pairs comparison.

Vectors are given as ``(vector_id, feature, weight)`` rows. The search has two stages:

1. Score a few seed neighbours of each vector. The k-th best score is that vector's pruning threshold
   (the ``bar`` column).
2. Find and score every other vector that could still exceed the threshold. With features ordered by
   increasing frequency, a pair's cosine is at most the product of the two vectors' suffix norms from their
   rarest shared feature (Anastasiu and Karypis, 2015). This bound prunes nearly all pairs that share
   only frequent features before they are generated. A second bound, based on bucketed sketches
   of the two vectors, prunes most of the remaining pairs before they are scored.

The first stage therefore affects only performance, never the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.joins import (
    Lookup,
    blocked_join,
    grid_join,
    build_lookup,
    lookup_join,
)
from weightbook.operators.running import with_running_sums
from weightbook.scratch import materialize

# Number of top-weighted features per vector used to generate seed pairs.
SEED_FEATURES = 8
SEEDS_PER_NEIGHBOUR = 3
NORM_BANDS = 20
SKETCH_BUCKETS = 48
# Similarities within this tolerance are ties, and either neighbour may be returned.
TIE_TOLERANCE = 1e-12

PAIR_COLUMNS = ["vector_id", "size", "neighbour", "neighbour_size"]


def nearest_by_cosine(vectors: DataFrame, k: int, accuracy: float = 1.0) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours as ``vector_id``, ``neighbour``, ``rank`` and ``similarity``.

    The search is exact by default. A lower ``accuracy`` reduces the work, and each similarity is still
    guaranteed to be at least that fraction of the true similarity at the same rank.
    """
    entries = _normalize_entries(vectors)
    unit_vectors = build_lookup(entries.select("vector_id", "feature", "unit"))
    seed_top_k = materialize(
        _select_top_k(
            _compute_cosine_similarity(_generate_seed_pairs(entries, k), unit_vectors),
            k,
        )
    )
    thresholds = seed_top_k.filter(F.col("rank") == k).select(
        "vector_id", (F.col("similarity") / accuracy + TIE_TOLERANCE).alias("bar")
    )
    candidates = _filter_by_sketch_bound(
        _generate_candidate_pairs(entries, thresholds), entries
    ).join(seed_top_k, ["vector_id", "neighbour"], "left_anti")
    top_k = _select_top_k(
        seed_top_k.drop("rank").unionByName(
            _compute_cosine_similarity(candidates, unit_vectors)
        ),
        k,
    )
    return top_k.select("vector_id", "neighbour", "rank", "similarity")


def _normalize_entries(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors and keep only features that occur in more than one vector.

    ``tail`` is the suffix norm over a feature and all more frequent ones. ``rest`` is the same norm
    excluding the feature itself.
    """
    weight = F.col("weight")
    unit_weight = F.col("unit")
    vectors = materialize(vectors)
    norms = vectors.groupBy("vector_id").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"), F.count("*").alias("size")
    )
    shared_features = (
        vectors.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    with_stats = lookup_join(
        lookup_join(vectors, shared_features, ["feature"]), norms, ["vector_id"]
    )
    normalized = with_stats.withColumn("unit", F.try_divide(weight, "norm"))
    cumulative = with_running_sums(
        normalized,
        ["vector_id"],
        [F.desc("holders"), "feature"],
        mass=unit_weight * unit_weight,
    )
    suffix_norm = F.sqrt("mass")
    residual_norm = F.sqrt(
        F.greatest(F.col("mass") - unit_weight * unit_weight, F.lit(0.0))
    )
    return materialize(
        cumulative.select(
            "vector_id",
            "size",
            "feature",
            unit_weight,
            suffix_norm.alias("tail"),
            residual_norm.alias("rest"),
        )
    )


def _generate_seed_pairs(entries: DataFrame, k: int) -> DataFrame:
    """Pair each vector with likely neighbours: the vectors with the highest weights on its top features.

    Vectors with a similar weight on its top-ranked feature are also included, so that near-duplicates are
    paired with each other regardless of how many there are.
    """
    weight_window = Window.partitionBy("vector_id").orderBy(F.desc("unit"), "feature")
    top_features = materialize(
        entries.withColumn("nth", F.row_number().over(weight_window)).filter(
            F.col("nth") <= SEED_FEATURES
        )
    )
    postings = materialize(
        with_running_sums(
            top_features, ["feature"], [F.desc("unit"), "vector_id"], place=F.lit(1)
        )
    )
    neighbour_postings = postings.select(
        "feature", "place", "vector_id", "size", "unit"
    ).toDF("feature", "place", "neighbour", "neighbour_size", "neighbour_unit")
    is_not_self = F.col("vector_id") != F.col("neighbour")
    partial_scores = (
        lookup_join(
            top_features,
            neighbour_postings.filter(F.col("place") <= SEEDS_PER_NEIGHBOUR * k),
            ["feature"],
        )
        .filter(is_not_self)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum(F.col("unit") * F.col("neighbour_unit")).alias("similarity"))
    )
    similar_weight_pairs = (
        postings.filter(F.col("nth") == 1)
        .withColumn(
            "place", F.explode(F.sequence(F.col("place") - k, F.col("place") + k))
        )
        .join(neighbour_postings, ["feature", "place"])
        .filter(is_not_self)
    )
    return (
        _select_top_k(partial_scores, SEEDS_PER_NEIGHBOUR * k)
        .select(*PAIR_COLUMNS)
        .union(similar_weight_pairs.select(*PAIR_COLUMNS))
        .distinct()
    )


def _generate_candidate_pairs(entries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the pairs whose similarity upper bound exceeds the query vector's threshold.

    Suffix norms are bucketed into bands and added to the join key, so neighbours whose suffix norm is too
    small are never paired.
    """
    threshold = F.col("bar")
    suffix_norm = F.col("tail")
    query_entries = (
        lookup_join(entries, thresholds, ["vector_id"], "left")
        .fillna(0.0, ["bar"])
        .filter(suffix_norm > threshold)
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    F.floor(threshold / suffix_norm * NORM_BANDS), F.lit(NORM_BANDS)
                )
            ),
        )
    )
    neighbour_entries = entries.select(
        "feature",
        F.floor(suffix_norm * NORM_BANDS).alias("band"),
        F.col("vector_id").alias("neighbour"),
        *(F.col(name).alias(f"neighbour_{name}") for name in ("size", "unit", "rest")),
    )
    upper_bound = F.col("unit") * F.col("neighbour_unit") + F.col("rest") * F.col(
        "neighbour_rest"
    )
    return (
        grid_join(neighbour_entries, query_entries, ["feature", "band"])
        .filter((F.col("vector_id") != F.col("neighbour")) & (upper_bound > threshold))
        .select(*PAIR_COLUMNS, threshold)
    )


def _filter_by_sketch_bound(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the distinct pairs whose upper bound from per-bucket feature norms exceeds their threshold.

    If the sketches can be broadcast, pairs are filtered as they are generated and pruned pairs are never stored.
    """
    bucket = F.pmod(F.xxhash64("feature"), F.lit(SKETCH_BUCKETS))
    buckets = range(SKETCH_BUCKETS)
    bucket_norms = [
        F.sqrt(F.sum(F.when(F.col("bucket") == i, F.col("mass")).otherwise(0.0)))
        for i in buckets
    ]
    squared_weights = entries.select(
        "vector_id",
        bucket.alias("bucket"),
        (F.col("unit") * F.col("unit")).alias("mass"),
    )
    sketches = build_lookup(
        squared_weights.groupBy("vector_id").agg(
            F.array(*bucket_norms).alias("outline")
        )
    )
    neighbour_sketches = sketches._replace(
        rows=sketches.rows.toDF("neighbour", "neighbour_outline")
    )
    with_sketches = lookup_join(
        pairs if sketches.fits else pairs.distinct(), sketches, ["vector_id"]
    )
    with_sketches = lookup_join(with_sketches, neighbour_sketches, ["neighbour"])
    upper_bound = sum(
        F.col("outline")[i] * F.col("neighbour_outline")[i] for i in buckets
    )
    return (
        with_sketches.filter(upper_bound > F.col("bar"))
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def _compute_cosine_similarity(pairs: DataFrame, unit_vectors: Lookup) -> DataFrame:
    """Score pairs by looking up the shorter vector's features in the longer one."""
    is_query_shorter = F.col("size") <= F.col("neighbour_size")
    oriented_pairs = pairs.select(
        F.when(is_query_shorter, F.col("vector_id"))
        .otherwise(F.col("neighbour"))
        .alias("short"),
        F.when(is_query_shorter, F.col("neighbour"))
        .otherwise(F.col("vector_id"))
        .alias("long"),
        "vector_id",
        "neighbour",
    )
    return (
        blocked_join(
            materialize(oriented_pairs),
            unit_vectors.rows.toDF("short", "feature", "short_unit"),
            ["short"],
        )
        .join(
            unit_vectors.hinted.toDF("long", "feature", "long_unit"),
            ["long", "feature"],
        )
        .groupBy("vector_id", "neighbour")
        .agg(
            F.least(F.sum(F.col("short_unit") * F.col("long_unit")), F.lit(1.0)).alias(
                "similarity"
            )
        )
    )


def _select_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    similarity_window = Window.partitionBy("vector_id").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return scored_pairs.withColumn(
        "rank", F.row_number().over(similarity_window)
    ).filter(F.col("rank") <= k)
