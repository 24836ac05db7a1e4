"""Similarity between indices and correlation between constituents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.analytics.series import FLAT_TOLERANCE
from weightbook.functions.tiers import size_tier
from weightbook.operators.correlation import compute_pair_moments
from weightbook.operators.graphs import connected_components
from weightbook.operators.joins import blocked_join, build_lookup, lookup_join
from weightbook.operators.neighbours import nearest_by_cosine
from weightbook.operators.overlap import (
    group_identical_sets,
    find_similar_representatives,
)
from weightbook.schemas import HOLDING_KEY
from weightbook.scratch import materialize
from weightbook.settings import JOIN_FAN_OUT


def _get_set_members(portfolios: DataFrame) -> DataFrame:
    """Return holdings with a non-empty ticker as set members, replacing null or negative weights with 0."""
    valid_holdings = portfolios.filter(F.col("codigo") != "")
    return valid_holdings.select(
        "indice", "codigo", F.greatest("part_pct", F.lit(0.0))
    ).toDF("set_id", "member", "weight")


def compute_index_overlap(portfolios: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all index pairs whose ticker sets have a Jaccard similarity of at least ``threshold``."""
    members = materialize(_get_set_members(portfolios))
    sets = group_identical_sets(members)
    duplicate_representatives = sets.filter(
        (F.col("copies") > 1) & (F.col("set_id") == F.col("representative"))
    )
    self_links = duplicate_representatives.select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    pairs = materialize(
        _expand_links_to_duplicates(
            find_similar_representatives(members, sets, threshold).union(self_links),
            sets,
        )
    )
    return (
        blocked_join(pairs, members.toDF("one", "member", "one_weight"), ["one"])
        .join(members.toDF("other", "member", "other_weight"), ["other", "member"])
        .withColumns(
            {
                "indice_a": F.least("one", "other"),
                "indice_b": F.greatest("one", "other"),
            }
        )
        .groupBy("indice_a", "indice_b", "n_common", "jaccard")
        .agg(F.sum(F.least("one_weight", "other_weight")).alias("common_weight"))
    )


def _expand_links_to_duplicates(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each link between representatives to all (``one``, ``other``) pairs of the sets they represent.

    A blocked join is only needed when a set has enough duplicates to exceed the join fan-out limit.
    """
    sets_lookup = build_lookup(sets, most=F.zeroifnull(F.max("copies")))
    for join_key, set_id_col in (("small", "one"), ("large", "other")):
        set_mapping = sets_lookup.rows.select("representative", "set_id").toDF(
            join_key, set_id_col
        )
        if sets_lookup.figures.most <= JOIN_FAN_OUT.of(sets.sparkSession):
            links = lookup_join(
                links, sets_lookup._replace(rows=set_mapping), [join_key]
            )
        else:
            links = blocked_join(materialize(links), set_mapping, [join_key])
    return links.filter(
        (F.col("small") != F.col("large")) | (F.col("one") < F.col("other"))
    )


def cluster_index_families(portfolios: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Group indices into connected components of the overlap graph, each keyed by its minimum index code.

    Indices with identical ticker sets share one node, and their links are counted without being enumerated.
    """
    members = materialize(_get_set_members(portfolios))
    sets = group_identical_sets(members)
    links = materialize(
        find_similar_representatives(members, sets, threshold).select("small", "large")
    )
    symmetric_links = links.union(links.select("large", "small")).toDF(
        "representative", "set_id"
    )
    neighbours = lookup_join(
        symmetric_links, sets.select("set_id", "copies"), ["set_id"]
    )
    neighbour_counts = neighbours.groupBy("representative").agg(
        F.sum("copies").alias("linked")
    )
    components = connected_components(links).toDF("representative", "component")
    node_attributes = neighbour_counts.join(components, "representative", "left")
    index_components = lookup_join(
        sets, node_attributes, ["representative"], "left"
    ).withColumnRenamed("set_id", "indice")
    family_assignments = materialize(
        portfolios.select("indice")
        .distinct()
        .join(index_components, "indice", "left")
        .select(
            "indice",
            F.coalesce("component", "representative", "indice").alias("family"),
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("linked")).alias(
                "n_links"
            ),
        )
    )
    family_sizes = family_assignments.groupBy("family").agg(
        F.count("*").alias("family_size")
    )
    return lookup_join(family_assignments, family_sizes, ["family"]).select(
        "indice", "family", "family_size", "n_links"
    )


def find_nearest_indices(
    portfolios: DataFrame, k: int = 3, accuracy: float = 1.0
) -> DataFrame:
    """Find each index's ``k`` nearest neighbours by cosine similarity of positive weights."""
    vectors = (
        _get_set_members(portfolios)
        .filter(F.col("weight") > 0)
        .toDF("vector_id", "feature", "weight")
    )
    return nearest_by_cosine(vectors, k, accuracy).withColumnRenamed(
        "vector_id", "indice"
    )


def compute_large_pair_correlation(
    refined: DataFrame, portfolios: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute pairwise correlations of daily weight changes among the large constituents of each portfolio.

    Large constituents have weights above 1 percent, so a valid snapshot has fewer than 100 regardless of
    index size. If a corrupt snapshot has more, the work is distributed in blocks. Only rows for large
    constituents are shuffled, and each series is bounded by the date range.
    """
    large_holdings = portfolios.filter(size_tier(F.col("part_pct")) == "grande").select(
        "indice", F.col("codigo").alias("ticker")
    )
    series = (
        refined.join(build_lookup(large_holdings).hinted, HOLDING_KEY, "left_semi")
        .filter(F.col("diff_part_pct").isNotNull())
        .groupBy(F.col("ticker").alias("name"), F.col("indice").alias("group"))
        .agg(F.collect_list(F.struct("anomesdia", "diff_part_pct")).alias("moves"))
        .filter(F.size("moves") >= min_days)
        .select(
            "group",
            "name",
            F.col("moves.anomesdia").alias("days"),
            F.col("moves.diff_part_pct").alias("values"),
        )
    )
    correlation = F.col("covariance") / (F.col("spread_a") * F.col("spread_b"))
    return (
        compute_pair_moments(series)
        .filter(
            (F.col("n_days") >= min_days)
            & (F.least("spread_a", "spread_b") > FLAT_TOLERANCE)
        )
        .select("group", "name_a", "name_b", "n_days", correlation)
        .toDF("indice", "ticker_a", "ticker_b", "n_days", "correlation")
    )
