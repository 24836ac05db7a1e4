"""Comparisons across the constituents of an index, or across the indices that hold a security.

A snapshot or peer group can be arbitrarily large, so ranks and medians use `operators.running`,
which splits skewed groups across tasks. Passing precomputed ``hot_keys``, such as those from
`operators.snapshots.get_snapshots_and_hot_keys`, skips the skew detection pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start
from weightbook.functions.tiers import size_tier
from weightbook.operators.joins import Lookup, lookup_join
from weightbook.operators.refinement import previous_day_value
from weightbook.operators.running import (
    with_cumulative_counts,
    median_from_counts,
    with_running_max,
    with_running_sums,
)
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize


def _filter_positive_weights(refined: DataFrame) -> DataFrame:
    return refined.filter(F.col("part_pct") > 0).select(
        *INDEX_DAY_KEY, "ticker", "part_pct"
    )


def _rank_by_weight(refined: DataFrame, hot_keys: Lookup | None) -> DataFrame:
    sort_cols = [F.desc("part_pct"), "ticker"]
    weight = F.col("part_pct")
    return with_running_sums(
        _filter_positive_weights(refined),
        INDEX_DAY_KEY,
        sort_cols,
        hot_keys,
        rank=F.lit(1),
        cum_part_pct=weight,
    )


def top_movers(refined: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` gains and losses per index and day. Spark also applies the limit before the shuffle."""
    change = F.col("diff_part_pct")
    rank_window = Window.partitionBy(*INDEX_DAY_KEY, "direction").orderBy(
        F.abs(change).desc(), "ticker"
    )
    return (
        refined.withColumn("diff_part_pct", F.round(change, 6))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n)
        .select(*INDEX_DAY_KEY, "direction", "rank", "ticker", "part_pct", change)
    )


def weight_ranks(refined: DataFrame, hot_keys: Lookup | None = None) -> DataFrame:
    """Rank positive weights within each snapshot, adding cumulative weight and day-over-day rank improvement."""
    rank_change = (previous_day_value("rank", same=()) - F.col("rank")).alias(
        "rank_change"
    )
    return _rank_by_weight(refined, hot_keys).select(
        *INDEX_DAY_KEY, "ticker", "part_pct", "rank", "cum_part_pct", rank_change
    )


def compute_concentration(
    refined: DataFrame, hot_keys: Lookup | None = None
) -> DataFrame:
    """Compute the Herfindahl index, top-1 and top-10 shares and Gini coefficient of each snapshot's positive weights.

    The pairwise Gini sum is derived from the ranks: each weight share is added once per row ranked
    below it and subtracted once per row ranked above it.
    """
    share = F.col("part_pct") / F.col("cum_part_pct_total")
    rank = F.col("rank")
    n = F.col("rank_total")
    return (
        _rank_by_weight(refined, hot_keys)
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.count("*").alias("n_constituents"),
            F.sum(share * share).alias("hhi"),
            F.max(share).alias("largest_share"),
            F.sum(F.when(rank <= 10, share)).alias("top_ten_share"),
            F.greatest(F.sum(share * (n + 1 - 2 * rank) / n), F.lit(0.0)).alias("gini"),
        )
    )


def capped_weights(
    refined: DataFrame, hot_keys: Lookup | None = None, cap: float = 10.0
) -> DataFrame:
    """Rescale each snapshot to sum to 100 with no weight above ``cap``, keeping uncapped weights proportional.

    No iteration is needed. Capping the m largest weights leaves ``100 - m * cap`` for the rest, which
    determines their scale factor, and the correct factor is the maximum over all m. A snapshot with too few
    rows to reach 100 under the cap gets equal weights.
    """
    positive_weights = _filter_positive_weights(refined)
    weight = F.col("part_pct")
    sort_cols = [weight, "ticker"]
    n = F.col("uncapped_total")
    running_sums = with_running_sums(
        positive_weights,
        INDEX_DAY_KEY,
        sort_cols,
        hot_keys,
        uncapped=F.lit(1),
        uncapped_weight=weight,
    )
    # With no hot keys, the second window reuses the first window's shuffle and sort.
    running_sums = (
        running_sums
        if hot_keys is not None and hot_keys.is_empty
        else materialize(running_sums)
    )
    scale_factor = (100 - (n - F.col("uncapped")) * cap) / F.col("uncapped_weight")
    capped_weight = F.when(n * cap <= 100, 100 / n).otherwise(
        F.least(F.lit(cap), weight * F.col("factor_total"))
    )
    with_scale_factor = with_running_max(
        running_sums, INDEX_DAY_KEY, sort_cols, hot_keys, factor=scale_factor
    )
    return with_scale_factor.select(
        *positive_weights.columns, capped_weight.alias("capped_pct")
    )


def compare_to_peers(refined: DataFrame) -> DataFrame:
    """Compare each holding's monthly weight growth with that of peers in the same index and starting tier."""
    peer_keys = ["indice", "month", "start_tier"]
    open_weight = F.min_by("part_pct", "anomesdia")
    close_weight = F.max_by("part_pct", "anomesdia")
    holdings = materialize(
        _filter_positive_weights(refined)
        .groupBy("indice", month_start("anomesdia").alias("month"), "ticker")
        .agg(
            size_tier(open_weight).alias("start_tier"),
            (close_weight / open_weight).alias("growth"),
            F.count("*").alias("n_days"),
        )
        .filter(F.col("n_days") > 1)
        .withColumn("rounded", F.round("growth", 9))
    )
    growth_counts = holdings.groupBy(*peer_keys, "growth", "rounded").count()
    cumulative_counts = materialize(
        with_cumulative_counts(growth_counts, peer_keys, F.desc("growth"))
    )
    medians = cumulative_counts.groupBy(*peer_keys).agg(
        F.sum("count").alias("n_peers"),
        median_from_counts("growth").alias("peer_median"),
    )
    ranks = cumulative_counts.groupBy(*peer_keys, "rounded").agg(
        (F.min("before") + 1).alias("peer_rank")
    )
    return lookup_join(
        holdings, lookup_join(ranks, medians, peer_keys), [*peer_keys, "rounded"]
    ).select(
        "indice",
        "month",
        "ticker",
        "start_tier",
        "growth",
        "n_peers",
        "peer_median",
        "peer_rank",
    )


def detect_quantity_events(refined: DataFrame) -> DataFrame:
    """Infer splits and share issues from same-day quantity changes in a majority of the indices holding a security."""
    shares = F.col("n_acoes_teoricas")
    old_shares = F.col("old_shares")
    ratio = F.col("ratio")
    event_keys = ["ticker", "anomesdia"]
    ratio_counts = materialize(
        refined.filter((shares > 0) & (F.col("ticker") != ""))
        .withColumn("old_shares", previous_day_value("n_acoes_teoricas", same=()))
        .filter(old_shares.isNotNull())
        .groupBy(
            *event_keys,
            F.when(shares != old_shares, shares / old_shares).alias("ratio")
        )
        .count()
    )
    changed = (
        with_cumulative_counts(
            ratio_counts.filter(ratio.isNotNull()), event_keys, "ratio"
        )
        .groupBy(*event_keys)
        .agg(
            F.sum("count").alias("n_changed"),
            median_from_counts("ratio").alias("quantity_ratio"),
        )
    )
    unchanged = ratio_counts.filter(ratio.isNull()).select(
        *event_keys, F.col("count").alias("n_unchanged")
    )
    return (
        changed.join(unchanged, event_keys, "left")
        .withColumn("n_indices", F.col("n_changed") + F.zeroifnull("n_unchanged"))
        .filter(2 * F.col("n_changed") > F.col("n_indices"))
        .select(*event_keys, "n_indices", "n_changed", "quantity_ratio")
    )
