"""Entry points that run the analytics on the full raw history in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weightbook.analytics import (
    identity,
    membership,
    series,
    similarity,
    sketches,
    summaries,
    weights,
)
from weightbook.operators.joins import Lookup
from weightbook.operators.refinement import refine, refine_range
from weightbook.operators.snapshots import (
    get_current_portfolios,
    get_snapshots_and_hot_keys,
)
from weightbook.operators.succession import get_snapshots_with_calendar
from weightbook.scratch import new_scratch_path
from weightbook.sinks.folders import by_month, upsert_table
from weightbook.sources.tables import InputTables


def _load_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_range(InputTables(spark, data_dir).raw)


def _load_refined_with_hot_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    snapshots, hot_keys = get_snapshots_and_hot_keys(InputTables(spark, data_dir).raw)
    return refine(snapshots), hot_keys


def _load_refined_with_calendar(
    spark: SparkSession, data_dir: str, by_holding: bool = True
) -> DataFrame:
    return refine(
        get_snapshots_with_calendar(InputTables(spark, data_dir).raw, by_holding)
    )


def _load_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_portfolios(InputTables(spark, data_dir).raw)


def grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize constituents, companies, shares and weight per index, day and size tier."""
    return summaries.summarize_tiers(_load_refined(spark, data_dir))


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's daily position in an index across its share classes."""
    return summaries.company_summary(_load_refined(spark, data_dir))


def ticker_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indices holding each security per day and find the one where its weight is highest."""
    return summaries.compute_ticker_footprint(_load_refined(spark, data_dir))


def share_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily holdings by share class and size tier, with subtotals."""
    return summaries.roll_up_share_types(_load_refined(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly frequency of day-over-day transitions between size tiers."""
    return summaries.compute_tier_transitions(_load_refined(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's mean weight over the trailing seven calendar days."""
    return series.moving_average(_load_refined(spark, data_dir))


def smoothed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of each holding's weight, accounting for gaps."""
    return series.smoothed_weight(_load_refined(spark, data_dir))


def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's monthly minimum weight, maximum weight and maximum drawdown."""
    return series.compute_monthly_extremes(_load_refined(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's week-over-week change in closing weight."""
    return series.compute_weekly_change(_load_refined(spark, data_dir))


def last_known_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's change since its last non-null weight, with no lookback limit."""
    return series.last_known_delta(_load_refined(spark, data_dir))


def weight_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily weight change into a quantity effect and a price effect."""
    return series.compute_change_attribution(_load_refined(spark, data_dir))


def weight_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more weight changes in the same direction."""
    return series.find_streaks(_load_refined(spark, data_dir))


def weight_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weight changes that are outliers given a holding's volatility over the preceding four weeks."""
    return series.detect_anomalies(_load_refined(spark, data_dir))


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's linear weight trend and its goodness of fit."""
    return series.fit_linear_trend(_load_refined(spark, data_dir))


def rebalance_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a trade signal whenever a weight drifts at least 0.25 percentage points from its target."""
    return series.rebalance_signals(_load_refined(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest weight gains and losses per index and day."""
    return weights.top_movers(_load_refined(spark, data_dir))


def weight_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constituent's daily rank, cumulative weight and rank change."""
    return weights.weight_ranks(*_load_refined_with_hot_keys(spark, data_dir))


def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concentration metrics per index and day."""
    return weights.compute_concentration(*_load_refined_with_hot_keys(spark, data_dir))


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance each snapshot with a 10 percent cap on constituent weights."""
    return weights.capped_weights(*_load_refined_with_hot_keys(spark, data_dir))


def tier_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holding's monthly weight growth with that of its size-tier peers."""
    return weights.compare_to_peers(_load_refined(spark, data_dir))


def quantity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer corporate actions from quantity changes in a majority of the indices holding a security."""
    return weights.detect_quantity_events(_load_refined(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities that enter and exit each index."""
    return membership.membership_changes(_load_refined_with_calendar(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's continuous membership periods in each index."""
    return membership.membership_spells(_load_refined_with_calendar(spark, data_dir))


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight turnover between each index's consecutive snapshots."""
    return membership.compute_turnover(_load_refined_with_calendar(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel by forward-filling each index's portfolio over missing days."""
    return membership.calendar_fill(
        _load_refined_with_calendar(spark, data_dir, by_holding=False)
    )


def index_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index pairs whose constituents have a Jaccard similarity of at least 0.5."""
    return similarity.compute_index_overlap(_load_portfolios(spark, data_dir))


def index_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate indices into families."""
    return similarity.cluster_index_families(_load_portfolios(spark, data_dir))


def nearest_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each index's three nearest neighbours by cosine similarity of weights."""
    return similarity.find_nearest_indices(_load_portfolios(spark, data_dir))


def large_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily weight changes among each index's large constituents."""
    return similarity.compute_large_pair_correlation(
        _load_refined(spark, data_dir), _load_portfolios(spark, data_dir)
    )


def issuer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker's issuer across share classes and ticker or name changes."""
    return identity.resolve_issuers(InputTables(spark, data_dir).raw)


def type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a marker is added to or dropped from a security's share type."""
    return identity.detect_type_changes(_load_refined(spark, data_dir))


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed ticker to its current ticker."""
    return identity.ticker_lineage(
        _load_refined_with_calendar(spark, data_dir, by_holding=False)
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily weight changes per month and size tier."""
    return sketches.estimate_change_quantiles(_load_refined(spark, data_dir))


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that account for at least 0.5 percent of a month's raw rows."""
    return sketches.find_frequent_tickers(InputTables(spark, data_dir).raw)


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct securities and holdings per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(InputTables(spark, data_dir).raw)
    return sketches.estimate_distinct_holdings(
        upsert_table(
            daily_sketches,
            new_scratch_path(spark, "sketches"),
            ["anomesdia"],
            by_month(),
        )
    )
