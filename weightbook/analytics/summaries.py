"""Grouped summaries. Partial aggregation before the shuffle prevents skew from hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start
from weightbook.functions.tiers import TIER_UPPER_BOUNDS
from weightbook.operators.refinement import previous_day_value
from weightbook.schemas import INDEX_DAY_KEY

TIER_COLUMN = "nivel_participacao"


def _max_by_weight(col_name: str) -> Column:
    """Aggregate to the ``col_name`` value with the highest weight. Null weights sort last; ties use the minimum value."""
    weight = F.col("part_pct")
    return F.min(F.struct(weight.isNull(), -weight, col_name))[col_name]


def _total_aggregates() -> list[Column]:
    return [
        F.sum("n_acoes_teoricas").alias("total_shares"),
        F.sum("part_pct").alias("total_weight"),
    ]


def summarize_tiers(refined: DataFrame) -> DataFrame:
    """Summarize constituents, companies, shares and weight per index, day and size tier."""
    return refined.groupBy(*INDEX_DAY_KEY, TIER_COLUMN).agg(
        F.count("*").alias("n_constituents"),
        F.count_distinct("acao").alias("n_companies"),
        *_total_aggregates(),
    )


def company_summary(refined: DataFrame) -> DataFrame:
    """Aggregate each company's share classes into one position per index and day."""
    return refined.groupBy(*INDEX_DAY_KEY, "acao").agg(
        F.count("*").alias("n_securities"),
        *_total_aggregates(),
        _max_by_weight("ticker").alias("main_ticker"),
    )


def compute_ticker_footprint(refined: DataFrame) -> DataFrame:
    """Count the indices holding each security per day, overall and by tier, and find where its weight is highest."""
    return refined.groupBy("ticker", "anomesdia").agg(
        F.count("*").alias("n_indices"),
        *(
            F.count_if(F.col(TIER_COLUMN) == tier).alias(f"n_{tier}")
            for tier in TIER_UPPER_BOUNDS
        ),
        F.max("part_pct").alias("max_part_pct"),
        F.when(F.count("part_pct") > 0, _max_by_weight("indice")).alias("top_indice"),
    )


def roll_up_share_types(refined: DataFrame) -> DataFrame:
    """Aggregate daily holdings by share class and tier, with subtotals for each dimension and a daily total.

    A distinct count per grouping set would shuffle every security four times. Instead, each security's
    first occurrence in a group is flagged at each level, and the flags are summed.
    """
    by_class = F.grouping("share_class") == 0
    by_tier = F.grouping(TIER_COLUMN) == 0
    group_keys = ["anomesdia", "share_class", TIER_COLUMN]

    def select_by_level(
        class_tier_value: object,
        class_value: object,
        tier_value: object,
        total_value: object,
    ) -> Column:
        return (
            F.when(by_class & by_tier, class_tier_value)
            .when(by_class, class_value)
            .when(by_tier, tier_value)
            .otherwise(total_value)
        )

    ticker_window = Window.partitionBy("ticker", "anomesdia").orderBy(
        "share_class", TIER_COLUMN
    )
    previous_class = F.lag("share_class").over(ticker_window)
    tier_bit = F.coalesce(
        *(
            F.when(F.col(TIER_COLUMN) == tier, 2 << i)
            for i, tier in enumerate(TIER_UPPER_BOUNDS)
        ),
        F.lit(1),
    )
    seen_tiers_mask = F.bit_or(tier_bit).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_seen_flags = {
        "first_in_both": F.lit(True),
        "first_in_class": ~previous_class.eqNullSafe(F.col("share_class")),
        "first_in_tier": F.zeroifnull(seen_tiers_mask).bitwiseAND(tier_bit) == 0,
        "first_in_day": previous_class.isNull(),
    }
    agg_exprs = {
        "holdings": F.count("*"),
        "weights": F.count("part_pct"),
        "weight": F.sum("part_pct"),
    }
    return (
        refined.withColumn("share_class", F.substring_index("tipo", " ", 1))
        .groupBy(*group_keys, "ticker")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(first_seen_flags)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            *(F.count_if(name).alias(name) for name in first_seen_flags),
        )
        .groupingSets(
            [
                group_keys,
                ["anomesdia", "share_class"],
                ["anomesdia", TIER_COLUMN],
                ["anomesdia"],
            ],
            *group_keys,
        )
        .agg(
            select_by_level("class_tier", "class", "tier", "total").alias("level"),
            F.sum("holdings").alias("n_holdings"),
            select_by_level(*map(F.sum, first_seen_flags)).alias("n_tickers"),
            F.try_divide(F.sum("weight"), F.sum("weights")).alias("avg_part_pct"),
        )
        .select(
            "anomesdia",
            "level",
            "share_class",
            TIER_COLUMN,
            "n_holdings",
            "n_tickers",
            "avg_part_pct",
        )
    )


def compute_tier_transitions(refined: DataFrame) -> DataFrame:
    """Compute the monthly matrix of day-over-day size tier transitions, as counts and probabilities."""
    from_tier_window = Window.partitionBy("month", "from_tier")
    return (
        refined.select(
            month_start("anomesdia"), previous_day_value(TIER_COLUMN), TIER_COLUMN
        )
        .toDF("month", "from_tier", "to_tier")
        .dropna()
        .groupBy("month", "from_tier", "to_tier")
        .agg(F.count("*").alias("n_moves"))
        .withColumn(
            "probability", F.col("n_moves") / F.sum("n_moves").over(from_tier_window)
        )
    )
