"""Dataset-wide statistics that are cheap to maintain: sketches, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start
from weightbook.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8 percent.
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (5, 25, 50, 75, 95)


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build a bounded-size daily summary with the row count and HyperLogLog sketches of securities and holdings.

    Values are hashed first because the sketch ignores ``""`` and accepts only one column.
    """
    return raw.groupBy("anomesdia").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("codigo"), HLL_PRECISION).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("indice", "codigo"), HLL_PRECISION).alias(
            "holdings"
        ),
    )


def estimate_distinct_holdings(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_daily_sketches` into daily, monthly and overall distinct count estimates."""
    periods = F.create_map(
        F.lit("day"),
        "anomesdia",
        F.lit("month"),
        month_start("anomesdia"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.coalesce("period", F.min("anomesdia")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("holdings")).alias("n_holdings"),
        )
        .drop("period")
    )


def estimate_change_quantiles(refined: DataFrame) -> DataFrame:
    """Estimate quantiles of daily weight changes per month and size tier using mergeable summaries."""
    quantiles = F.percentile_approx(
        "diff_part_pct",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        refined.filter(F.col("diff_part_pct").isNotNull())
        .groupBy(month_start("anomesdia").alias("month"), "nivel_participacao")
        .agg(
            F.count("*").alias("n_changes"),
            *(
                quantiles[i].alias(f"p{percentile:02}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_frequent_tickers(raw: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find securities that account for at least ``min_fraction`` of a month's raw rows.

    Counts are exact. Partial aggregation before the shuffle limits skew from hot tickers.
    """
    ticker_counts = materialize(
        raw.groupBy(
            month_start("anomesdia").alias("month"), F.col("codigo").alias("ticker")
        ).agg(F.count("*").alias("n_rows"))
    )
    monthly_totals = ticker_counts.groupBy("month").agg(
        F.sum("n_rows").alias("month_rows")
    )
    # The totals have one row per month, so they are always small enough to broadcast.
    return ticker_counts.join(F.broadcast(monthly_totals), "month").filter(
        F.col("n_rows") / F.col("month_rows") >= min_fraction
    )
