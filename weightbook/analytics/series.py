"""Time series analytics for individual holdings.

Each function shuffles once, by index and ticker. A holding has at most one row per day, so its series length is
bounded by the date range and does not grow with the size or number of indices.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weightbook.functions.dates import month_start, week_start
from weightbook.operators.refinement import previous_day_value, holding_window
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY

# Standard deviations at or below this value are treated as floating-point noise in a constant series.
FLAT_TOLERANCE = 1e-6


def _calendar_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        holding_window()
        .orderBy(F.unix_date("anomesdia"))
        .rangeBetween(start_offset, end_offset)
    )


def _count_days() -> Column:
    return F.count("*").cast("int").alias("n_days")


def moving_average(refined: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the mean weight over the trailing ``window_days`` calendar days. Missing days are not filled."""
    trailing_window = _calendar_day_window(1 - window_days, 0)
    return refined.select(
        *INDEX_DAY_KEY,
        "ticker",
        "part_pct",
        F.count("part_pct").over(trailing_window).cast("int").alias("n_days"),
        F.avg("part_pct").over(trailing_window).alias("avg_part_pct"),
    )


def smoothed_weight(refined: DataFrame, daily_decay: float = 0.75) -> DataFrame:
    """Compute an exponentially weighted moving average of weight, decaying by ``daily_decay`` per calendar day.

    Unrolling the recurrence gives the current weight plus every change so far, negated and decayed
    from its start date. Scaling the changes to a common origin turns this into a running sum.
    The origin resets every epoch to prevent overflow. Terms decay by a factor of about 1e-100 per
    epoch, so only the current and previous epochs are significant in double precision.
    """
    if not 0 < daily_decay < 1:
        raise ValueError("The daily decay must lie strictly between 0 and 1.")
    epoch_days = max(1, int(-100 / math.log10(daily_decay)))
    weight = F.col("part_pct")
    day = F.unix_date("anomesdia")
    history_window = holding_window()
    epoch_start = F.col("epoch") * epoch_days
    scaled_change = (F.lag(weight).over(history_window) - weight) * F.pow(
        daily_decay, epoch_start - F.lag(day).over(history_window)
    )
    current_epoch_sum = F.sum("move").over(
        Window.partitionBy("ticker", "indice", "epoch").orderBy("anomesdia")
    )
    previous_epoch_sum = F.sum("move").over(
        history_window.orderBy("epoch").rangeBetween(-1, -1)
    )
    scaled_sum = (
        F.zeroifnull(current_epoch_sum)
        + F.zeroifnull(previous_epoch_sum) * daily_decay**epoch_days
    )
    return (
        refined.filter(weight.isNotNull())
        .withColumn("epoch", F.floor(day / epoch_days))
        .withColumn("move", scaled_change)
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            weight,
            (weight + scaled_sum * F.pow(daily_decay, day - epoch_start)).alias(
                "smoothed_pct"
            ),
        )
    )


def compute_monthly_extremes(refined: DataFrame) -> DataFrame:
    """Compute the monthly minimum and maximum weight, the first date of each, and the maximum drawdown."""
    weight = F.col("part_pct")
    group_keys = [*HOLDING_KEY, "month"]
    return (
        refined.filter(weight.isNotNull())
        .withColumn("month", month_start("anomesdia"))
        .withColumn(
            "fall",
            F.max(weight).over(Window.partitionBy(*group_keys).orderBy("anomesdia"))
            - weight,
        )
        .groupBy(*group_keys)
        .agg(
            _count_days(),
            F.min(weight).alias("min_part_pct"),
            F.min(F.struct(weight, "anomesdia"))["anomesdia"].alias("min_day"),
            F.max(weight).alias("max_part_pct"),
            F.min(F.struct(-weight, "anomesdia"))["anomesdia"].alias("max_day"),
            F.max("fall").alias("max_fall"),
        )
    )


def compute_weekly_change(refined: DataFrame) -> DataFrame:
    """Compute weekly opening and closing weights and the change from the previous calendar week's close."""
    weekly_window = Window.partitionBy(*HOLDING_KEY).orderBy("week_start")
    is_consecutive = F.lag("week_start").over(weekly_window) == F.date_sub(
        "week_start", 7
    )
    return (
        refined.filter(F.col("part_pct").isNotNull())
        .repartition(*HOLDING_KEY)
        .groupBy(*HOLDING_KEY, week_start("anomesdia").alias("week_start"))
        .agg(
            _count_days(),
            F.min_by("part_pct", "anomesdia").alias("open_part_pct"),
            F.max_by("part_pct", "anomesdia").alias("close_part_pct"),
        )
        .withColumn(
            "week_change",
            F.when(
                is_consecutive,
                F.col("close_part_pct") - F.lag("close_part_pct").over(weekly_window),
            ),
        )
    )


def last_known_delta(refined: DataFrame) -> DataFrame:
    """Compute the change since the last non-null weight, even where gaps or renames make the daily change null."""
    weight = F.col("part_pct")
    preceding_window = holding_window().rowsBetween(Window.unboundedPreceding, -1)
    last_known_day = F.max(F.when(weight.isNotNull(), F.col("anomesdia"))).over(
        preceding_window
    )
    return refined.select(
        *INDEX_DAY_KEY,
        "ticker",
        weight,
        last_known_day.alias("known_day"),
        F.datediff("anomesdia", last_known_day).alias("gap_days"),
        (weight - F.last(weight, ignorenulls=True).over(preceding_window)).alias(
            "diff_since_known"
        ),
    )


def compute_change_attribution(refined: DataFrame) -> DataFrame:
    """Decompose each daily weight change into a quantity effect and a relative price effect."""
    weight = F.col("part_pct")
    shares = F.col("n_acoes_teoricas")
    old_weight = F.col("old_weight")
    old_shares = F.col("old_shares")
    quantity_effect = old_weight * (shares / old_shares - 1)
    return (
        refined.filter((weight > 0) & (shares > 0))
        .withColumns(
            {
                "old_weight": previous_day_value("part_pct"),
                "old_shares": previous_day_value("n_acoes_teoricas"),
            }
        )
        .filter(old_weight.isNotNull())
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            (weight - old_weight).alias("diff_part_pct"),
            quantity_effect.alias("quantity_effect"),
            (weight - old_weight - quantity_effect).alias("price_effect"),
            ((weight / old_weight) * (old_shares / shares) - 1).alias(
                "relative_return"
            ),
        )
    )


def find_streaks(refined: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of weight changes in the same direction. Zero changes are ignored; a null change ends a streak."""
    change = F.col("diff_part_pct")
    direction = F.col("direction")
    history_window = holding_window()
    is_streak_start = ~F.lag(direction).over(history_window).eqNullSafe(direction)
    return (
        refined.filter(~change.eqNullSafe(0))
        .withColumn("direction", F.when(change > 0, "up").when(change < 0, "down"))
        .withColumn("first_day", F.when(is_streak_start, F.col("anomesdia")))
        .withColumn("first_day", F.max("first_day").over(history_window))
        .filter(direction.isNotNull())
        .groupBy(*HOLDING_KEY, "first_day", "direction")
        .agg(
            F.max("anomesdia").alias("last_day"),
            F.count("*").cast("int").alias("n_moves"),
            F.sum(change).alias("total_change"),
        )
        .filter(F.col("n_moves") >= min_length)
        .select(
            *HOLDING_KEY,
            "first_day",
            "last_day",
            "direction",
            "n_moves",
            "total_change",
        )
    )


def detect_anomalies(
    refined: DataFrame,
    window_days: int = 28,
    min_observations: int = 10,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Find changes whose absolute z-score against the holding's preceding ``window_days`` exceeds ``z_threshold``."""
    change = F.col("diff_part_pct")
    baseline_window = _calendar_day_window(-window_days, -1)
    return (
        refined.filter(change.isNotNull())
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            change,
            F.count("*").over(baseline_window).cast("int").alias("n_baseline"),
            F.stddev_samp(change).over(baseline_window).alias("volatility"),
            (change - F.avg(change).over(baseline_window)).alias("surprise"),
        )
        .filter(
            (F.col("n_baseline") >= min_observations)
            & (F.col("volatility") > FLAT_TOLERANCE)
        )
        .withColumn("z_score", F.try_divide("surprise", "volatility"))
        .filter(F.round(F.abs("z_score"), 6) > z_threshold)
        .drop("surprise")
    )


def fit_linear_trend(refined: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares line to each holding's positive weights, with slope in percentage points per calendar day."""
    weight = F.col("part_pct")
    day = F.unix_date("anomesdia").cast("double")
    covariance = F.covar_pop(weight, day)
    slope = F.try_divide(covariance, F.var_pop(day))
    return (
        refined.filter(weight > 0)
        .groupBy(*HOLDING_KEY)
        .agg(
            _count_days(),
            slope.alias("slope"),
            (F.avg(weight) + slope * (F.max(day) - F.avg(day))).alias("fitted_last"),
            F.try_divide(slope * covariance, F.var_pop(weight)).alias("r2"),
            (F.min(weight) < F.max(weight)).alias("varies"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("slope", F.when(F.col("varies"), F.col("slope")).otherwise(0.0))
        .withColumn("r2", F.when(F.col("varies"), F.col("r2")))
        .drop("varies")
    )


def rebalance_signals(refined: DataFrame, drift_threshold: float = 0.25) -> DataFrame:
    """Generate a trade signal whenever a weight is at least ``drift_threshold`` from its last target.

    Each signal depends on the previous one, so a holding's series is folded in date order inside the JVM.
    """

    def has_drifted(a: Column, b: Column) -> Column:
        return F.round(F.abs(a - b), 6) >= drift_threshold

    def append_if_drifted(acc: Column, point: Column) -> Column:
        should_rebalance = has_drifted(
            point["part_pct"], F.element_at(acc, -1)["part_pct"]
        )
        return F.when(should_rebalance, F.concat(acc, F.array(point))).otherwise(acc)

    targets = F.col("targets")
    target_pairs = F.arrays_zip(
        targets.alias("old"), F.slice(targets, 2, F.size(targets)).alias("new")
    )
    return (
        refined.filter(F.col("part_pct") > 0)
        .repartition(*HOLDING_KEY)
        .groupBy("ticker", "indice")
        .agg(
            F.sort_array(F.collect_list(F.struct("anomesdia", "part_pct"))).alias(
                "points"
            ),
            has_drifted(F.max("part_pct"), F.min("part_pct")).alias("can_signal"),
        )
        .filter("can_signal")
        .withColumn(
            "targets", F.aggregate("points", F.slice("points", 1, 1), append_if_drifted)
        )
        .select(*HOLDING_KEY, F.inline(target_pairs))
        .filter(F.col("new").isNotNull())
        .select(
            *HOLDING_KEY,
            "new.anomesdia",
            F.col("old.part_pct").alias("old_target"),
            F.col("new.part_pct").alias("new_target"),
            F.when(F.col("new.part_pct") > F.col("old.part_pct"), "buy")
            .otherwise("sell")
            .alias("side"),
            F.datediff("new.anomesdia", "old.anomesdia").alias("days_held"),
        )
    )
