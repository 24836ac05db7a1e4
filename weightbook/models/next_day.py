"""Predict a holding's next-day weight and tier from its recent weight changes.

Both models train only on pairs of days that fall entirely before the cutoff. Features use only the current
and earlier rows, so all data from the cutoff onwards is held out.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.tiers import TIER_UPPER_BOUNDS, WEIGHT_STEP, size_tier
from weightbook.models import training
from weightbook.operators.refinement import holding_window
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize

# A change in log weight beyond this indicates a rebalancing or a data error rather than a price move.
JUMP_THRESHOLD = 0.1
# The default absolute log change for a holding whose weight has not changed yet.
TYPICAL_LOG_CHANGE = 0.015
# Weights are rounded, so a tier's upper bound is crossed half a step above it.
HALF_STEP = WEIGHT_STEP / 2


def build_weight_change_features(refined: DataFrame) -> DataFrame:
    """Return the rows with a positive weight, with point-in-time features and ``next_weight``.

    ``move`` is the latest change in log weight. ``momentum`` is the latest regular change, which skips
    zero changes (such as weekends) and jumps. ``typical`` is the running mean of absolute regular changes.
    """
    weight = F.col("part_pct")
    log_change = F.col("move")
    window = holding_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    regular_change = F.when(
        (log_change != 0) & (F.abs(log_change) < JUMP_THRESHOLD), log_change
    )
    has_next_day = F.lead("anomesdia").over(window) == F.date_add("anomesdia", 1)
    return (
        refined.filter((weight > 0) & (weight < math.inf))
        .withColumn(
            "move", F.zeroifnull(F.log(weight) - F.log(F.lag(weight).over(window)))
        )
        .select(
            *INDEX_DAY_KEY,
            "ticker",
            weight,
            log_change,
            F.zeroifnull(
                F.last(regular_change, ignorenulls=True).over(cumulative_window)
            ).alias("momentum"),
            F.coalesce(
                F.avg(F.abs(regular_change)).over(cumulative_window),
                F.lit(TYPICAL_LOG_CHANGE),
            ).alias("typical"),
            F.when(has_next_day, F.lead(weight).over(window)).alias("next_weight"),
        )
    )


def _train_test_split(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.date_add("anomesdia", 1) < cutoff), df.filter(
        F.col("anomesdia") >= cutoff
    )


def _build_weekday_features(prefix: str, value: Column) -> dict[str, Column]:
    """Build one feature per weekday, so that the model can learn which days precede non-trading days."""
    return {
        f"{prefix}_{day}": F.when(F.weekday("anomesdia") == day, value).otherwise(0.0)
        for day in range(7)
    }


def forecast_weights(refined: DataFrame, cutoff: dt.date, folder: str) -> DataFrame:
    """Forecast the next day's weight for each row from ``cutoff`` onwards.

    The report compares the held-out mean absolute error with a naive forecast that repeats today's weight,
    and gives the directional accuracy for weights that changed.
    """
    weight, log_change, actual, forecast = (
        F.col(name) for name in ("part_pct", "move", "next_weight", "forecast_pct")
    )
    features = {
        **_build_weekday_features("momentum", F.col("momentum")),
        "jump": F.when(
            F.abs(log_change) >= JUMP_THRESHOLD, F.signum(log_change) * JUMP_THRESHOLD
        ).otherwise(0.0),
    }
    next_log_change = F.log(actual) - F.log(weight)
    label = F.signum(next_log_change) * F.least(
        F.abs(next_log_change), F.lit(JUMP_THRESHOLD)
    )
    train_df, test_df = _train_test_split(
        materialize(build_weight_change_features(refined)).withColumns(
            {**features, "label": label}
        ),
        cutoff,
    )

    training.train_regressor(train_df, features, folder)
    scored_df = training.score(test_df, folder).withColumn(
        "forecast_pct", weight * F.exp("prediction")
    )
    is_direction_correct = F.when(
        actual != weight, F.signum(forecast - weight) == F.signum(actual - weight)
    )
    report = scored_df.agg(
        F.count(actual).alias("n_held_out"),
        F.avg(F.abs(forecast - actual)).alias("model_error"),
        F.avg(F.abs(weight - actual)).alias("repeat_error"),
        F.avg(is_direction_correct.cast("int")).alias("direction_accuracy"),
    )
    training.save_report(report, folder)
    return scored_df.select(*INDEX_DAY_KEY, "ticker", weight, forecast)


def predict_tier_changes(refined: DataFrame, cutoff: dt.date, folder: str) -> DataFrame:
    """Predict the probability of a next-day tier change for each row from ``cutoff`` onwards.

    The features capture the distance to the nearest tier boundary in units of the typical change, whether
    the weight is trending towards it, and whether it has just jumped across a boundary.
    """
    weight = F.col("part_pct")
    gap = F.col("gap")
    tier = F.col("nivel_participacao")
    boundary_gaps = [
        math.log(bound + HALF_STEP) - F.log(weight)
        for bound in TIER_UPPER_BOUNDS.values()
        if math.isfinite(bound)
    ]
    nearest_gap = F.array_min(
        F.array(
            *(F.struct(F.abs(x).alias("size"), x.alias("gap")) for x in boundary_gaps)
        )
    )["gap"]
    scaled_distance = F.abs(gap) / F.col("typical")
    features = {
        **_build_weekday_features("weekday", F.lit(1.0)),
        "distance": F.log1p(F.least(scaled_distance, F.lit(10.0))),
        "closeness": F.exp(-scaled_distance),
        "heading": F.tanh(F.signum(gap) * F.col("momentum") / F.col("typical"))
        / (1 + scaled_distance),
        "jumped_across": (
            (F.abs("move") >= JUMP_THRESHOLD)
            & (size_tier(weight / F.exp("move")) != tier)
        ).cast("double"),
    }
    features_df = materialize(build_weight_change_features(refined)).withColumns(
        {"gap": nearest_gap, "nivel_participacao": size_tier(weight)}
    )
    label = (size_tier(F.col("next_weight")) != tier).cast("double")
    train_df, test_df = _train_test_split(
        features_df.withColumns({**features, "label": label}), cutoff
    )

    training.train_classifier(train_df, features, resolution=0.05, folder=folder)
    scored_df = training.score(test_df, folder)
    training.save_report(training.evaluate_classifier(scored_df), folder)
    return scored_df.select(
        *INDEX_DAY_KEY, "ticker", tier, F.col("chance").alias("change_probability")
    )
