"""Queries that train a model on the raw history in ``data_dir``, save it to a new folder and apply it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weightbook.models import exits, factors, file_anomalies, next_day, segments
from weightbook.operators.refinement import ONE_DAY, refine_range
from weightbook.scratch import new_scratch_path
from weightbook.sources.tables import InputTables

# The first day excluded from training.
CUTOFF = dt.date(2024, 3, 1)


def _load_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_range(InputTables(spark, data_dir).raw)


def weight_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast each constituent's next-day weight."""
    return next_day.forecast_weights(
        _load_refined(spark, data_dir), cutoff, new_scratch_path(spark, "forecast")
    )


def tier_change_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each constituent's probability of changing size tier on the next day."""
    return next_day.predict_tier_changes(
        _load_refined(spark, data_dir), cutoff, new_scratch_path(spark, "tier_changes")
    )


def exit_prediction(
    spark: SparkSession, data_dir: str, as_of: dt.date = CUTOFF - ONE_DAY
) -> DataFrame:
    """Predict each constituent's probability of having left its index four weeks after ``as_of``."""
    return exits.predict_exits(
        _load_refined(spark, data_dir), as_of, new_scratch_path(spark, "exits")
    )


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's size, growth and volatility, and its assignment to one of five clusters."""
    return segments.fit_risk_segments(
        _load_refined(spark, data_dir), new_scratch_path(spark, "segments")
    )


def common_weight_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's exposure to the common factors that drive weight changes."""
    return factors.fit_common_factors(
        _load_refined(spark, data_dir), new_scratch_path(spark, "factors")
    )


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return each new raw file's anomaly score for its index, its most anomalous metric and an alert flag."""
    return file_anomalies.anomaly_scores(
        InputTables(spark, data_dir).raw,
        cutoff,
        new_scratch_path(spark, "file_anomalies"),
    )
