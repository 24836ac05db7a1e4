"""Tests for model holdout accuracy, absence of look-ahead bias, and recovery of known structure in synthetic data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import day, make_raw_df, make_raw_path, make_raw_rows
from tests.comparison import run_sql, to_sorted_tuples
from weightbook.models import exits, factors, file_anomalies, next_day, segments
from weightbook.operators.refinement import refine_range
from weightbook.sources.tables import InputTables
from weightbook.statements import load_statement

KEY_COLUMNS = ["indice", "anomesdia", "ticker"]


@pytest.fixture(scope="module", params=["medium_tables", "large_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def refined(spark, tables) -> DataFrame:
    return refine_range(InputTables(spark, tables).raw)


@pytest.fixture(scope="module")
def truth(tables) -> pd.DataFrame:
    return run_sql(load_statement("weight_delta"), tables).to_pandas()


def join_next_day_actuals(
    predictions: DataFrame, actuals: pd.DataFrame
) -> pd.DataFrame:
    """Check that every held-out positive weight has a prediction, then join the next day's actuals."""
    predictions_pdf = predictions.toArrow().to_pandas()
    positive_weights = actuals[actuals.part_pct > 0]
    assert len(predictions_pdf) == (
        positive_weights.anomesdia >= day(1)
    ).sum() and predictions_pdf.notna().all(axis=None)
    next_day_actuals = positive_weights.assign(
        anomesdia=positive_weights.anomesdia - dt.timedelta(days=1)
    )
    return predictions_pdf.merge(
        next_day_actuals, on=KEY_COLUMNS, suffixes=("", "_next")
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_forecast_beats_chance_on_direction_and_is_comparable_to_naive_baseline(
    spark, refined, truth, lake
):
    rows = join_next_day_actuals(
        next_day.forecast_weights(refined, day(1), lake), truth
    )
    actual_delta = rows.part_pct_next - rows.part_pct
    predicted_delta = rows.forecast_pct - rows.part_pct
    mae = (actual_delta - predicted_delta).abs().mean()
    directional_accuracy = (actual_delta * predicted_delta > 0)[
        actual_delta != 0
    ].mean()
    assert (
        mae <= 1.05 * actual_delta.abs().mean()
        and directional_accuracy >= 0.53
        and (rows.forecast_pct > 0).all()
    )
    (report,) = to_sorted_tuples(spark.read.parquet(f"{lake}/report"))
    assert report == pytest.approx(
        (len(rows), mae, actual_delta.abs().mean(), directional_accuracy)
    )


def test_tier_change_predictions_meet_auc_and_calibration_thresholds(
    spark, refined, truth, lake
):
    rows = join_next_day_actuals(
        next_day.predict_tier_changes(refined, day(1), lake), truth
    )
    tier_changed = rows.nivel_participacao != rows.nivel_participacao_next
    auc = compute_roc_auc(rows.change_probability, tier_changed)
    assert (
        auc >= 0.8 and 0.5 <= rows.change_probability.mean() / tier_changed.mean() <= 2
    )
    assert spark.read.parquet(f"{lake}/report").first().auc == pytest.approx(auc)


def test_exit_predictions_meet_auc_threshold(spark, refined, truth, lake):
    predictions_pdf = exits.predict_exits(refined, day(0), lake).toArrow().to_pandas()
    assert (
        len(predictions_pdf) == (truth.anomesdia == day(0)).sum()
        and predictions_pdf.exit_probability.between(0, 1).all()
    )
    horizon_actuals = truth[truth.anomesdia == day(28)]
    rows = predictions_pdf[predictions_pdf.indice.isin(horizon_actuals.indice)].merge(
        horizon_actuals[KEY_COLUMNS], how="left"
    )
    auc = compute_roc_auc(rows.exit_probability, rows.anomesdia.isna())
    assert auc >= 0.65
    assert spark.read.parquet(f"{lake}/report").first().auc == pytest.approx(auc)


@pytest.mark.parametrize(
    "predict",
    [next_day.forecast_weights, next_day.predict_tier_changes, exits.predict_exits],
)
def test_predictions_do_not_depend_on_future_data(
    spark, small_tables, tmp_path, predict
):
    raw = InputTables(spark, small_tables).raw
    predictions = []
    for end_date in (day(1), None):
        rows = predict(
            refine_range(raw, last=end_date), day(1), str(tmp_path / str(end_date))
        )
        rows = (
            rows.where(F.col("anomesdia") == day(1))
            if "anomesdia" in rows.columns
            else rows
        )
        predictions.append(
            {
                row[:2]: row[2]
                for row in to_sorted_tuples(rows, "indice", "ticker", rows.columns[-1])
            }
        )
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_segments_are_compact_and_centroids_are_saved(refined, tables, lake):
    rows = (
        segments.fit_risk_segments(refined, lake)
        .toArrow()
        .to_pandas()
        .set_index(["indice", "ticker"])
        .sort_index()
    )
    profiles = (
        run_sql(load_statement("risk_profiles"), tables)
        .to_pandas()
        .set_index(["indice", "ticker"])
    )
    pd.testing.assert_frame_equal(
        rows[segments.FEATURES], profiles.sort_index(), atol=1e-9, rtol=0
    )

    scaled = (rows[segments.FEATURES] - profiles.mean()) / profiles.std()
    centroids = scaled.groupby(rows.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(rows)), rows.segment].sum()
        <= 0.6 * (scaled.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.9
    _, scaler, cluster_model = PipelineModel.load(f"{lake}/model").stages
    assert scaler.std.toArray() == pytest.approx(profiles.std().to_numpy())
    assert np.array(cluster_model.clusterCenters()) == pytest.approx(
        centroids.to_numpy(), abs=0.1
    )


def test_factor_exposures_recover_synthetic_sectors(spark, lake):
    rng = np.random.default_rng(2)
    sectors = np.arange(30) % 3
    log_returns = rng.normal(0, 0.01, (60, 3))[:, sectors] + rng.normal(
        0, 0.002, (60, 30)
    )
    weights = np.exp(log_returns.cumsum(axis=0))
    files = [
        make_raw_rows(
            day_number, {f"T{i:02}": weights[day_number, i] for i in range(30)}
        )
        for day_number in range(60)
    ]
    result = (
        factors.fit_common_factors(
            refine_range(make_raw_df(spark, *files)), lake, n_factors=2
        )
        .toArrow()
        .to_pandas()
    )

    exposures = result.pivot(
        index="ticker", columns="factor", values="exposure"
    ).to_numpy()
    assert ((exposures @ exposures.T > 0.7) == (sectors[:, None] == sectors)).all()
    assert result.explained.between(0.8, 1 + 1e-9).all()
    assert spark.read.parquet(f"{lake}/factor_returns").count() == 59


def test_every_security_has_an_exposure_to_every_factor(spark, medium_tables, lake):
    refined = refine_range(InputTables(spark, medium_tables).raw)
    result = factors.fit_common_factors(refined, lake).toArrow().to_pandas()
    assert (
        len(result) == 5 * refined.select("ticker").distinct().count()
        and result.n_days.min() < 20
    )
    assert (
        result.exposure.between(-1, 1).all()
        and (result.exposure[result.n_days == 0] == 0).all()
    )


def make_equal_weight_rows(day_number: int, index: str, size: int) -> list[tuple]:
    return make_raw_rows(day_number, {f"T{i}": 100 / size for i in range(size)}, index)


def test_anomaly_scores_use_per_index_baseline(spark, lake):
    baseline_files = [
        make_equal_weight_rows(day_number, index, size)
        for day_number in range(-15, 2)
        for index, size in {"BIG": 40, "SMALL": 20}.items()
    ]
    raw = make_raw_df(
        spark,
        *baseline_files,
        make_equal_weight_rows(-16, "BIG", 3),
        make_equal_weight_rows(2, "BIG", 20),
        make_equal_weight_rows(2, "SMALL", 21),
        make_equal_weight_rows(2, "NEW", 30),
    )
    scores = file_anomalies.anomaly_scores(raw, day(1), lake)
    assert scores.count() == 5
    assert to_sorted_tuples(scores.where("alert"), "file_path", "reason") == [
        (make_raw_path("BIG", 2), "log_rows")
    ]


def test_alerts_stop_soon_after_persistent_level_shift(spark, lake):
    raw = make_raw_df(
        spark,
        *(
            make_equal_weight_rows(day_number, "IX", 20 if day_number < 3 else 40)
            for day_number in range(-15, 9)
        ),
    )
    alerts = file_anomalies.anomaly_scores(raw, day(1), lake).where("alert")
    assert to_sorted_tuples(alerts, "anomesdia") == [(day(3),), (day(4),)]


def test_alerts_continue_while_feed_is_truncated(spark, lake):
    raw = make_raw_df(
        spark,
        *(
            make_equal_weight_rows(day_number, "IX", 40)[: 40 if day_number < 3 else 20]
            for day_number in range(-15, 9)
        ),
    )
    alerts = file_anomalies.anomaly_scores(raw, day(1), lake).where("alert")
    assert to_sorted_tuples(alerts, "anomesdia", "reason") == [
        (day(day_number), "total_weight") for day_number in range(3, 9)
    ]


def test_per_index_baseline_gains_weight_gradually_with_history(spark, lake):
    established_index_files = [
        make_equal_weight_rows(-days_ago, f"OTHER{size}", size)
        for size in (10, 20, 30)
        for days_ago in range(40)
    ]
    new_index_files = [
        make_equal_weight_rows(-days_ago, f"AGE{age:02}", 60)
        for age in range(1, 13)
        for days_ago in range(age)
    ]
    half_size_files = [
        make_equal_weight_rows(1, f"AGE{age:02}", 30) for age in range(1, 13)
    ]
    result = file_anomalies.anomaly_scores(
        make_raw_df(
            spark, *established_index_files, *new_index_files, *half_size_files
        ),
        day(1),
        lake,
    )
    scores = [score for _, score in to_sorted_tuples(result, "indice", "score")]
    assert (
        scores[0] < 1 < file_anomalies.ALERT_THRESHOLD < scores[8]
        and np.abs(np.diff(scores)).max() < 3
    )


def test_detects_incomplete_holdout_files_with_low_false_positive_rate(
    spark, large_tables, lake
):
    scores = (
        file_anomalies.anomaly_scores(
            InputTables(spark, large_tables).raw, day(1), lake
        )
        .toArrow()
        .to_pandas()
    )
    files = scores.merge(
        run_sql(load_statement("snapshot_quality_gate"), large_tables).to_pandas()
    )
    is_truncated = files.n_rows < 0.7 * files.groupby("indice").n_rows.transform(
        "median"
    )
    passed_with_low_weight = files.passed & (files.total_weight < 99.9)
    is_valid = files.passed & files.total_weight.between(99.97, 100.03)
    for is_incomplete in (is_truncated, passed_with_low_weight):
        assert is_incomplete.sum() >= 20 and files.alert[is_incomplete].mean() >= 0.95
    assert files.alert[is_valid].mean() <= 0.01
