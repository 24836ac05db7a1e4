"""Tests for the analytics functions, using hand-computed examples and mathematical properties."""

import itertools
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import day, make_raw_df, make_raw_rows
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook.analytics import (
    identity,
    membership,
    series,
    similarity,
    summaries,
    weights,
)
from weightbook.operators.refinement import refine
from weightbook.operators.succession import with_calendar


def make_refined_df(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    return refine(make_raw_df(spark, *files))


def make_single_holding_df(
    spark: SparkSession, weight_by_day: dict[int, float | None]
) -> DataFrame:
    return make_refined_df(
        spark,
        *(
            make_raw_rows(day_offset, {"A": weight})
            for day_offset, weight in weight_by_day.items()
        ),
    )


def test_moving_average_excludes_missing_days(spark):
    averages_df = series.moving_average(
        make_single_holding_df(spark, {1: 1.0, 7: 3.0, 8: None, 20: None})
    )
    assert [row[-2:] for row in to_sorted_tuples(averages_df)] == [
        (1, 1.0),
        (2, 2.0),
        (1, 3.0),
        (0, None),
    ]


@pytest.mark.parametrize("decay", [0.01, 0.75, 0.999])
def test_ewma_matches_recurrence_over_many_years(spark, decay):
    rng = random.Random(4)
    points = {
        day_offset: rng.uniform(-1, 90)
        for day_offset in itertools.accumulate(rng.choices([1, 1, 1, 2, 40], k=500))
    }
    expected = [next(iter(points.values()))]
    for previous_day, current_day in itertools.pairwise(points):
        decay_factor = decay ** (current_day - previous_day)
        expected.append(
            decay_factor * expected[-1] + (1 - decay_factor) * points[current_day]
        )
    result_df = series.smoothed_weight(make_single_holding_df(spark, points), decay)
    assert_rows(
        result_df.select("anomesdia", "smoothed_pct"), zip(map(day, points), expected)
    )


def test_monthly_extremes_use_first_occurrence_and_drawdown_from_prior_peak(spark):
    extremes_df = series.compute_monthly_extremes(
        make_single_holding_df(spark, {1: 1.0, 2: 5.0, 3: 2.0, 4: 1.0, 5: 6.0, 6: 6.0})
    )
    assert to_sorted_tuples(extremes_df) == [
        ("IX", "A", day(1), 6, 1.0, day(1), 6.0, day(5), 4.0)
    ]


def test_streak_continues_over_flat_days_and_ends_at_gap(spark):
    rising_df = make_single_holding_df(
        spark, {1: 1.0, 2: 2.0, 3: 2.0, 4: 3.0, 5: 4.0, 7: 5.0, 8: 6.0, 9: 7.0}
    )
    assert to_sorted_tuples(series.find_streaks(rising_df)) == [
        ("IX", "A", day(2), day(5), "up", 3, 3.0)
    ]


def test_drift_is_measured_from_last_target(spark):
    signals_df = series.rebalance_signals(
        make_single_holding_df(spark, {1: 0.1, 2: 0.3, 3: 0.35, 4: 0.0, 5: 0.2, 9: 0.1})
    )
    assert to_sorted_tuples(signals_df) == [
        ("IX", "A", day(3), 0.1, 0.35, "buy", 2),
        ("IX", "A", day(9), 0.35, 0.1, "sell", 6),
    ]


def test_constant_series_has_zero_slope_and_null_r_squared(spark):
    constant_df = make_single_holding_df(spark, dict.fromkeys(range(10), 0.1))
    assert_rows(series.fit_linear_trend(constant_df), [("IX", "A", 10, 0.0, 0.1, None)])


def test_capping_redistributes_until_no_weight_exceeds_cap(any_session):
    skewed_weights = {f"T{i:02}": 10.0 ** (2 - 2 * i) for i in range(12)}
    capped_df = weights.capped_weights(
        make_refined_df(
            any_session,
            make_raw_rows(1, skewed_weights),
            make_raw_rows(2, {"A": 9.0, "B": 1.0}),
        )
    )
    actual = [row[-1] for row in to_sorted_tuples(capped_df)]
    assert actual[:9] == [10.0] * 9 and sum(actual[:12]) == pytest.approx(100, abs=1e-9)
    assert actual[10:12] == pytest.approx([actual[9] / 100, actual[9] / 10_000])
    assert actual[12:] == [50.0, 50.0]


def test_rollup_counts_each_security_once_per_level(spark):
    holding_by_index = {
        "I1": ("OR SA", 0.5),
        "I2": ("OR", 2.0),
        "I3": ("PF", 0.5),
        "I4": ("PF", None),
        "I5": ("PF", 0.5),
    }
    files = [
        make_raw_rows(1, {"A": ("CO", share_type, 1, weight)}, index)
        for index, (share_type, weight) in holding_by_index.items()
    ]
    rows = to_sorted_tuples(
        summaries.roll_up_share_types(make_refined_df(spark, *files)),
        "level",
        "n_holdings",
        "n_tickers",
    )
    assert {n_tickers for *_, n_tickers in rows} == {1}
    assert [n_holdings for _, n_holdings, _ in rows] == [2, 3, 1, 1, 1, 2, 1, 1, 3, 5]


def test_membership_period_ends_only_when_snapshot_omits_security(spark):
    tickers_by_day = {1: "AB", 5: "AB", 6: "B", 7: "AB"}
    holdings_df = with_calendar(
        make_refined_df(
            spark,
            *(
                make_raw_rows(
                    day_offset, dict.fromkeys(tickers_by_day[day_offset], 1.0)
                )
                for day_offset in tickers_by_day
            ),
        )
    )
    assert to_sorted_tuples(
        membership.membership_spells(holdings_df),
        "ticker",
        "first_day",
        "last_day",
        "still_member",
    ) == [
        ("A", day(1), day(5), False),
        ("A", day(7), day(7), True),
        ("B", day(1), day(7), True),
    ]
    assert to_sorted_tuples(
        membership.membership_changes(holdings_df), "anomesdia", "change"
    ) == [(day(6), "exit"), (day(7), "entry")]


def test_temporary_type_marker_is_reported_as_added_then_dropped(spark):
    share_type_by_day = {1: "OR SA", 2: "OR XD SA", 3: "OR SA", 4: "", 5: "PF"}
    holdings_df = make_refined_df(
        spark,
        *(
            make_raw_rows(day_offset, {"A": ("CO", share_type, 1, 1.0)})
            for day_offset, share_type in share_type_by_day.items()
        ),
    )
    changes = to_sorted_tuples(
        identity.detect_type_changes(holdings_df), "anomesdia", "added", "dropped"
    )
    assert changes == [(day(2), "XD", ""), (day(3), "", "XD")]


def test_ticker_lineage_is_case_insensitive(spark):
    tickers_by_day = {1: ["old", "OLD"], 2: ["Old"], 3: ["mid", "MID"], 9: ["NEW"]}
    holdings_df = with_calendar(
        make_refined_df(
            spark,
            *(
                make_raw_rows(
                    day_offset, dict.fromkeys(tickers_by_day[day_offset], 1.0)
                )
                for day_offset in tickers_by_day
            ),
        )
    )
    assert to_sorted_tuples(identity.ticker_lineage(holdings_df)) == [
        ("MID", "NEW", "NEW", 1),
        ("OLD", "MID", "NEW", 2),
    ]


def test_index_families_are_transitive_and_count_duplicates_as_links(spark):
    members = {
        "A1": "abc",
        "A2": "abc",
        "B": "bcd",
        "C": "cde",
        "LONE": "axyz",
        "BLANK": [""],
    }
    holdings_df = make_raw_df(
        spark,
        *(
            make_raw_rows(1, dict.fromkeys(codes, 1.0), index)
            for index, codes in members.items()
        ),
    )
    assert to_sorted_tuples(similarity.cluster_index_families(holdings_df)) == [
        ("A1", "A1", 4, 2),
        ("A2", "A1", 4, 2),
        ("B", "A1", 4, 3),
        ("BLANK", "BLANK", 1, 0),
        ("C", "A1", 4, 1),
        ("LONE", "LONE", 1, 0),
    ]
