"""Tests for selecting the candidate rows that can trigger a tier alert, using synthetic histories."""

import pytest

from tests.builders import timestamp_at, day, make_raw_df, make_raw_rows
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook.operators.day_sets import SPAN_DAYS
from weightbook.operators.joins import requires_shuffle
from weightbook.operators.refinement import refine_range
from weightbook.settings import BROADCAST_BYTES, overridden
from weightbook.streaming.refinement import (
    find_tier_change_candidates,
    detect_tier_changes,
)


@pytest.mark.parametrize("broadcast_bytes", [0, 32, 1_000, BROADCAST_BYTES.default])
def test_candidates_include_changes_on_every_day_of_span_at_any_broadcast_threshold(
    spark, broadcast_bytes
):
    days = range(SPAN_DAYS + 3)
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_rows(
                day_number, {f"T{i}": 0.1 if day_number < i else 2.0 for i in days}
            )
            for day_number in days
        ),
    )
    with overridden(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        candidates_df = find_tier_change_candidates(raw_df)
    assert not requires_shuffle(candidates_df)
    changes_df = detect_tier_changes(refine_range(candidates_df)).select(
        "ticker", "anomesdia"
    )
    assert_rows(changes_df, [(f"T{i}", day(i)) for i in days[1:]])


def test_candidates_exclude_unchanged_tiers_and_include_all_file_versions(spark):
    files = [
        make_raw_rows(day_number, {"MOVED": 0.5, "STEADY": 0.5, "BLANK": None})
        for day_number in range(1, 6)
    ]
    rerun_rows = make_raw_rows(
        3,
        {"MOVED": 2.0, "STEADY": 1.0, "BLANK": 2.0},
        name="b",
        written=timestamp_at(9),
    )
    candidates_df = find_tier_change_candidates(make_raw_df(spark, *files, rerun_rows))
    assert to_sorted_tuples(candidates_df, "codigo", "anomesdia") == [
        ("MOVED", day(day_number)) for day_number in (2, 3, 3, 4)
    ]
