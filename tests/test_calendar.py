"""Tests for looking up each snapshot's previous and next dates, using synthetic histories."""

from pyspark.sql import functions as F

from tests.builders import day, make_raw_df, make_raw_rows
from tests.comparison import assert_rows
from weightbook.audits.history import delta_null_reasons
from weightbook.operators.joins import requires_shuffle
from weightbook.operators.refinement import refine
from weightbook.operators.succession import get_snapshots_with_calendar
from weightbook.settings import BROADCAST_BYTES, overridden

# Covers gaps of varying lengths, some longer than a calendar span, and a contiguous date range.
CALENDARS = {
    "DAILY": list(range(130)),
    "RARE": [0, 200, 201, 400],
    "ONCE": [5],
    **{
        f"GAPS{start}": [start + i * (i + 1) // 2 for i in range(15)]
        for start in range(20)
    },
}


def test_sparse_calendar_lookup_avoids_shuffle(spark):
    files = [
        make_raw_rows(day_number, {"A": 1.0}, index)
        for index, day_numbers in CALENDARS.items()
        for day_number in day_numbers
    ]
    with overridden(spark, {BROADCAST_BYTES.key: 6_000}):
        snapshots_df = get_snapshots_with_calendar(make_raw_df(spark, *files))
    expected = []
    for index, day_numbers in CALENDARS.items():
        days = [None, *map(day, day_numbers), None]
        expected += [(index, *days[i : i + 3]) for i in range(len(day_numbers))]
    assert_rows(
        snapshots_df.select("indice", "previous_day", "anomesdia", "next_day"), expected
    )
    assert not requires_shuffle(snapshots_df)


def test_large_history_is_sorted_across_more_partitions_with_single_shuffle(spark):
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_rows(day_number, {f"T{i}": 1.0 for i in range(400)})
            for day_number in range(1, 6)
        ),
    )
    with overridden(spark, {"spark.weightbook.sortRows": 200}):
        refined_df = refine(get_snapshots_with_calendar(raw_df))
    partition_counts = (
        refined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("diff_part_pct"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 400
    reasons_df = delta_null_reasons(refined_df)
    plan = reasons_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Window")[2].count("Exchange hashpartitioning") == 1
    assert_rows(
        reasons_df,
        [
            ("IX", day(1), "first_day", 400, 400),
            ("IX", day(1), "has_delta", 1_600, 400),
        ],
    )
