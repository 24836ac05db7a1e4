"""Tests for the audits, using hand-crafted failure scenarios. The malformed pages are synthetic."""

from tests.builders import (
    timestamp_at,
    make_page_body,
    day,
    make_dataframe,
    make_raw_df,
    item,
    make_raw_key,
    make_s3_notification,
    make_raw_path,
    make_raw_rows,
    make_response,
)
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook import schemas
from weightbook.audits import deliveries, extraction
from weightbook.audits.history import (
    delta_null_reasons,
    find_unchanged_snapshots,
    compute_implied_weights,
    find_security_conflicts,
    find_stale_deltas,
)
from weightbook.operators.refinement import refine_range
from weightbook.operators.succession import with_calendar


def test_truncated_run_succeeds_and_reports_missed_items(spark):
    responses = [
        make_response(1, 1, make_page_body("A", " A", "B")),
        make_response(1, 2, make_page_body("C"), 503),
        make_response(1, 3, make_page_body("D", "E")),
    ]
    runs_df = make_dataframe(
        spark,
        schemas.RUNS_SCHEMA,
        [(1, "IX", timestamp_at(1)), (2, "IX", timestamp_at(1))],
    )
    assert to_sorted_tuples(
        extraction.compute_ingest_counts(
            runs_df, make_dataframe(spark, schemas.RESPONSES_SCHEMA, responses * 2)
        )
    ) == [
        (1, "IX", day(1), 2, "http_error", 3, 2, 2, True),
        (2, "IX", day(1), 1, "no_response", 0, 0, 0, False),
    ]


def test_parse_failures_include_whitespace_and_missing_values_but_not_empty_strings(
    spark,
):
    page = make_page_body(
        item("A", "", ""), item("B", "5%", " "), {"cod": "C", "theoricalQty": 1}
    )
    failures_df = extraction.find_parse_failures(
        make_dataframe(spark, schemas.RESPONSES_SCHEMA, [make_response(1, 7, page)])
    )
    assert to_sorted_tuples(
        failures_df, "pos", "field", "raw_value", "percent_only"
    ) == [
        (1, "part", "5%", True),
        (1, "theoricalQty", " ", False),
        (2, "part", None, False),
    ]


def test_schema_drift_reports_every_json_type_and_counts_only_objects(spark):
    values = [
        "1e999",
        "9" * 60,
        "-0.5",
        '"1"',
        '""',
        "true",
        "null",
        '[{"a": 1}]',
        '{"part": []}',
    ]
    pages = {
        1: [*(f'{{"part": {value}}}' for value in values), '"{}"', "null"],
        2: ['{"Part": 1, "Part": ""}', "5"],
    }
    responses = [
        make_response(1, page, f'{{"results": [{", ".join(items)}]}}')
        for page, items in pages.items()
    ]
    drift_df = extraction.profile_schema_drift(
        make_dataframe(spark, schemas.RESPONSES_SCHEMA, responses * 2)
    )
    type_counts = {
        "number": 3,
        "string": 2,
        "boolean": 1,
        "null": 1,
        "array": 1,
        "object": 1,
    }
    assert_rows(
        drift_df.select("field", "json_type", "share", "expected"),
        [
            ("Part", "string", 0.1, False),
            *(
                ("part", json_type, n / 10, True)
                for json_type, n in type_counts.items()
            ),
        ],
    )


def test_reconciliation_assigns_each_file_the_first_matching_state(spark):
    keys = {
        name: make_raw_key("IX", 1, name)
        for name in ("not_listed", "unannounced", "skipped", "repeated", "ok")
    }
    first_record_names = ["not_listed", "repeated", "repeated", "ok"]
    events = [
        (event_id, timestamp_at(1), make_s3_notification(keys[name], keys["skipped"]))
        for event_id, name in enumerate(first_record_names)
    ]
    listing_rows = [
        (make_raw_path("IX", 1, name), timestamp_at(1), 1) for name in list(keys)[1:]
    ]
    states_df = deliveries.reconcile_notifications(
        make_dataframe(spark, schemas.EVENTS_SCHEMA, events * 2),
        make_dataframe(spark, schemas.LISTING_SCHEMA, listing_rows),
    )
    assert_rows(
        states_df.select("file_path", "state"),
        [(make_raw_path("IX", 1, name), name) for name in keys],
    )


def test_lateness_uses_first_arrivals_and_floors_fractional_seconds(any_session):
    delays = {"A": -0.5, "B": 3600.9, "C": 3601, "D": -1.5}
    files = [
        (make_raw_path(index, 10), timestamp_at(10, seconds=delay), 1)
        for index, delay in delays.items()
    ]
    listing_df = make_dataframe(
        any_session,
        schemas.LISTING_SCHEMA,
        [*files, (make_raw_path("A", 10, "rerun"), timestamp_at(12), 1)],
    )
    assert to_sorted_tuples(deliveries.compute_arrival_lateness(listing_df)) == [
        (day(10), 4, 1, -1, 3601, 3601)
    ]


def test_gaps_are_detected_from_first_index_snapshot_to_end_of_history(spark):
    days_by_index = {"HOLED": [1, 5], "ENDED": [3], "UNCOLLECTED": [1]}
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_rows(day_number, {"A": 1.0}, index)
            for index in days_by_index
            for day_number in days_by_index[index]
        ),
    )
    feeds_df = make_dataframe(
        spark, "indice string", [("HOLED",), ("ENDED",), ("NEVER",)]
    )
    assert to_sorted_tuples(deliveries.find_snapshot_gaps(feeds_df, raw_df)) == [
        ("ENDED", day(4), day(5), 2, 2, True),
        ("HOLED", day(2), day(4), 3, 1, False),
        ("NEVER", day(1), day(5), 5, 3, True),
    ]


def test_point_in_time_portfolios_exclude_files_written_after_cutoff(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_rows(1, {"A": 1.0}, written=timestamp_at(1, 10)),
        make_raw_rows(2, {"A": 1.0}, written=timestamp_at(2, 10, 1)),
        make_raw_rows(1, {"A": 1.0}, name="rerun", written=timestamp_at(4)),
        make_raw_rows(4, {"A": 1.0}, written=timestamp_at(9)),
    )
    actual = to_sorted_tuples(
        deliveries.get_point_in_time_portfolios(raw_df),
        "known_on",
        "anomesdia",
        "age_days",
    )
    assert actual == [
        (day(1), day(1), 0),
        (day(2), day(1), 1),
        (day(3), day(2), 1),
        (day(4), day(2), 2),
    ]


def test_delta_is_stale_when_previous_day_arrives_late_or_is_rerun(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_rows(1, {"A": 1.0, "B": 1.0}),
        make_raw_rows(1, {"A": 2.0, "B": 1.0}, name="rerun", written=timestamp_at(5)),
        make_raw_rows(2, {"A": 4.0, "B": 4.0}, written=timestamp_at(4)),
        make_raw_rows(3, {"A": 8.0}),
    )
    assert to_sorted_tuples(find_stale_deltas(raw_df)) == [
        ("IX", day(2), "A", 3.0, 2.0),
        ("IX", day(3), "A", None, 4.0),
    ]


def test_each_row_is_counted_under_exactly_one_delta_reason(spark):
    second_day_holdings = {
        "A": 2.0,
        "B": None,
        "C": ("CO", "PF", 1, None),
        "D": ("NEW", "PF", 1, 1.0),
        "E": 1.0,
    }
    raw_df = make_raw_df(
        spark,
        make_raw_rows(1, dict.fromkeys("ABCD", 1.0)),
        make_raw_rows(2, second_day_holdings),
        make_raw_rows(4, {"A": 1.0}),
    )
    reason_counts = dict(
        to_sorted_tuples(
            delta_null_reasons(with_calendar(refine_range(raw_df))), "reason", "n_rows"
        )
    )
    single_row_reasons = [
        "has_delta",
        "null_weight",
        "type_changed",
        "name_changed",
        "new_ticker",
        "missing_day",
    ]
    assert reason_counts == {"first_day": 4, **dict.fromkeys(single_row_reasons, 1)}


def test_unchanged_snapshot_streak_ends_at_dropped_row_or_missing_day(spark):
    full_holdings = {"A": None, "B": 1.0}
    partial_holdings = {"A": None}
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_rows(*snapshot)
            for snapshot in {
                1: full_holdings,
                2: full_holdings,
                3: partial_holdings,
                4: partial_holdings,
                6: partial_holdings,
            }.items()
        ),
    )
    assert to_sorted_tuples(find_unchanged_snapshots(refine_range(raw_df))) == [
        ("IX", day(1), day(2), 2, 2),
        ("IX", day(3), day(4), 2, 1),
    ]


def test_security_conflict_requires_strict_majority(spark):
    baseline = ("CO", "OR", 1, 1.0)
    variant = ("CO", "OR XD", 1, 1.0)
    holdings_by_index = {
        "I1": {"A": baseline, "TIED": baseline},
        "I2": {"A": baseline, "TIED": variant},
        "I3": {"A": variant},
    }
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_rows(1, holdings, index)
            for index, holdings in holdings_by_index.items()
        ),
    )
    assert to_sorted_tuples(find_security_conflicts(refine_range(raw_df))) == [
        ("I3", day(1), "A", "CO", "OR XD", "CO", "OR", 2, 3)
    ]


def test_implied_weight_requires_single_missing_weight_above_rounding_tolerance(spark):
    holdings_by_day = {
        1: {"A": 97.5, "B": 0.0},
        2: {"A": 90.0, "B": None, "C": 0.0},
        3: {"A": 99.9995, "B": 0.0},
        4: {"A": 5.0},
    }
    raw_df = make_raw_df(
        spark, *(make_raw_rows(*snapshot) for snapshot in holdings_by_day.items())
    )
    assert to_sorted_tuples(compute_implied_weights(refine_range(raw_df))) == [
        ("IX", day(1), "B", 2.5, "grande")
    ]
