"""Unit tests for the extraction and refinement operators, using handwritten input rows."""

from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_page_body,
    day,
    make_dataframe,
    make_raw_df,
    item,
    make_s3_notification,
    make_raw_path,
    make_raw_rows,
    make_s3_record,
    make_response,
)
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook import schemas
from weightbook.operators import arrivals, exports, listing, pages
from weightbook.operators.backlog import Backlog
from weightbook.operators.refinement import refine, refine_range
from weightbook.operators.snapshots import (
    get_current_portfolios,
    list_raw_files,
    with_run_file_metadata,
    get_snapshots,
)
from weightbook.operators.succession import get_snapshots_with_calendar, with_calendar


def test_run_stops_at_first_missing_failed_or_empty_page(spark):
    second_pages = {
        1: (make_page_body("B"), 200),
        2: (make_page_body(), 200),
        3: (make_page_body("B"), 500),
        4: (make_page_body("B")[:-2], 200),
    }
    responses = [
        *(
            make_response(run_id, page, make_page_body("A"))
            for run_id in range(1, 6)
            for page in (1, 1, 3)
        ),
        *(
            make_response(run_id, 2, *response)
            for run_id, response in second_pages.items()
        ),
        make_response(6, 2, make_page_body("A")),
    ]
    items = pages.get_items_before_stop(
        make_dataframe(spark, schemas.RESPONSES_SCHEMA, responses)
    )
    assert to_sorted_tuples(items, "run_id", "page") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_extract_deduplicates_by_cleaned_code_keeping_first_item(any_session):
    responses = [
        make_response(1, 2, make_page_body(item("A", "4"), item("", "5"))),
        make_response(
            1, 1, make_page_body(item("a", "1"), item(None, "2"), item(" A ", "3"))
        ),
        make_response(2, 1, make_page_body(item("A", "6"))),
        make_response(3, 1, make_page_body("of an unknown run")),
    ]
    runs = make_dataframe(
        any_session,
        schemas.RUNS_SCHEMA,
        [(1, "IX", timestamp_at(1, 23.999)), (2, "IX", timestamp_at(2))],
    )
    rows = pages.extract(
        runs, make_dataframe(any_session, schemas.RESPONSES_SCHEMA, responses)
    )
    assert_rows(
        rows.select("run_id", "anomesdia", "codigo", "part_pct"),
        [
            (1, day(1), "a", 1.0),
            (1, day(1), "", 2.0),
            (1, day(1), "A", 3.0),
            (2, day(2), "A", 6.0),
        ],
    )


def test_snapshots_use_latest_file_and_break_ties_by_smallest_path(any_session):
    raw = make_raw_df(
        any_session,
        make_raw_rows(1, {"OLD": 1.0}, name="a", written=timestamp_at(1, 3)),
        make_raw_rows(1, {"WINS": 1.0}, name="b", written=timestamp_at(5)),
        make_raw_rows(1, {"TIED": 1.0}, name="c", written=timestamp_at(5)),
        make_raw_rows(2, {"ALONE": 1.0}),
    )
    assert to_sorted_tuples(get_snapshots(raw), "codigo") == [("ALONE",), ("WINS",)]
    assert to_sorted_tuples(get_current_portfolios(raw), "codigo") == [("ALONE",)]
    assert_rows(get_snapshots_with_calendar(raw), with_calendar(get_snapshots(raw)))


def test_snapshots_break_start_time_ties_by_largest_run_id(spark):
    schema = "run_id bigint, indice string, anomesdia date, started_at timestamp_ntz, codigo string"
    run_ids = {"A": [-(2**63), -1, 9, 10], "B": [-2, -1], "C": [0, 2**63 - 1]}
    rows = make_dataframe(
        spark,
        schema,
        [
            (run_id, index, day(1), timestamp_at(1), "A")
            for index in run_ids
            for run_id in run_ids[index]
        ],
    )
    assert to_sorted_tuples(
        get_snapshots(with_run_file_metadata(rows)), "indice", "run_id"
    ) == [(index, run_ids[index][-1]) for index in run_ids]


def test_weight_delta_requires_same_security_on_previous_calendar_day(spark):
    raw = make_raw_df(
        spark,
        make_raw_rows(0, {"A": 4.1, "B": 1.0, "C": None, "D": 1.0}),
        make_raw_rows(
            1,
            {
                "A": 4.4,
                "B": ("CO", "OR XD", 10, 2.0),
                "C": 1.0,
                "D": ("NEW", "OR", 10, 2.0),
                "E": 1.0,
            },
        ),
        make_raw_rows(2, {"A": ("CO", "OR", 20, 4.0)}),
        make_raw_rows(4, {"A": 9.0}),
        make_raw_rows(3, {"A": 7.0}, index="OTHER"),
    )
    changed = refine_range(raw).filter(F.col("diff_part_pct").isNotNull())
    assert_rows(
        changed.select("anomesdia", "ticker", "diff_part_pct"),
        [(day(1), "A", 0.3), (day(2), "A", -0.4)],
    )
    matched_by_code = refine(get_snapshots(raw), identity=()).filter(
        F.col("diff_part_pct") == 1
    )
    assert to_sorted_tuples(matched_by_code, "ticker") == [("B",), ("D",)]


def test_refine_range_matches_union_of_daily_results(spark):
    raw = make_raw_df(
        spark,
        *(
            make_raw_rows(day_number, {"A": day_number / 4})
            for day_number in (1, 2, 3, 5, 6)
        ),
    )
    daily_rows = [
        row
        for day_number in (2, 3, 4, 5)
        for row in to_sorted_tuples(refine_range(raw, day(day_number), day(day_number)))
    ]
    assert_rows(refine_range(raw, day(2), day(5)), daily_rows)
    assert_rows(
        refine_range(raw).filter(F.col("anomesdia").between(day(2), day(5))), daily_rows
    )


def test_backlog_includes_new_snapshots_and_following_days(any_session):
    raw = make_raw_df(
        any_session,
        *(
            make_raw_rows(day_number, {"A": 1.0}, index)
            for day_number in range(1, 9)
            for index in ("IX", "QUIET")
        ),
        make_raw_rows(2, {"B": 1.0}, name="new", written=timestamp_at(9)),
        make_raw_rows(7, {"B": 1.0}, name="new", written=timestamp_at(7, 1)),
    )
    backlog = Backlog(
        list_raw_files(raw).withColumn("is_new", F.col("file_path").contains("new"))
    )
    assert to_sorted_tuples(backlog.due) == [("IX", day(2)), ("IX", day(3))]
    assert to_sorted_tuples(backlog.inputs(raw), "anomesdia", "codigo", "reason") == [
        (day(1), "A", None),
        (day(2), "B", "new_file"),
        (day(3), "A", "previous_day"),
    ]


def test_invalid_record_does_not_affect_other_records(spark):
    payloads = [
        make_s3_notification("a%3Db", make_s3_record(None), "c"),
        make_s3_notification(7, "d"),
        make_s3_notification(),
        "{",
        None,
    ]
    events = make_dataframe(
        spark,
        schemas.EVENTS_SCHEMA,
        [
            (event_id, timestamp_at(1), payload)
            for event_id, payload in enumerate(payloads)
        ]
        * 2,
    )
    messages = arrivals.decode_distinct_messages(events)
    assert to_sorted_tuples(
        arrivals.explode_message_records(messages),
        "event_id",
        "pos",
        "n_records",
        "input_file",
    ) == [
        (0, 0, 3, "s3://lake/a%3Db"),
        (0, 1, 3, None),
        (0, 2, 3, "s3://lake/c"),
        (1, 0, 2, None),
        (1, 1, 2, "s3://lake/d"),
        *((event_id, 0, 0, None) for event_id in (2, 3, 4)),
    ]
    assert to_sorted_tuples(
        arrivals.get_triggered_paths(messages), "event_id", "file_path"
    ) == [(0, "s3://lake/a=b")]


def test_markers_and_temporary_files_are_never_the_latest_file(spark):
    objects = [
        ("d/b.parquet", timestamp_at(1), 2),
        ("d/a.parquet", timestamp_at(1), 0),
        ("d/c.PARQUET", timestamp_at(2), 9),
        ("e/", timestamp_at(1), 0),
    ]
    assert to_sorted_tuples(
        listing.build_manifest(make_dataframe(spark, schemas.LISTING_SCHEMA, objects))
    ) == [
        ("d/", 3, 2, 2, "d/a.parquet", timestamp_at(1)),
        ("e/", 1, 0, 0, None, None),
    ]


def test_finds_previous_file_at_any_depth_as_of_arrival_and_current_time(any_session):
    early_path = make_raw_path("IX", 1)
    tied_path = make_raw_path("IX", 1, "b")
    late_path = make_raw_path("IX", 1, "deep/er/c")
    modified_times = {
        early_path: timestamp_at(1),
        tied_path: timestamp_at(2),
        late_path: timestamp_at(3),
        make_raw_path("IX", 2): timestamp_at(2),
        make_raw_path("IX", 4): timestamp_at(4),
    }
    result = listing.find_previous_files(
        make_dataframe(
            any_session,
            schemas.LISTING_SCHEMA,
            [(*entry, 1) for entry in modified_times.items()],
        )
    )
    assert to_sorted_tuples(
        result, "anomesdia", "previous_file_at_arrival", "previous_file_now"
    )[3:] == [
        (day(2), tied_path, late_path),
        (day(4), None, None),
    ]


def test_decode_exports_requires_complete_json_array_of_objects(spark):
    valid_contents = ["[]", "[{}]", '[\n {"codigo": "A", "more": [1]}\n]']
    invalid_contents = [
        None,
        "",
        '{"codigo": "A"}',
        '[{"codigo": "A"}',
        "[{}] x",
        "[{}, 5]",
        "[null]",
        "[[{}]]",
        '["{}"]',
    ]
    rows = [
        (export_id, "IX", timestamp_at(1), content)
        for export_id, content in enumerate(valid_contents + invalid_contents)
    ]
    decoded = exports.decode_exports(
        make_dataframe(spark, schemas.EXPORTS_SCHEMA, rows)
    )
    assert_rows(
        decoded.filter(F.col("error").isNull()).select("content"), zip(valid_contents)
    )


def test_exported_rows_fall_back_to_export_date(spark):
    content = """[
        {"codigo": "A", "qtde_teorica": 5000000000, "part_pct": 2, "anomesdia": "2024-03-01"},
        {"codigo": "B", "qtde_teorica": "many", "part_pct": 0.5, "anomesdia": "2024-02-30"},
        {"codigo": null}
    ]"""
    rows = exports.explode_exports(
        exports.decode_exports(
            make_dataframe(
                spark, schemas.EXPORTS_SCHEMA, [(1, "IX", timestamp_at(5), content)]
            )
        )
    )
    assert to_sorted_tuples(
        rows, "pos", "codigo", "qtde_teorica", "part_pct", "anomesdia", "date_assumed"
    ) == [
        (0, "A", 5_000_000_000, 2.0, day(1), False),
        (1, "B", None, 0.5, day(5), True),
        (2, None, None, None, day(5), True),
    ]
