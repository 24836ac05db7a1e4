"""Tests for batch job outputs, reports, and idempotency across reruns and restarts."""

import datetime as dt
import json
import math
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_page_body,
    list_parquet_files,
    day,
    append_parquet_file,
    make_dataframe,
    make_raw_df,
    item,
    make_raw_key,
    make_s3_notification,
    make_raw_path,
    make_raw_rows,
    make_response,
)
from tests.comparison import assert_matches_sql, assert_rows, to_sorted_tuples
from weightbook import schemas
from weightbook.audits import reports
from weightbook.functions.dates import timestamp_ntz_lit
from weightbook.operators.arrivals import decode_distinct_messages
from weightbook.operators.refinement import refine_range
from weightbook.operators.snapshots import get_snapshots
from weightbook.plans import (
    daily,
    extract,
    recovery,
    refine,
    retraction,
    trigger,
    upkeep,
    versions,
)
from weightbook.plans.run_log import RunLog
from weightbook.sinks.catalog import open_refined
from weightbook.sinks.folders import FolderTable
from weightbook.sinks.progress import ProcessedFileLog
from weightbook.sources.tables import InputTables, read_table
from weightbook.statements import load_statement


class SimulatedInterrupt(Exception):
    """Simulates a job being terminated externally."""


def stop(*_: object, **__: object) -> None:
    raise SimulatedInterrupt


def test_extraction_preserves_earlier_runs_without_duplicates_and_reports_empty_runs(
    spark, lake
):
    runs = [
        (1, "IX", timestamp_at(1)),
        (2, "IX", timestamp_at(1, 4)),
        (3, "IX", timestamp_at(2)),
    ]
    response_rows = [
        make_response(1, 1, make_page_body("A", "B", "A")),
        make_response(2, 1, make_page_body("A")),
        make_response(3, 1, make_page_body()),
    ]
    responses = make_dataframe(
        spark,
        schemas.RESPONSES_SCHEMA,
        [*response_rows, make_response(1, 2, make_page_body())],
    )
    extract.store_snapshots(
        make_dataframe(spark, schemas.RUNS_SCHEMA, runs[:1]), responses, lake
    )
    report = extract.store_snapshots(
        make_dataframe(spark, schemas.RUNS_SCHEMA, runs), responses, lake
    )

    assert to_sorted_tuples(report, "run_id", "n_rows", "status") == [
        (1, 2, "succeeded"),
        (2, 1, "truncated"),
        (3, 0, "failed"),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{lake}/raw"), "run_id", "codigo") == [
        (1, "A"),
        (1, "B"),
        (2, "A"),
    ]
    assert {file.parent.name for file in list_parquet_files(f"{lake}/raw")} == {
        f"anomesdia={day(1)}"
    }


def test_export_is_overwritten_only_by_non_empty_run(spark, lake):
    response_rows = [
        make_response(1, 1, make_page_body("OLD")),
        make_response(2, 1, make_page_body("KEPT")),
        make_response(3, 1, make_page_body(item('AÇÃO "1"', "5,2%"), "")),
        make_response(3, 2, None, None),
    ]
    responses = make_dataframe(spark, schemas.RESPONSES_SCHEMA, response_rows)
    extract.export_latest_runs(
        make_dataframe(
            spark,
            schemas.RUNS_SCHEMA,
            [(1, "X", timestamp_at(1)), (2, "Y", timestamp_at(1))],
        ),
        responses,
        lake,
    )
    later_runs = make_dataframe(
        spark,
        schemas.RUNS_SCHEMA,
        [(3, "X", timestamp_at(2)), (4, "Y", timestamp_at(2))],
    )
    export = extract.export_latest_runs(later_runs, responses, lake)

    assert to_sorted_tuples(export, "indice", "codigo", "part_pct") == [
        ("X", "", 1.5),
        ("X", 'AÇÃO "1"', 0),
        ("Y", "KEPT", 1.5),
    ]
    text = "".join(
        file.read_text(encoding="utf-8") for file in Path(lake).rglob("*.json")
    )
    assert "AÇÃO" in text and f'"anomesdia":"{day(2)}"' in text


def test_trigger_deduplicates_messages_and_records_invalid_ones_with_error(spark, lake):
    events = make_dataframe(
        spark,
        schemas.EVENTS_SCHEMA,
        [(1, timestamp_at(1), make_s3_notification("a%3D", "b"))] * 2
        + [(2, timestamp_at(1), "{"), (3, timestamp_at(1), "{}")],
    )
    for _ in range(2):
        recorded = trigger.record_requests(events, lake)
    assert to_sorted_tuples(
        recorded, "event_id", "status_code", "input_file", "error", "payload"
    ) == [
        (1, 200, "s3://lake/a%3D", None, None),
        (2, 500, None, "the payload is not a JSON object", "{"),
        (3, 500, None, "the message has no records", "{}"),
    ]


def test_triggered_runs_read_raw_data_as_of_event_time(any_session, lake):
    raw = make_raw_df(
        any_session,
        make_raw_rows(1, {"A": 1.0}),
        make_raw_rows(1, {"A": 2.0}, name="b", written=timestamp_at(3)),
        make_raw_rows(2, {"A": 5.0}),
    )
    keys = {
        1: make_raw_key("IX", 1),
        2: make_raw_key("IX", 2),
        3: make_raw_key("IX", 2),
        4: "undated.parquet",
        5: make_raw_key("IX", 9),
    }
    events = make_dataframe(
        any_session,
        schemas.EVENTS_SCHEMA,
        [
            (event_id, timestamp_at(event_id), make_s3_notification(key))
            for event_id, key in keys.items()
        ],
    )
    for _ in range(2):
        log = trigger.refine_each_arrival(events, raw, lake)

    assert to_sorted_tuples(log, "event_id", "anomesdia", "diff_part_pct") == [
        (1, day(1), None),
        (2, day(1), None),
        (2, day(2), 4.0),
        (3, day(1), None),
        (3, day(2), 3.0),
    ]
    assert to_sorted_tuples(
        any_session.read.parquet(f"{lake}/refine_report"), "event_id", "status", "error"
    ) == [
        (1, "no_previous_file", None),
        (2, "refined", None),
        (3, "refined", None),
        (4, "failed", "no_date"),
        (5, "failed", "unknown_file"),
    ]


def test_resolve_day_accepts_date_or_string_or_encoded_path(spark):
    for target in (
        day(1),
        "2024-03-01",
        "s3://lake/anomesdia%3D2024-03-01/a+b.parquet",
    ):
        assert refine.resolve_day(spark, target) == day(1)
    for target in (
        "s3://lake/2024-03-01/a.parquet",
        "s3://lake/anomesdia=2024-02-30/a.parquet",
    ):
        with pytest.raises(ValueError, match="valid anomesdia"):
            refine.resolve_day(spark, target)


def test_day_rerun_removes_stale_ticker_partitions(spark, lake, table_name):
    table = open_refined(spark, lake, table_name, by_ticker=True)
    files = [make_raw_rows(1, {"A": 1.0}), make_raw_rows(2, {"A": 2.0, "DROPPED": 1.0})]
    refine.publish_range(make_raw_df(spark, *files), table)
    refine.publish_day(
        make_raw_df(
            spark,
            *files,
            make_raw_rows(2, {"A": 4.0}, name="b", written=timestamp_at(3)),
        ),
        table,
        day(2),
    )

    assert to_sorted_tuples(table.read(), "anomesdia", "ticker", "diff_part_pct") == [
        (day(1), "A", None),
        (day(2), "A", 3.0),
    ]
    partitions = spark.sql(f"SHOW PARTITIONS {table.files_table}")
    assert to_sorted_tuples(partitions) == [
        (f"anomesdia={day(day_number)}/ticker=A",) for day_number in (1, 2)
    ]


def test_overlapping_range_backfills_match_full_backfill(
    spark, lake, table_name, odd_tables
):
    raw = InputTables(spark, odd_tables).raw
    table = open_refined(spark, lake, table_name)
    for start_date, end_date in [(day(1), None), (None, day(0)), (day(-3), day(3))]:
        refine.publish_range(raw, table, start_date, end_date)
    assert_matches_sql(table.read(), load_statement("weight_delta"), odd_tables)


def test_incremental_loads_match_backfill_and_rerun_is_noop(
    spark, lake, table_name, odd_tables
):
    raw = InputTables(spark, odd_tables).raw
    table = open_refined(spark, lake, table_name)
    progress = ProcessedFileLog(spark, f"{lake}/progress")
    for now in (timestamp_at(-20), timestamp_at(1, 3.1), timestamp_at(99)):
        visible = raw.filter(F.col("modified_at") < timestamp_ntz_lit(now))
        watermark = progress.resume_time(dt.timedelta(0))
        recent = watermark and visible.filter(
            F.col("modified_at") >= timestamp_ntz_lit(watermark)
        )
        assert not refine.publish_incremental(
            visible, table, progress, recent
        ).isEmpty()
    assert_matches_sql(table.read(), load_statement("weight_delta"), odd_tables)

    files_before = list_parquet_files(lake)
    assert refine.publish_incremental(raw, table, progress).isEmpty()
    assert list_parquet_files(lake) == files_before


def test_progress_advances_only_after_write_and_includes_backdated_files(
    spark, lake, monkeypatch
):
    table = FolderTable(spark, f"{lake}/refined", schemas.REFINED_SCHEMA)
    progress = ProcessedFileLog(spark, f"{lake}/progress")
    refine.publish_incremental(
        make_raw_df(spark, make_raw_rows(2, {"A": 3.0})), table, progress
    )
    raw = make_raw_df(spark, make_raw_rows(1, {"A": 1.0}), make_raw_rows(2, {"A": 3.0}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(table, "upsert", stop)
        refine.publish_incremental(raw, table, progress)
    published = refine.publish_incremental(raw, table, progress)
    assert to_sorted_tuples(published, "reason", "diff_part_pct") == [
        ("new_file", None),
        ("previous_day", 2.0),
    ]


@pytest.mark.parametrize(
    "stage",
    [
        (FolderTable, "upsert"),
        (daily, "refine_new_files"),
        (ProcessedFileLog, "append"),
    ],
)
def test_daily_pipeline_resumes_after_interruption(
    spark, lake, table_name, monkeypatch, stage
):
    existing_raw = make_raw_df(
        spark,
        make_raw_rows(0, {"A": 1.0}),
        make_raw_rows(1, {"A": 50.0}, written=timestamp_at(9)),
    )
    weights = {1: "9", 2: "2", 3: "4"}
    runs = make_dataframe(
        spark,
        schemas.RUNS_SCHEMA,
        [
            (1, "IX", timestamp_at(1)),
            (2, "IX", timestamp_at(1)),
            (3, "IX", timestamp_at(2)),
            (4, "IX", timestamp_at(2, 5)),
        ],
    )
    responses = make_dataframe(
        spark,
        schemas.RESPONSES_SCHEMA,
        [
            make_response(run_id, 1, make_page_body(item("A", weights[run_id])))
            for run_id in weights
        ],
    )
    table = open_refined(spark, lake, table_name, daily.REFINED_WITH_RUN_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(*stage, stop)
        daily.run_daily(runs, responses, lake, table, existing_raw)
    daily.run_daily(runs, responses, lake, table, existing_raw)

    assert to_sorted_tuples(table.read(), "anomesdia", "run_id", "diff_part_pct") == [
        (day(1), 2, 1.0),
        (day(2), 3, 2.0),
    ]
    assert extract.get_raw_table(spark, lake).read().count() == len(weights)


def test_task_retries_do_not_lose_or_duplicate_rows(
    any_session, lake, table_name, odd_tables
):
    def fail_on_first_attempt(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch[:100]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            yield batch[100:]

    raw = InputTables(any_session, odd_tables).raw.mapInArrow(
        fail_on_first_attempt, schemas.RAW_SCHEMA
    )
    table = open_refined(any_session, lake, table_name)
    progress = ProcessedFileLog(any_session, f"{lake}/progress")
    refine.publish_incremental(
        raw.filter(F.col("modified_at") < timestamp_ntz_lit(timestamp_at(1))),
        table,
        progress,
    )
    refine.publish_incremental(raw, table, progress)
    assert_matches_sql(table.read(), load_statement("weight_delta"), odd_tables)


def test_malformed_exports_are_quarantined_with_content(spark, lake):
    exports = make_dataframe(
        spark,
        schemas.EXPORTS_SCHEMA,
        [
            (1, "IX", timestamp_at(1), '[{"codigo": "A"}]'),
            (2, "IX", timestamp_at(1), '[{"codigo"'),
        ],
    )
    for _ in range(2):
        assert to_sorted_tuples(
            recovery.import_exports(exports, lake), "export_id", "codigo"
        ) == [(1, "A")]
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/quarantined_exports"), "export_id", "content"
    ) == [(2, '[{"codigo"')]


def test_exports_backfill_only_entirely_missing_days(spark, lake):
    table = FolderTable(spark, lake, schemas.RAW_SCHEMA)
    table.append(make_raw_df(spark, make_raw_rows(1, {"STORED": 1.0})))
    content = json.dumps(
        [{"codigo": "A"}, {"codigo": "A", "part_pct": 9}, {"part_pct": 9}]
    )
    export_rows = [
        (1, "IX", timestamp_at(1), content),
        (2, "IX", timestamp_at(2), '[{"codigo": "OLDER"}]'),
        (3, "IX", timestamp_at(2), content),
    ]
    exports = make_dataframe(spark, schemas.EXPORTS_SCHEMA, export_rows)
    files_before = list_parquet_files(lake)

    recovered = recovery.recover_missing_days(exports, lake)
    assert to_sorted_tuples(
        recovered, "export_id", "codigo", "acao", "qtde_teorica", "part_pct"
    ) == [(3, "A", "", 0, 0.0)]
    assert recovery.recover_missing_days(exports, lake).isEmpty()
    assert to_sorted_tuples(refine_range(table.read()), "anomesdia", "ticker") == [
        (day(1), "STORED"),
        (day(2), "A"),
    ]
    assert files_before < list_parquet_files(lake)


def test_quality_gate_accepts_or_quarantines_each_row_exactly_once(spark, lake):
    raw = make_raw_df(
        spark,
        make_raw_rows(1, {"A": 99.5, "B": 0.0}),
        make_raw_rows(2, {"A": 99.0}),
        make_raw_rows(3, {"": 100.0, "B": ("CO", "OR", 0, None)}),
    )
    for _ in range(2):
        upkeep.apply_quality_gate(raw, lake)
    accepted, quarantine = (
        spark.read.parquet(f"{lake}/{name}") for name in ("accepted", "quarantine")
    )
    assert_rows(raw, accepted.unionByName(quarantine, allowMissingColumns=True))
    assert set(to_sorted_tuples(quarantine, "anomesdia", "broken_rules")) == {
        (day(2), "total_weight"),
        (day(3), "blank_text,bad_quantity,bad_weight"),
    }


def test_compaction_combines_indices_and_records_superseded_files(spark, lake):
    files = [
        make_raw_rows(day_number, {"A": 1.0}, f"I{i}")
        for day_number in (1, 2)
        for i in range(20)
    ]
    raw = make_raw_df(
        spark, *files, make_raw_rows(1, {"B": 1.0}, "I0", "b", timestamp_at(2))
    ).repartition(7)
    upkeep.compact(raw, lake)
    assert_rows(get_snapshots(raw), spark.read.parquet(f"{lake}/compact"))
    assert len(list_parquet_files(f"{lake}/compact")) == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/superseded_files"), "file_path"
    ) == [(make_raw_path("I0", 1),)]


def test_merge_reruns_matches_snapshots_and_is_idempotent(spark, lake, odd_tables):
    raw = InputTables(spark, odd_tables).raw
    table = FolderTable(spark, lake, schemas.SNAPSHOT_SCHEMA)
    upkeep.store_first_deliveries(raw, table)
    assert set(to_sorted_tuples(upkeep.merge_reruns(raw, table), "action")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_rows(table.read(), get_snapshots(raw))

    files_before = list_parquet_files(lake)
    upkeep.store_first_deliveries(raw, table)
    assert upkeep.merge_reruns(raw, table).isEmpty()
    assert list_parquet_files(lake) == files_before


def test_versions_are_independent_of_load_order(spark, lake, odd_tables):
    raw = InputTables(spark, odd_tables).raw
    versions.merge_versions(
        raw.filter(F.col("file_path").endswith("/m.parquet")),
        lake,
        first=day(-12),
        last=day(5),
    )
    versions.merge_versions(raw, lake, first=day(-6))
    table = versions.merge_versions(raw, lake, last=day(-7))
    assert_matches_sql(table, load_statement("constituent_versions"), odd_tables)

    files_before = list_parquet_files(lake)
    versions.merge_versions(raw, lake)
    assert list_parquet_files(lake) == files_before


def test_retry_plan_drops_index_day_after_complete_run(spark, lake):
    response_rows = [
        make_response(1, 1, make_page_body("A")),
        make_response(1, 2, "{}"),
        make_response(2, 1, make_page_body("A")),
        make_response(2, 2, make_page_body()),
    ]
    runs = [(1, "IX", timestamp_at(1)), (2, "IX", timestamp_at(1, 4))]
    responses = make_dataframe(spark, schemas.RESPONSES_SCHEMA, response_rows)
    plan = reports.store_retry_plan(
        make_dataframe(spark, schemas.RUNS_SCHEMA, runs[:1]), responses, lake
    )
    assert to_sorted_tuples(plan) == [("IX", day(1), 1, 1, 2, True)]
    assert reports.store_retry_plan(
        make_dataframe(spark, schemas.RUNS_SCHEMA, runs), responses, lake
    ).isEmpty()


@pytest.mark.parametrize("by_ticker", [False, True])
def test_all_tickers_are_queryable_with_sql_and_empty_days_are_cleared(
    spark, lake, table_name, by_ticker
):
    tickers = ["", "AÇÃO3", "X" * 200, "OK"]
    table = open_refined(spark, lake, table_name, by_ticker=by_ticker)
    files = [
        make_raw_rows(day_number, dict.fromkeys(tickers, 2.0))
        for day_number in (1, 2, 3, 4)
    ]
    refine.publish_range(make_raw_df(spark, *files), table)
    for ticker in tickers:
        assert (
            spark.sql(
                f"SELECT * FROM {table_name} WHERE ticker = :ticker", {"ticker": ticker}
            ).count()
            == 4
        )
    assert to_sorted_tuples(
        refine.query_market_breadth(spark, table_name, day(1), day(1)), "n_tickers"
    ) == [(4,)]

    refine.publish_day(make_raw_df(spark, files[0]), table, day(4))
    refine.publish_range(make_raw_df(spark, files[2]), table, first=day(2))
    assert to_sorted_tuples(
        spark.sql(f"SELECT anomesdia, count(*) FROM {table_name} GROUP BY ALL")
    ) == [(day(1), 4), (day(3), 4)]


def test_completed_days_are_not_reread_and_late_page_completes_run(
    spark, lake, table_name
):
    table = open_refined(spark, lake, table_name, daily.REFINED_WITH_RUN_SCHEMA)
    pages_dir = Path(lake, "pages")
    runs = [
        (9, "IX", timestamp_at(1)),
        (2, "IX", timestamp_at(2)),
        (30, "IX", timestamp_at(3)),
    ]

    def run_daily(n_runs: int, responses_by_day: dict[int, list[tuple]]) -> list[str]:
        for day_number, rows in responses_by_day.items():
            append_parquet_file(
                pages_dir / f"anomesdia={day(day_number)}",
                schemas.RESPONSES_SCHEMA,
                rows,
            )
        responses = read_table(
            spark, str(pages_dir), f"{schemas.RESPONSES_SCHEMA}, anomesdia date"
        )
        report = daily.run_daily(
            make_dataframe(spark, schemas.RUNS_SCHEMA, runs[:n_runs]),
            responses,
            lake,
            table,
        )
        return [status for _, status in to_sorted_tuples(report, "anomesdia", "status")]

    initial_statuses = run_daily(
        2,
        {
            1: [
                make_response(9, 1, make_page_body("A")),
                make_response(9, 2, make_page_body()),
            ],
            2: [make_response(2, 1, make_page_body("A"))],
        },
    )
    assert initial_statuses == ["succeeded", "truncated"]
    for file in list_parquet_files(pages_dir / f"anomesdia={day(1)}"):
        file.write_text("corrupted on purpose, so that reading it would fail the test")
    late_responses = [
        make_response(2, 2, make_page_body("B")),
        make_response(2, 3, make_page_body()),
    ]
    current_responses = [make_response(30, 1, make_page_body("B"))]
    assert run_daily(3, {2: late_responses, 3: current_responses}) == [
        "succeeded",
        "succeeded",
        "truncated",
    ]
    published = to_sorted_tuples(table.read(), "anomesdia", "ticker", "diff_part_pct")
    assert published == [
        (day(1), "A", None),
        (day(2), "A", 0.0),
        (day(2), "B", None),
        (day(3), "B", 0.0),
    ]


def test_backup_round_trips_values_and_new_backup_overwrites_same_day(spark, lake):
    holdings = {
        "": 1e-300,
        'a "b"\n': None,
        "É\U0001f600": ("", " ", -(2**63), -0.1),
        "Z": math.inf,
    }
    files = [make_raw_rows(1, holdings), make_raw_rows(2, {"OLD": 1.0})]
    recovery.back_up(make_raw_df(spark, *files), f"{lake}/backup")
    recovery.back_up(
        make_raw_df(
            spark,
            files[1],
            make_raw_rows(2, {"NEW": 2.0}, name="b", written=timestamp_at(3)),
        ),
        f"{lake}/backup",
    )
    backup = recovery.read_exports(spark, f"{lake}/backup")
    (_, content), _ = to_sorted_tuples(backup, "exported_at", "content")
    assert "É\U0001f600" in content and [
        row["codigo"] for row in json.loads(content)
    ] == sorted(holdings)

    truncated_export = make_dataframe(
        spark, schemas.EXPORTS_SCHEMA, [(1, "IX", timestamp_at(5), content[:-9])]
    )
    for _ in range(2):
        restored, quarantined = recovery.restore(backup.union(truncated_export), lake)
    expected = [
        *make_raw_rows(1, {**holdings, "Z": None}),
        *make_raw_rows(2, {"NEW": 2.0}),
    ]
    assert_rows(restored.select(*restored.columns[:7]), [row[:7] for row in expected])
    assert to_sorted_tuples(quarantined, "export_id") == [(1,)]


def test_each_run_is_logged_once_and_each_failure_raises_one_alert(spark, lake):
    keys = {1: make_raw_key("IX", 1), 2: make_raw_key("IX", 9)}
    events = make_dataframe(
        spark,
        schemas.EVENTS_SCHEMA,
        [
            *(
                (event_id, timestamp_at(9), make_s3_notification(key))
                for event_id, key in keys.items()
            ),
            (3, timestamp_at(9), "{"),
        ],
    )
    raw = make_raw_df(spark, make_raw_rows(1, {"A": 1.0, "B": 1.0}))
    log = RunLog(spark, lake)
    for _ in range(2):
        log.add_trigger_runs(decode_distinct_messages(events))
        log.add_refine_runs(trigger.plan_runs(events, raw))
    assert to_sorted_tuples(
        log.entries.read().filter("job = 'refine'"), "status", "n_rows"
    ) == [("failed", 0), ("warned", 2)]
    assert log.entries.read().count() == 5
    assert to_sorted_tuples(log.alerts.read(), "message") == [
        (f"refine run 2 failed: {make_raw_path('IX', 9)} is not in the raw history",),
        ("trigger run 3 failed: the payload is not a JSON object",),
    ]


def test_resumed_retraction_matches_backfill_without_retracted_files(
    any_session, lake, table_name, monkeypatch
):
    valid_files = [
        make_raw_rows(1, {"A": 1.0, "B": 1.0}),
        make_raw_rows(2, {"A": 3.0}),
        make_raw_rows(1, {"A": 1.0}, "OTHER"),
    ]
    retracted_files = [
        make_raw_rows(1, {"A": 2.0}, name="b", written=timestamp_at(2)),
        make_raw_rows(3, {"A": 9.0}),
    ]
    raw = make_raw_df(any_session, *valid_files, *retracted_files)
    table = open_refined(any_session, lake, table_name)
    refine.publish_range(raw, table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ProcessedFileLog, "append", stop)
        retraction.retract(raw, make_raw_df(any_session, *retracted_files), table, lake)
    retraction.retract(raw, make_raw_df(any_session, *retracted_files), table, lake)

    files_before = list_parquet_files(lake)
    changes = retraction.retract(
        raw, make_raw_df(any_session, *retracted_files), table, lake
    )
    assert list_parquet_files(lake) == files_before
    assert to_sorted_tuples(changes, "anomesdia", "ticker", "action", "reason") == [
        (day(1), "A", "update", "own_file"),
        (day(1), "B", "insert", "own_file"),
        (day(2), "A", "update", "previous_day"),
        (day(3), "A", "delete", "own_file"),
    ]
    assert_rows(table.read(), refine_range(make_raw_df(any_session, *valid_files)))
    assert_rows(
        retraction.exclude_retracted_files(raw, lake),
        make_raw_df(any_session, *valid_files),
    )


def test_merge_does_not_rewrite_versions_closed_in_earlier_months(spark, lake):
    raw = make_raw_df(
        spark,
        *(
            make_raw_rows(day_number, {"A": ("CO", "OR", day_number, 1.0)})
            for day_number in (-3, -2, 5)
        ),
    )
    versions.merge_versions(raw, lake, last=day(0))
    closed_version_files = list_parquet_files(f"{lake}/versions/ended_in=2024-02-01")
    merged = versions.merge_versions(raw, lake)
    assert to_sorted_tuples(merged, "version_no", "valid_to") == [
        (1, day(-2)),
        (2, day(5)),
        (3, None),
    ]
    assert closed_version_files and closed_version_files < list_parquet_files(lake)
