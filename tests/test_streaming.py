"""Tests for the streaming jobs, covering restarts after each delivery and reprocessing of micro-batches."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import (
    RAW_FILE_SCHEMA,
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
    make_s3_record,
    make_response,
)
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook import schemas
from weightbook.plans import trigger
from weightbook.queries import QUERIES
from weightbook.settings import INDEX_BUCKETS, overridden
from weightbook.sinks.catalog import open_refined
from weightbook.streaming import arrivals, extraction, refinement
from weightbook.streaming.job import (
    StreamJob,
    arrived_raw,
    for_each_batch,
    replay,
    read_parquet_stream,
)

Feed = Callable[..., DataFrame]


def delete_last_checkpoint_commit(root_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash after writing, so the batch is reprocessed."""
    for commits_dir in Path(root_dir).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feeder(spark, tmp_path, lake) -> Callable[..., Feed]:
    """Return a factory for functions that write one file per input, restart the job and return its output."""

    def make_feed(job_factory: Callable[..., StreamJob], *input_schemas: str) -> Feed:
        schema_by_dir = {
            tmp_path / f"inbox{i}": schema for i, schema in enumerate(input_schemas)
        }

        def feed(*batches: list[tuple], repeat_last_batch: bool = False) -> DataFrame:
            if repeat_last_batch:
                delete_last_checkpoint_commit(lake)
            for (input_dir, schema), rows in zip(
                schema_by_dir.items(), batches, strict=True
            ):
                append_parquet_file(input_dir, schema, rows)
            return job_factory(
                *(
                    read_parquet_stream(spark, str(input_dir), schema)
                    for input_dir, schema in schema_by_dir.items()
                ),
                lake,
            ).run_available()

        return feed

    return make_feed


@pytest.fixture
def delivered(spark, tmp_path) -> Callable[[DataFrame], refinement.RawStreamSource]:
    """Return a `RawStreamSource` factory that uses the raw files written by `feeder` as its history."""
    return partial(
        refinement.RawStreamSource,
        history=partial(arrived_raw, spark, str(tmp_path / "inbox0"), "IX"),
    )


def test_late_files_and_reruns_update_refined_table(
    spark, feeder, delivered, lake, table_name
):
    table = open_refined(spark, lake, table_name)
    feed = feeder(
        lambda stream_df, output_dir: refinement.refine_on_arrival(
            delivered(stream_df), output_dir, table
        ),
        schemas.RAW_SCHEMA,
    )

    def collect_deltas(df: DataFrame) -> list[tuple]:
        return [
            (snapshot_date.day, *rest)
            for snapshot_date, *rest in to_sorted_tuples(
                df, "anomesdia", "ticker", "diff_part_pct"
            )
        ]

    assert collect_deltas(
        feed(make_raw_rows(1, {"A": 1.0}) + make_raw_rows(3, {"A": 8.0}))
    ) == [(1, "A", None), (3, "A", None)]
    updated_df = feed(make_raw_rows(2, {"A": 2.0, "B": 1.0}), repeat_last_batch=True)
    assert collect_deltas(updated_df) == [
        (1, "A", None),
        (2, "A", 1.0),
        (2, "B", None),
        (3, "A", 6.0),
    ]
    rerun_deltas = collect_deltas(
        feed(make_raw_rows(2, {"A": 4.0}, name="b", written=timestamp_at(9)))
    )
    assert rerun_deltas == [(1, "A", None), (2, "A", 3.0), (3, "A", 4.0)]

    files_before = list_parquet_files(f"{lake}/refined")
    assert (
        collect_deltas(
            feed(make_raw_rows(2, {"OLDER": 1.0}, name="c", written=timestamp_at(4)))
        )
        == rerun_deltas
    )
    assert list_parquet_files(f"{lake}/refined") == files_before


def test_late_file_rewrites_only_its_bucket_in_two_date_partitions(
    spark, feeder, delivered, lake, table_name
):
    with overridden(spark, {INDEX_BUCKETS.key: 4}):
        table = open_refined(spark, lake, table_name)
    feed = feeder(
        lambda stream_df, output_dir: refinement.refine_on_arrival(
            delivered(stream_df), output_dir, table
        ),
        schemas.RAW_SCHEMA,
    )
    feed(
        [
            row
            for i in range(20)
            for day_number in (1, 2, 3)
            for row in make_raw_rows(day_number, {"A": 1.0}, f"I{i}")
        ]
    )
    files_before = list_parquet_files(f"{lake}/refined")
    refined_df = feed(make_raw_rows(1, {"A": 3.0}, "I0", "b", timestamp_at(9)))
    assert refined_df.count() == 60 and to_sorted_tuples(
        refined_df.filter("diff_part_pct != 0"), "indice", "anomesdia"
    ) == [("I0", day(2))]
    assert (
        len(files_before) == 12
        and len(files_before - list_parquet_files(f"{lake}/refined")) == 2
    )


def test_notifications_are_published_exactly_once_after_failure(
    spark, feeder, lake, table_name, monkeypatch
):
    files = [
        make_raw_rows(1, {"A": 1.0}),
        *(
            make_raw_rows(2, {"A": 2.0 + n}, name=f"v{n}", written=timestamp_at(2, n))
            for n in range(3)
        ),
    ]
    raw_df = make_raw_df(spark, *files)
    table = open_refined(spark, lake, table_name, trigger.REFINED_WITH_FILE_SCHEMA)
    feed = feeder(
        lambda events_df, _: arrivals.publish_on_notification(
            events_df, lambda _: raw_df, lake, table
        ),
        schemas.EVENTS_SCHEMA,
    )
    older_key = make_raw_key("IX", 2, "v0")
    newer_key = make_raw_key("IX", 2, "v1").replace("=", "%3D")
    keys = [older_key, newer_key, older_key, make_raw_key("IX", 9), "undated.parquet"]
    events = [
        (i, timestamp_at(3), make_s3_notification(key)) for i, key in enumerate(keys)
    ]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "upsert", None)
        feed([events[0], (9, timestamp_at(3), "{")])
    assert to_sorted_tuples(
        feed([events[0], *events[3:]]), "anomesdia", "diff_part_pct"
    ) == [(day(2), 1.0)]
    feed(events[1:3], repeat_last_batch=True)
    assert to_sorted_tuples(
        spark.sql(f"SELECT file_path, diff_part_pct FROM {table_name}")
    ) == [(make_raw_path("IX", 2, "v1"), 2.0)]
    errors = [
        error
        for _, error in to_sorted_tuples(
            spark.read.parquet(f"{lake}/request_outcomes"), "event_id", "error"
        )
    ]
    assert errors == [None, None, None, "unknown_file", "no_date"]


def test_tier_alert_is_raised_updated_and_retracted(feeder, delivered):
    feed = feeder(
        lambda stream_df, output_dir: refinement.build_tier_alerts_job(
            delivered(stream_df), output_dir
        ),
        schemas.RAW_SCHEMA,
    )
    columns = "anomesdia", "from_tier", "to_tier"
    assert to_sorted_tuples(
        feed(make_raw_rows(1, {"A": 0.1}) + make_raw_rows(2, {"A": 2.0})), *columns
    ) == [(day(2), "pequena", "grande")]
    updated_df = feed(
        make_raw_rows(1, {"A": 1.0}, name="b", written=timestamp_at(3)),
        repeat_last_batch=True,
    )
    assert to_sorted_tuples(updated_df, *columns) == [(day(2), "media", "grande")]
    assert feed(
        make_raw_rows(1, {"A": 1.5}, name="c", written=timestamp_at(4))
    ).isEmpty()


def test_current_portfolio_merges_files_split_across_batches_and_ignores_older_days(
    feeder, lake
):
    feed = feeder(refinement.current_portfolios, schemas.RAW_SCHEMA)
    columns = ("indice", "ticker")
    split_rows = make_raw_rows(2, {"A": 1.0, "B": 1.0})
    feed(make_raw_rows(1, {"GONE": 1.0}) + make_raw_rows(1, {"A": 1.0}, "ENDED"))
    assert to_sorted_tuples(feed(split_rows[:1]), *columns) == [
        ("ENDED", "A"),
        ("IX", "A"),
    ]
    portfolios_df = feed(
        split_rows[1:]
        + make_raw_rows(1, {"LATE": 1.0}, name="b", written=timestamp_at(9)),
        repeat_last_batch=True,
    )
    assert to_sorted_tuples(portfolios_df, *columns) == [
        ("ENDED", "A"),
        ("IX", "A"),
        ("IX", "B"),
    ]

    files_before = list_parquet_files(lake)
    feed(split_rows + make_raw_rows(0, {"LATE": 1.0}, "ENDED"))
    assert list_parquet_files(lake) == files_before


def test_out_of_order_pages_are_buffered_until_earlier_pages_arrive(spark, feeder):
    runs_df = make_dataframe(spark, schemas.RUNS_SCHEMA, [(1, "IX", timestamp_at(1))])
    feed = feeder(
        lambda responses_df, output_dir: extraction.extract_pages(
            responses_df, runs_df, output_dir
        ),
        schemas.RESPONSES_SCHEMA,
    )
    third_page = make_response(
        1, 3, make_page_body(item("A", "3"), item("B", "3"), item("C", "3"))
    )
    assert feed(
        [
            third_page,
            make_response(1, 5, make_page_body("BEHIND A BAD PAGE")),
            make_response(2, 1, make_page_body("OF NO RUN")),
        ]
    ).isEmpty()
    assert to_sorted_tuples(
        feed([make_response(1, 1, make_page_body(item("A", "1")))]), "codigo"
    ) == [("A",)]
    extracted_df = feed(
        [
            make_response(1, 2, make_page_body(item("B", "2"))),
            third_page,
            make_response(1, 4, make_page_body("D"), 500),
        ],
        repeat_last_batch=True,
    )
    assert to_sorted_tuples(extracted_df, "codigo", "part_pct") == [
        ("A", 1.0),
        ("B", 2.0),
        ("C", 3.0),
    ]


def test_pages_are_buffered_until_their_run_arrives(spark, feeder, lake):
    feed = feeder(
        extraction.extract_pages, schemas.RESPONSES_SCHEMA, schemas.RUNS_SCHEMA
    )
    assert to_sorted_tuples(
        feed(
            [
                make_response(1, 1, make_page_body("A")),
                make_response(2, 1, make_page_body("B")),
            ],
            [(1, "IX", timestamp_at(1))],
        ),
        "run_id",
    ) == [(1,)]
    assert to_sorted_tuples(
        feed([], [(2, "IX", timestamp_at(2))], repeat_last_batch=True),
        "run_id",
        "codigo",
    ) == [(1, "A"), (2, "B")]
    assert spark.read.parquet(f"{lake}/parked").isEmpty()


def test_restart_with_new_runs_processes_their_buffered_pages(spark, lake, tmp_path):
    input_dir = str(
        append_parquet_file(
            tmp_path / "inbox",
            schemas.RESPONSES_SCHEMA,
            [make_response(1, 1, make_page_body("A"))],
        ).parent
    )
    for runs in ([], [(1, "IX", timestamp_at(1))]):
        job = extraction.extract_pages(
            read_parquet_stream(spark, input_dir, schemas.RESPONSES_SCHEMA),
            make_dataframe(spark, schemas.RUNS_SCHEMA, runs),
            lake,
        )
        assert job.run_available().count() == len(runs)


def test_data_files_are_dispatched_once_despite_duplicate_notifications(
    spark, feeder, lake
):
    feed = feeder(arrivals.dispatch_once, schemas.EVENTS_SCHEMA)
    first_key = make_raw_key("IX", 1)
    second_key = make_raw_key("IX", 2)
    feed(
        [
            (
                1,
                timestamp_at(1),
                make_s3_notification(first_key, "raw/_SUCCESS", "undated.parquet"),
            )
        ]
        * 50
        + [(2, timestamp_at(1), "{")] * 2
    )
    next_events = [
        (
            3,
            timestamp_at(300),
            make_s3_notification(
                first_key.replace("=", "%3D"), make_s3_record(None), second_key
            ),
        ),
        (2, timestamp_at(1), "{"),
    ]
    assert to_sorted_tuples(feed(next_events, repeat_last_batch=True)) == [
        (make_raw_path("IX", 1), day(1)),
        (make_raw_path("IX", 2), day(2)),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{lake}/dead_letters"), "event_id") == [
        (2,),
        (3,),
    ]


def test_hourly_traffic_includes_late_events_and_deduplicates(feeder):
    feed = feeder(arrivals.hourly_traffic, schemas.EVENTS_SCHEMA)
    first_event = (
        1,
        timestamp_at(1, 3),
        make_s3_notification("a", make_s3_record("b", size=None)),
    )
    feed([first_event, (2, timestamp_at(200, 4), make_s3_notification("c"))])
    traffic_df = feed(
        [
            first_event,
            (
                3,
                timestamp_at(1, 4, -0.001),
                make_s3_notification(make_s3_record(None), "d"),
            ),
        ],
        repeat_last_batch=True,
    )
    assert to_sorted_tuples(traffic_df) == [
        (timestamp_at(1, 3), 2, 1, 2, 100),
        (timestamp_at(200, 4), 1, 0, 1, 100),
    ]


def test_late_file_merges_two_bursts_across_month_boundary(feeder):
    feed = feeder(arrivals.rerun_bursts, schemas.LISTING_SCHEMA)

    def make_listing(*hours: float) -> list[tuple]:
        return [
            (make_raw_path("IX", 1, str(hour)), timestamp_at(1, hour), 1)
            for hour in hours
        ]

    assert to_sorted_tuples(
        feed(make_listing(-1, -0.75, 0.25, 0.75, 5)), "first_at", "n_files"
    ) == [(timestamp_at(1, -1), 2), (timestamp_at(1, 0.25), 2)]
    assert to_sorted_tuples(
        feed(make_listing(-0.25, 5.501), repeat_last_batch=True)
    ) == [("IX", timestamp_at(1, -1), timestamp_at(1, 0.75), 5, 5)]


def test_file_is_unannounced_until_matched_to_notification_within_time_window(feeder):
    feed = feeder(
        arrivals.unannounced_files, schemas.LISTING_SCHEMA, schemas.EVENTS_SCHEMA
    )
    delays = {"early": -1, "at once": 0, "just in time": 600, "late": 601}
    objects = [
        (make_raw_path("IX", 0, name), timestamp_at(1, 0, -300), 1)
        for name in [*delays, "never"]
    ]
    events = [
        (
            i,
            timestamp_at(1, 0, delays[name] - 300),
            make_s3_notification(make_raw_key("IX", 0, name)),
        )
        for i, name in enumerate(delays)
    ]
    assert_rows(feed(objects[:2], events[2:]), objects[:2])
    assert_rows(
        feed(objects[2:], events[:2], repeat_last_batch=True),
        [objects[0], *objects[3:]],
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_all_rows_across_multiple_batches(spark, lake, tmp_path, n_files):
    for i in range(n_files):
        append_parquet_file(
            tmp_path / f"table/part={i}", "id int", zip(range(i, 6_000, n_files))
        )
    stream_df = replay(spark, str(tmp_path / "table"), "id int")
    batches = []
    writer = for_each_batch(
        stream_df, lambda batch_df, _: batches.append(to_sorted_tuples(batch_df)), lake
    )
    StreamJob(spark, [writer], lambda: stream_df).run_available()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(zip(range(6_000)))


@pytest.mark.parametrize("name", ["refine_on_arrival", "refine_history"])
def test_refinement_reads_raw_date_partitions_directly_from_lake(spark, tmp_path, name):
    for day_number in (1, 2, 3):
        append_parquet_file(
            tmp_path / f"raw/anomesdia={day(day_number)}",
            RAW_FILE_SCHEMA,
            [("A", "CO", "OR", 1, day_number**2)],
        )
    deltas = to_sorted_tuples(
        QUERIES[name](spark, str(tmp_path)), "anomesdia", "diff_part_pct"
    )
    assert deltas == [(day(1), None), (day(2), 3.0), (day(3), 5.0)]
