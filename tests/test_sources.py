"""Tests for paginated fetching and file readers. All services are faked, so no network access is needed."""

import base64
import io
import json
import os
import urllib.error
import urllib.request
from email.message import Message
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    RAW_FILE_SCHEMA,
    timestamp_at,
    make_page_body,
    day,
    append_parquet_file,
    make_dataframe,
)
from tests.comparison import assert_rows, to_sorted_tuples
from weightbook import schemas
from weightbook.audits.extraction import build_retry_plan
from weightbook.operators.refinement import refine_range
from weightbook.plans import extract, retries
from weightbook.sources import paged, transport
from weightbook.sources.tables import (
    InputTables,
    list_data_files,
    read_export_files,
    read_raw,
)


def make_fake_service(
    log_path: Path, page_counts: dict[str, int], is_down: bool = True
) -> transport.HttpGetter:
    """Return a fake HTTP getter that serves the given number of pages per index and logs each request.

    If ``is_down`` is true, the second page of index DOWN times out.
    """
    data_body = make_page_body("A")
    empty_body = make_page_body()

    def get(request: dict) -> tuple[int, str]:
        params = json.loads(base64.b64decode(request["url"].removeprefix("service/")))
        with log_path.open("a") as log_file:
            log_file.write(f"{params['index']} {params['pageNumber']}\n")
        if is_down and (params["index"], params["pageNumber"]) == ("DOWN", 2):
            raise TimeoutError("no answer")
        return 200, (
            data_body
            if params["pageNumber"] <= page_counts[params["index"]]
            else empty_body
        )

    return get


def test_pagination_stops_at_first_failed_or_empty_page_per_index(
    spark, lake, tmp_path
):
    page_counts = {"SHORT": 2, "LONG": 1_200, "DOWN": 9, "NONE": 0, "CAPPED": 9}
    log_path = tmp_path / "log"
    feeds = [
        (index, None, None, None, 3 if index == "CAPPED" else None)
        for index in page_counts
    ]
    fetch = partial(paged.fetch_until_end, get=make_fake_service(log_path, page_counts))
    fetched_df = extract.collect(
        make_dataframe(spark, schemas.FEEDS_SCHEMA, feeds),
        lake,
        fetch,
        "service/",
        timestamp_at(1),
    )

    ok_page_counts = {"SHORT": 2, "LONG": 1_200, "DOWN": 1, "CAPPED": 3}
    terminal_pages = [
        ("SHORT", 3, "empty"),
        ("LONG", 1_201, "empty"),
        ("DOWN", 2, "no_response"),
        ("NONE", 1, "empty"),
    ]
    ok_pages = [
        (index, page + 1, "ok")
        for index in ok_page_counts
        for page in range(ok_page_counts[index])
    ]
    assert_rows(
        fetched_df.select("indice", "page", "outcome"), ok_pages + terminal_pages
    )
    assert to_sorted_tuples(fetched_df.filter("truncated"), "indice", "page") == [
        ("CAPPED", 3)
    ]
    requests = log_path.read_text().splitlines()
    assert len(requests) == len(set(requests))
    assert "SHORT 4" not in requests and "DOWN 3" not in requests

    tables = InputTables(spark, lake)
    assert to_sorted_tuples(
        extract.store_snapshots(tables.runs, tables.responses, lake), "indice", "status"
    ) == [
        ("CAPPED", "truncated"),
        ("DOWN", "truncated"),
        ("LONG", "succeeded"),
        ("NONE", "failed"),
        ("SHORT", "succeeded"),
    ]


@pytest.fixture
def outage(spark, tmp_path) -> tuple[DataFrame, paged.Fetcher, paged.Fetcher]:
    """Return two feeds, a fetcher that fails for one of them, and a recovered fetcher that logs to ``retry``."""
    page_counts = {"SHORT": 2, "DOWN": 3}
    feeds_df = make_dataframe(
        spark,
        schemas.FEEDS_SCHEMA,
        [(index, None, None, None, None) for index in page_counts],
    )
    services = make_fake_service(tmp_path / "outage", page_counts), make_fake_service(
        tmp_path / "retry", page_counts, is_down=False
    )
    return feeds_df, *(partial(paged.fetch_until_end, get=get) for get in services)


def test_restart_requests_only_missing_or_failed_pages(outage, lake, tmp_path):
    feeds_df, *fetchers = outage
    for fetch in fetchers:
        fetched_df = extract.collect(feeds_df, lake, fetch, "service/", timestamp_at(1))
    assert (tmp_path / "retry").read_text().splitlines() == [
        "DOWN 2",
        "DOWN 3",
        "DOWN 4",
    ]
    outcomes = to_sorted_tuples(fetched_df.filter("indice = 'DOWN'"), "page", "outcome")
    assert outcomes == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "empty")]


def test_retry_resumes_at_failed_page_and_skips_complete_days(
    spark, outage, lake, tmp_path
):
    feeds_df, failing_fetcher, recovered_fetcher = outage
    first_runs_df, second_runs_df = (
        paged.create_runs(feeds_df, timestamp_at(1, hour)) for hour in (3, 4)
    )
    incomplete_df = retries.collect_with_retry(
        first_runs_df, failing_fetcher, f"{lake}/pages", lake, feeds_df, "service/"
    )
    assert to_sorted_tuples(incomplete_df, "indice", "resume_page", "has_rows") == [
        ("DOWN", 2, True)
    ]
    assert retries.collect_with_retry(
        first_runs_df.union(second_runs_df),
        recovered_fetcher,
        f"{lake}/pages",
        lake,
        None,
        "service/",
    ).isEmpty()
    assert (tmp_path / "retry").read_text().splitlines() == [
        "DOWN 2",
        "DOWN 3",
        "DOWN 4",
    ]
    assembled_df = retries.get_assembled_table(spark, lake).read()
    assert to_sorted_tuples(
        assembled_df, "indice", "page", "n_attempts", "complete"
    ) == [("DOWN", 1, 2, True), ("SHORT", 1, 1, True)]
    assert refine_range(read_raw(spark, f"{lake}/raw")).count() == 2


def test_execute_retry_plan_produces_complete_run(spark, outage, lake, tmp_path):
    feeds_df, failing_fetcher, recovered_fetcher = outage
    extract.collect(feeds_df, lake, failing_fetcher, "service/", timestamp_at(1))
    retries.execute_retry_plan(
        feeds_df, lake, recovered_fetcher, "service/", timestamp_at(1, 4)
    )
    assert (tmp_path / "retry").read_text().splitlines() == [
        "DOWN 2",
        "DOWN 3",
        "DOWN 4",
    ]
    tables = InputTables(spark, lake)
    assert (
        tables.runs.count() == 3
        and build_retry_plan(tables.runs, tables.responses).isEmpty()
    )


def test_failed_page_is_stored_exactly_once(spark, lake, tmp_path):
    feeds_df = make_dataframe(
        spark, schemas.FEEDS_SCHEMA, [("DOWN", None, None, None, 3)]
    )
    fetch = partial(
        paged.fetch_all, get=make_fake_service(tmp_path / "log", {"DOWN": 9})
    )
    for _ in range(2):
        extract.collect(
            feeds_df, lake, fetch, "service/", timestamp_at(1), all_pages=True
        )
    pages_df = spark.read.parquet(f"{lake}/pages")
    assert to_sorted_tuples(pages_df, "page", "status", "error") == [
        (1, 200, None),
        (2, None, "TimeoutError: no answer"),
        (3, 200, None),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/runs"), "indice", "started_at"
    ) == [("DOWN", timestamp_at(1))]


def test_http_get_uses_30_second_timeout_and_returns_error_responses(monkeypatch):
    def raise_http_error(url: str, timeout: float) -> None:
        raise urllib.error.HTTPError(
            url, 503, "busy", Message(), io.BytesIO(f"após {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert transport.http_get({"url": "https://indices.example/"}) == (503, "após 30")


@pytest.mark.parametrize(
    "answers, expected",
    [([TimeoutError(), 503, 200], 200), ([404, 200], 404), ([500, 500, 502, 200], 502)],
)
def test_only_transient_errors_are_retried(answers, expected):
    responses = iter(answers)

    def get(_: dict) -> tuple[int, str]:
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response, ""

    assert transport.with_retries(get, attempts=3, pause_seconds=0)({}) == (
        expected,
        "",
    )


@pytest.mark.parametrize("above, index", [("", "SOLE"), ("indice=007/", "007")])
def test_raw_file_date_path_and_mtime_come_from_filesystem(
    spark, tmp_path, above, index
):
    root = tmp_path / "raw store"
    file = append_parquet_file(
        root / f"{above}anomesdia={day(1)}",
        RAW_FILE_SCHEMA,
        [("A", "CO", "OR", 2**40, 0.5)],
    )
    os.utime(file, (0, 86_400))
    file.with_suffix(".tmp").write_text("not Parquet")
    expected_mtime = timestamp_at(1).replace(1970, 1, 2, 0)
    assert to_sorted_tuples(read_raw(spark, str(root), "SOLE")) == [
        (index, day(1), "A", "CO", "OR", 2**40, 0.5, f"file:{file}", expected_mtime)
    ]
    assert to_sorted_tuples(list_data_files(spark, str(root))) == [
        (f"file:{file}", expected_mtime, file.stat().st_size)
    ]


@pytest.mark.parametrize("above", ["", "indice=IX/"])
def test_read_raw_lists_only_requested_date_partitions(spark, tmp_path, above):
    for day_number in range(1, 5):
        append_parquet_file(
            tmp_path / f"{above}anomesdia={day(day_number)}",
            RAW_FILE_SCHEMA,
            [("A", "CO", "OR", 1, 0.5)],
        )
    raw_df = read_raw(spark, str(tmp_path), "IX", [day(2), day(3), day(9)])
    assert len(raw_df.inputFiles()) == 2
    assert to_sorted_tuples(raw_df, "indice", "anomesdia") == [
        ("IX", day(2)),
        ("IX", day(3)),
    ]
    assert read_raw(spark, str(tmp_path), "IX", [day(9)]).isEmpty()


def test_read_raw_skips_files_modified_before_cutoff(spark, tmp_path):
    old_file, _ = (
        append_parquet_file(
            tmp_path / f"anomesdia={day(day_number)}",
            RAW_FILE_SCHEMA,
            [("A", "CO", "OR", 1, 0.5)],
        )
        for day_number in (1, 2)
    )
    old_file.write_text("corrupted on purpose, so that reading it would fail the test")
    os.utime(old_file, (0, 0))
    assert to_sorted_tuples(
        read_raw(spark, str(tmp_path), written_since=timestamp_at(1)), "anomesdia"
    ) == [(day(2),)]


def test_export_files_are_read_as_whole_text(spark, tmp_path):
    (tmp_path / "indice=IX").mkdir()
    (tmp_path / "indice=IX/a.json").write_text('[\n"ação"\n]', encoding="utf-8")
    (tmp_path / "b.json").write_text("[]")
    exports_df = read_export_files(spark, str(tmp_path), "SOLE")
    assert to_sorted_tuples(exports_df, "indice", "content") == [
        ("IX", '[\n"ação"\n]'),
        ("SOLE", "[]"),
    ]
