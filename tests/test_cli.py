"""End-to-end tests for the CLI. Service responses are synthetic and served from local files."""

import base64
import json
import shlex
from collections.abc import Callable
from pathlib import Path
from urllib.parse import quote

import pytest

from tests.builders import (
    RAW_FILE_SCHEMA,
    timestamp_at,
    make_page_body,
    list_parquet_files,
    day,
    append_parquet_file,
    item,
    make_raw_key,
    make_s3_notification,
    make_raw_path,
    make_response,
)
from tests.comparison import assert_matches_sql, assert_rows, to_sorted_tuples
from weightbook import cli, schemas
from weightbook.plans import extract
from weightbook.sources import transport
from weightbook.statements import load_statement


@pytest.fixture
def run(spark) -> Callable[[str], None]:
    return lambda line: cli.run(spark, cli.parse_args(shlex.split(line)))


@pytest.fixture
def plain_history(tmp_path) -> Path:
    """Create a single-index raw dataset with one file per run and only the five snapshot columns."""
    for day_number, weight in {1: 0.5, 2: 2.0}.items():
        append_parquet_file(
            tmp_path / f"history/anomesdia={day(day_number)}",
            RAW_FILE_SCHEMA,
            [("A", "CO", "OR", 1, weight)],
        )
    return tmp_path / "history"


def test_two_day_pipeline_from_ingestion_to_sql(
    spark, run, lake, table_name, tmp_path, monkeypatch, capsys
):
    def fake_http_get(request: dict) -> tuple[int, str]:
        pages_dir, _, encoded_params = request["url"].partition("?")
        return (
            200,
            Path(
                pages_dir,
                str(json.loads(base64.b64decode(encoded_params))["pageNumber"]),
            ).read_text(),
        )

    monkeypatch.setattr(transport, "http_get", fake_http_get)
    (tmp_path / "2").write_text(make_page_body())
    for day_number, weight in {1: "1,0", 2: "1,25%"}.items():
        (tmp_path / "1").write_text(make_page_body(item("A", weight)))
        run(
            f"collect --lake {lake} --index IX --service-url {tmp_path}? --started-at {timestamp_at(day_number).isoformat()}"
        )
        run(
            f"daily --lake {lake} --table {table_name} --by-ticker --since {day(day_number)}"
        )
    query = f"SELECT ticker, diff_part_pct, nivel_participacao FROM {table_name} WHERE anomesdia = '{day(2)}'"
    run(f'sql --lake {lake} --table {table_name} --text "{query}"')
    assert "|A|0.25|grande|" in capsys.readouterr().out.replace(" ", "")

    run(f"query --name top_movers --data {lake} --output {tmp_path}/movers")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/movers"), "indice", "diff_part_pct"
    ) == [("IX", 0.25)]
    run(f"export --lake {lake}")
    assert to_sorted_tuples(
        spark.read.json(f"{lake}/export"), "anomesdia", "part_pct"
    ) == [(str(day(2)), 0.0)]
    run(f"import-exports --lake {lake} --exports {lake}/export")
    assert_rows(
        extract.get_export_table(spark, f"{lake}/export").read(),
        spark.read.parquet(f"{lake}/imported"),
    )
    run(f"audit --lake {lake}")
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/parse_failures"), "raw_value", "percent_only"
    ) == [("1,25%", True)]
    with pytest.raises(SystemExit, match="No run found any items"):
        run(f"extract --lake {lake} --since {day(3)}")

    (tmp_path / "1").write_text("down for maintenance")
    run(
        f"collect --lake {lake} --index IX --service-url {tmp_path}? --started-at {timestamp_at(3).isoformat()}"
    )
    with pytest.raises(SystemExit, match=f"No run found any items on {day(3)}"):
        run(f"daily --lake {lake} --table {table_name}")
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/run_alerts"), "started_at", "outcome"
    ) == [(timestamp_at(3), "no_data")]
    (tmp_path / "1").write_text(make_page_body("A"))
    run(
        f"retry --lake {lake} --index IX --service-url {tmp_path}? --started-at {timestamp_at(3, 4).isoformat()}"
    )
    run(f"extract --lake {lake}")
    assert f"|{day(3)}|succeeded|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_refine_infers_inputs_from_input_file(
    spark, run, lake, table_name, plain_history
):
    (input_file,) = list_parquet_files(plain_history / f"anomesdia={day(2)}")
    run(
        f"refine --lake {lake} --table {table_name} --by-ticker --input-file {quote(str(input_file))}"
    )
    assert to_sorted_tuples(
        spark.table(table_name), "anomesdia", "ticker", "diff_part_pct"
    ) == [(day(2), "A", 1.5)]
    with pytest.raises(SystemExit, match="--input-file"):
        run(f"refine --lake {lake} --day {day(2)}")


@pytest.mark.parametrize(
    "command", ["backfill", "catch-up --lookback-days 1", "stream-refine"]
)
def test_refine_commands_pick_up_appended_files(
    spark, run, lake, table_name, plain_history, command
):
    line = (
        f"{command} --lake {lake} --table {table_name} --raw {plain_history} --index IX"
    )
    run(line)
    append_parquet_file(
        plain_history / f"anomesdia={day(1)}",
        RAW_FILE_SCHEMA,
        [("A", "CO", "OR", 1, 1.0)],
    )
    run(line)
    published_rows = to_sorted_tuples(
        spark.table(table_name), "indice", "anomesdia", "diff_part_pct"
    )
    assert published_rows == [("IX", day(1), None), ("IX", day(2), 1.0)]


@pytest.mark.parametrize(
    "line, table, n_rows",
    [
        ("gate --raw {raw}", "quarantine", 2),
        ("compact --raw {raw}", "compact", 2),
        ("merge-reruns --raw {raw}", "deliveries", 2),
        ("versions --raw {raw}", "versions", 1),
        ("backup --raw {raw}", "backup", 2),
        ("retract --raw {raw} --table {name}", "withdrawn_files", 2),
        ("trigger --events {events} --raw {raw} --table {name}", "run_log", 2),
        ("replay-triggers --events {events} --raw {raw}", "refine_report", 1),
        (
            "stream-publish --events {events} --raw {raw} --table {name}",
            "request_outcomes",
            1,
        ),
        ("extract --runs {runs} --responses {responses}", "raw", 2),
        ("stream-extract --runs {runs} --responses {responses}", "assembly/raw", 2),
        ("stream-alerts --raw {raw}", "tiers/alerts", 1),
        ("stream-portfolios --raw {raw}", "serving/portfolios", 1),
        ("stream-dispatch --events {events}", "dispatch/requests", 1),
        ("stream-traffic --events {events}", "traffic/hourly", 1),
        ("stream-bursts --objects {objects}", "reruns/bursts", 1),
        (
            "stream-unannounced --objects {objects} --events {events}",
            "matching/unannounced",
            1,
        ),
    ],
)
def test_each_job_populates_its_output_table(
    spark, run, lake, table_name, tmp_path, plain_history, line, table, n_rows
):
    inputs = {
        "runs": (schemas.RUNS_SCHEMA, [(1, "IX", timestamp_at(1))]),
        "responses": (
            schemas.RESPONSES_SCHEMA,
            [make_response(1, 1, make_page_body("A", "B"))],
        ),
        "events": (
            schemas.EVENTS_SCHEMA,
            [(1, timestamp_at(1), make_s3_notification(make_raw_key("IX", 1)))],
        ),
        "objects": (
            schemas.LISTING_SCHEMA,
            [(make_raw_path("IX", 1, name), timestamp_at(1), 1) for name in "ab"],
        ),
    }
    input_dirs = {
        name: append_parquet_file(tmp_path / name, *schema_and_rows).parent
        for name, schema_and_rows in inputs.items()
    }
    run(
        f"{line.format(raw=plain_history, name=table_name, **input_dirs)} --lake {lake}"
    )
    assert spark.read.parquet(f"{lake}/{table}").count() == n_rows


def test_export_files_are_imported_and_backfill_missing_day(
    spark, run, lake, tmp_path, plain_history
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for day_number in (2, 3):
        (exports_dir / f"{day_number}.json").write_text(
            json.dumps([{"codigo": "B", "anomesdia": str(day(day_number))}], indent=2)
        )
    run(f"import-exports --lake {lake} --exports {exports_dir}")
    assert spark.read.parquet(f"{lake}/imported").count() == 2
    run(f"recover --raw {plain_history} --exports {exports_dir}")
    history_df = spark.read.parquet(str(plain_history))
    assert to_sorted_tuples(history_df, "anomesdia", "codigo") == [
        (day(1), "A"),
        (day(2), "A"),
        (day(3), "B"),
    ]


def test_train_saves_model_and_results_and_prints_report(
    spark, run, lake, small_tables, capsys
):
    run(
        f"train --model forecast --raw {small_tables}/raw_constituents.parquet --cutoff {day(20)} --folder {lake}"
    )
    assert "repeat_error" in capsys.readouterr().out
    assert min(
        to_sorted_tuples(spark.read.parquet(f"{lake}/results"), "anomesdia")
    ) == (day(20),)
    assert Path(lake, "model").is_dir()


def test_named_query_writes_to_output_path(spark, run, lake, small_tables):
    run(f"query --name grouped_summary --data {small_tables} --output {lake}")
    assert_matches_sql(
        spark.read.parquet(lake), load_statement("grouped_summary"), small_tables
    )
