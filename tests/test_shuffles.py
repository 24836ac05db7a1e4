"""Tests for how many times jobs shuffle the raw history when its file list is too large to broadcast.

The history and its storage notifications are synthetic.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    append_parquet_file,
    make_dataframe,
    make_raw_key,
    make_s3_notification,
    make_raw_path,
    make_raw_rows,
)
from tests.comparison import assert_matches_sql, assert_rows
from weightbook import schemas, settings
from weightbook.operators.joins import coded_join, requires_shuffle
from weightbook.operators.refinement import refine_range
from weightbook.plans import refine, retraction, trigger
from weightbook.queries import QUERIES
from weightbook.sinks.catalog import open_refined
from weightbook.sources.tables import InputTables
from weightbook.statements import load_statement

DAYS = range(-12, 8)
# Each day's files as (index, file name) pairs. The first index is always delivered twice.
FILES = [*((f"I{i}", "a") for i in range(8)), ("I0", "b")]
N_TICKERS = 200
N_ROWS = len(DAYS) * len(FILES) * N_TICKERS
LOW_THRESHOLD_CONF = {settings.BROADCAST_BYTES.key: 1_500, settings.FILE_ROWS.key: 100}


def make_snapshot_rows(day_number: int, index: str, file_name: str) -> list[tuple]:
    """Build the rows of a snapshot file. One ticker is renamed on day 3, and reruns change one weight."""
    weights = {f"T{i}": (i + day_number) % 50 / 10 for i in range(N_TICKERS - 1)}
    weights["OLD" if day_number < 3 else "NEW"] = 2.0 + (file_name == "b")
    return make_raw_rows(
        day_number,
        weights,
        index,
        file_name,
        timestamp_at(day_number, seconds=int(file_name == "b")),
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("many_files")
    for day_number in DAYS:
        rows = [row for file in FILES for row in make_snapshot_rows(day_number, *file)]
        append_parquet_file(
            tables_dir / "raw_constituents.parquet", schemas.RAW_SCHEMA, rows
        )
    # Omit the notification for the day 2 rerun, so the superseded file stays in effect for that day.
    notified_files = [
        (index, day_number, file_name)
        for day_number in DAYS
        for index, file_name in FILES
        if (day_number, file_name) != (2, "b")
    ]
    events = [
        (i, timestamp_at(file[1], 4), make_s3_notification(make_raw_key(*file)))
        for i, file in enumerate(notified_files)
    ]
    append_parquet_file(
        tables_dir / "storage_events.parquet", schemas.EVENTS_SCHEMA, events
    )
    return str(tables_dir)


@pytest.fixture
def shuffles(spark: SparkSession, tmp_path: Path) -> Iterator[Callable[[], float]]:
    """Yield a function that returns the event log's shuffled row count so far, as a multiple of `N_ROWS`."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )

    def get_shuffle_ratio() -> float:
        context.listenerBus().waitUntilEmpty()
        lines = next(log_dir.glob("log*")).read_text().splitlines()
        tasks = [
            json.loads(line)
            for line in lines
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
        write_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in tasks
            if "Task Metrics" in task
        ]
        return (
            sum(metrics["Shuffle Records Written"] for metrics in write_metrics)
            / N_ROWS
        )

    listener.start()
    context.addSparkListener(listener)
    with settings.overridden(spark, LOW_THRESHOLD_CONF):
        yield get_shuffle_ratio
    context.removeSparkListener(listener)
    listener.stop()


def assert_query_matches_sql(
    spark: SparkSession, query_name: str, tables_dir: str
) -> None:
    assert_matches_sql(
        QUERIES[query_name](spark, tables_dir), load_statement(query_name), tables_dir
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_coded_join_avoids_shuffle_when_most_keys_share_values(spark, how):
    df = spark.range(3_000).withColumn("key", F.nullif(F.col("id") % 300, F.lit(7)))
    lookup_df = spark.range(290).select(
        F.col("id").alias("key"), F.when(F.col("id") < 5, F.col("id")).alias("value")
    )
    with settings.overridden(spark, LOW_THRESHOLD_CONF):
        joined_df = coded_join(df, lookup_df, ["key"], how)
    assert not requires_shuffle(joined_df)
    assert_rows(joined_df, df.join(lookup_df, ["key"], how))


def test_coded_join_handles_hash_collisions(spark):
    # Nulls do not affect the hash, so the first two keys collide.
    df = make_dataframe(
        spark, "one string, other string", [("A", None), (None, "A"), ("A", "0")]
    )
    lookup_df = make_dataframe(
        spark, "one string, other string", [("A", str(i)) for i in range(100)]
    )
    with settings.overridden(spark, LOW_THRESHOLD_CONF):
        joined_df = coded_join(df, lookup_df, ["one", "other"], "left_semi")
    assert requires_shuffle(joined_df)
    assert_rows(joined_df, [("A", "0")])


def test_publish_requests_shuffles_once(spark, tables, shuffles, lake, table_name):
    table = open_refined(spark, lake, table_name, trigger.REFINED_WITH_FILE_SCHEMA)
    trigger.record_requests(InputTables(spark, tables).events, lake)
    trigger.publish_requests(lambda _: InputTables(spark, tables).raw, lake, table)
    assert_matches_sql(
        table.read(), load_statement("publish_from_notifications"), tables
    )
    assert 0 < shuffles() < 1.5


def test_refine_on_arrival_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "refine_on_arrival", tables)
    assert 0 < shuffles() < 1.5


def test_refine_triggered_runs_shuffles_before_replicating_rows(
    spark, tables, shuffles
):
    assert_query_matches_sql(spark, "refine_triggered_runs", tables)
    assert 0 < shuffles() < 1.5


def test_rerun_merge_does_not_shuffle_unaffected_rows(spark, tables, shuffles):
    assert_query_matches_sql(spark, "rerun_merge", tables)
    assert 0 < shuffles() < 1.5


def test_tier_alerts_shuffle_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "stream_tier_alerts", tables)
    assert 0 < shuffles() < 1.5


def test_tier_alerts_do_not_shuffle_holdings_with_unchanged_tier(
    spark, tables, shuffles
):
    with settings.overridden(
        spark,
        {settings.BROADCAST_BYTES.key: 1_000_000, "spark.sql.files.minPartitionNum": 1},
    ):
        assert_query_matches_sql(spark, "stream_tier_alerts", tables)
    assert 0 < shuffles() < 0.6


def test_constituent_versions_merge_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "constituent_versions", tables)
    assert 0 < shuffles() < 2


def test_refine_catch_up_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "refine_catch_up", tables)
    assert 0 < shuffles() < 1.5


def test_backup_and_restore_shuffle_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "backup_and_restore", tables)
    assert 0 < shuffles() < 1.5


def test_publish_and_retract_shuffle_once(spark, tables, shuffles, lake, table_name):
    raw_df = InputTables(spark, tables).raw
    table = open_refined(spark, lake, table_name)
    retracted_path = make_raw_path("I1", 2)
    refine.publish_range(raw_df, table)
    retraction.retract(
        raw_df,
        make_dataframe(spark, "file_path string", [(retracted_path,)]),
        table,
        lake,
    )
    assert 0 < shuffles() < 1.5
    assert_rows(
        table.read(), refine_range(raw_df.filter(F.col("file_path") != retracted_path))
    )


def test_backfill_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "refine_history", tables)
    assert 0 < shuffles() < 1.5


def test_exit_prediction_labelling_shuffles_once(spark, tables, shuffles):
    assert QUERIES["exit_prediction"](spark, tables).count() == 8 * N_TICKERS
    assert 0 < shuffles() < 1.5


def test_ticker_lineage_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "ticker_lineage", tables)
    assert 0 < shuffles() < 1.5


def test_count_delta_null_reasons_shuffles_once(spark, tables, shuffles):
    assert_query_matches_sql(spark, "delta_null_reasons", tables)
    assert 0 < shuffles() < 1.5
