"""Tests for folder and catalog tables: append, upsert and overwrite semantics, and read/write round trips."""

from pathlib import Path

import pytest

from tests.builders import list_parquet_files, day, make_dataframe
from tests.comparison import assert_rows, to_sorted_tuples
from tests.odd_tables import EDGE_CASE_CODES
from weightbook.settings import INDEX_BUCKETS, SHUFFLE_PARTITIONS, overridden
from weightbook.sinks.catalog import CatalogTable, open_refined
from weightbook.sinks.folders import FolderTable, by_bucket, by_month

SCHEMA = "indice string, anomesdia date, ticker string, value int"
KEY_COLUMNS = ["indice", "anomesdia"]


@pytest.fixture(
    params=[
        "by day",
        "monthly JSON",
        "by bucket",
        "catalog",
        "catalog in buckets",
        "catalog by ticker",
    ]
)
def table(request, spark, lake, table_name) -> FolderTable:
    if "catalog" in request.param:
        with overridden(
            spark, {INDEX_BUCKETS.key: 3 if "buckets" in request.param else 1}
        ):
            return open_refined(
                spark, lake, table_name, SCHEMA, by_ticker="ticker" in request.param
            )
    layout_args = {
        "by day": (),
        "monthly JSON": (by_month(), "json"),
        "by bucket": (by_bucket(),),
    }
    return FolderTable(spark, lake, SCHEMA, *layout_args[request.param])


def test_append_missing_skips_existing_keys(spark, table):
    assert table.read().isEmpty()
    rows = [("X", day(1), "A", 1), ("X", day(1), "B", 2), ("Y", day(40), "A", None)]
    table.append_missing(
        make_dataframe(spark, SCHEMA, rows[:1]), [*KEY_COLUMNS, "ticker"]
    )
    table.append_missing(make_dataframe(spark, SCHEMA, rows), [*KEY_COLUMNS, "ticker"])
    assert_rows(table.read(), rows)


def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_others(spark, table):
    unaffected_rows = [("Y", day(1), "A", 3), ("X", day(2), "B", 4)]
    table.upsert(
        make_dataframe(
            spark,
            SCHEMA,
            [("X", day(1), "A", 1), ("X", day(1), "B", 2), *unaffected_rows],
        ),
        KEY_COLUMNS,
    )
    table.upsert(make_dataframe(spark, SCHEMA, [("X", day(1), "A", 5)]), KEY_COLUMNS)
    assert_rows(table.read(), [("X", day(1), "A", 5), *unaffected_rows])


def test_upsert_supports_non_leading_key_columns(spark, table):
    table.append(
        make_dataframe(spark, SCHEMA, [("X", day(1), "A", 1), ("X", day(1), "B", 2)])
    )
    table.upsert(
        make_dataframe(spark, SCHEMA, [("X", day(1), "B", 3)]).select(
            "value", "ticker", *KEY_COLUMNS
        ),
        ["ticker"],
    )
    assert_rows(table.read(), [("X", day(1), "A", 1), ("X", day(1), "B", 3)])


def test_in_scope_key_without_new_rows_is_deleted_even_if_partition_becomes_empty(
    spark, table
):
    deleted_rows = [("X", day(1), "A", 1), ("Z", day(40), "A", 2)]
    table.append(make_dataframe(spark, SCHEMA, [*deleted_rows, ("Y", day(1), "A", 3)]))
    table.replace_groups(
        make_dataframe(spark, SCHEMA, []),
        KEY_COLUMNS,
        scope=make_dataframe(spark, SCHEMA, deleted_rows),
    )
    assert_rows(table.read(), [("Y", day(1), "A", 3)])


def test_edge_case_tickers_round_trip(spark, table):
    tickers = [
        *EDGE_CASE_CODES,
        " ",
        " a ",
        ".",
        "..",
        "_a",
        "a%2Fb",
        "null",
        "1.0",
        "2024-03-01",
        "*",
        "{a,b}",
        "\\",
        "é",
    ]
    rows = [("X", day(1), ticker, i) for i, ticker in enumerate(tickers)]
    table.replace_partitions(make_dataframe(spark, SCHEMA, rows))
    assert_rows(table.read(), rows)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize("by_ticker", [False, True])
def test_replace_partitions_ignores_session_overwrite_mode(
    spark, lake, table_name, by_ticker, mode
):
    table = open_refined(spark, lake, table_name, SCHEMA, by_ticker)
    table.append(
        make_dataframe(
            spark, SCHEMA, [("X", day(1), "A", 1), ("X", day(2), "DROPPED", 2)]
        )
    )
    first_day_files = list_parquet_files(f"{lake}/refined/anomesdia={day(1)}")
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        assert table.replace_partitions(
            make_dataframe(spark, SCHEMA, [("X", day(2), "B", 3)])
        ) == {day(2)}
    assert to_sorted_tuples(spark.table(table_name), "ticker") == [("A",), ("B",)]
    assert (
        first_day_files
        and first_day_files < list_parquet_files(lake)
        and len(list_parquet_files(lake)) == 2
    )


@pytest.mark.parametrize("by_ticker", [False, True])
def test_schema_evolution_adds_column_without_rewrite_and_supports_older_writers(
    spark, lake, table_name, by_ticker
):
    open_refined(spark, lake, table_name, SCHEMA, by_ticker).append(
        make_dataframe(spark, SCHEMA, [("X", day(1), "A", 1)])
    )
    old_files = list_parquet_files(lake)
    evolved_schema = f"{SCHEMA}, note string"
    open_refined(spark, lake, table_name, evolved_schema).append(
        make_dataframe(spark, evolved_schema, [("X", day(2), "A", 2, "new")])
    )
    open_refined(spark, lake, table_name, SCHEMA).upsert(
        make_dataframe(spark, SCHEMA, [("Y", day(2), "A", 3)]), KEY_COLUMNS
    )
    assert to_sorted_tuples(spark.table(table_name), "value", "note") == [
        (1, None),
        (2, "new"),
        (3, None),
    ]
    assert old_files < list_parquet_files(lake)


@pytest.mark.parametrize("by_ticker", [False, True])
def test_catalog_table_discovers_existing_partitions_and_layout(
    spark, tmp_path, table_name, by_ticker
):
    lake = str(tmp_path / "Ana's lake")
    rows = [("X", day(1), "007", 1), ("X", day(2), "", 2)]
    open_refined(spark, lake, table_name, SCHEMA, by_ticker).append(
        make_dataframe(spark, SCHEMA, rows)
    )
    assert Path(lake, f"refined/anomesdia={day(1)}/ticker=007").exists() == by_ticker
    assert_rows(open_refined(spark, lake, table_name, SCHEMA).read(), rows)
    assert_rows(open_refined(spark, lake, f"{table_name}_again", SCHEMA).read(), rows)


def test_mismatched_table_location_or_partitioning_raises(spark, lake, table_name):
    open_refined(spark, lake, table_name, SCHEMA).append(
        make_dataframe(spark, SCHEMA, [("X", day(1), "A", 1)])
    )
    with pytest.raises(ValueError, match="lies in"):
        CatalogTable(spark, table_name, f"{lake}/elsewhere", SCHEMA)
    with pytest.raises(ValueError, match="by day only"):
        open_refined(spark, lake, f"{table_name}_again", SCHEMA, by_ticker=True)


def test_replace_partitions_preserves_bucket_count_and_clears_buckets_without_new_rows(
    spark, lake, table_name
):
    rows = [(f"I{i}", day(1), "A", i) for i in range(20)]
    with overridden(spark, {INDEX_BUCKETS.key: 4}):
        open_refined(spark, lake, table_name, SCHEMA).append(
            make_dataframe(spark, SCHEMA, rows)
        )
    table = open_refined(spark, lake, f"{table_name}_again", SCHEMA)
    table.replace_partitions(make_dataframe(spark, SCHEMA, rows[:1]))
    assert {file.parent.name for file in list_parquet_files(lake)} == {
        f"bucket_of_4={i}" for i in range(4)
    }
    assert_rows(table.read(), rows[:1])


def test_replace_days_writes_one_file_per_ticker_and_uses_same_partition_dirs_as_append(
    spark, tmp_path, table_name
):
    tickers = [
        *(f"a{chr(code_point)}" for code_point in range(32, 127)),
        " ",
        "..",
        "007",
        "null",
        "a%2Fb",
        "${spark.master}",
    ]
    rows = [
        (index, day(1), ticker, i)
        for i, ticker in enumerate([*tickers, ""])
        for index in "XYZ"
    ]
    table = open_refined(
        spark, str(tmp_path / "Ana's 100% lake"), table_name, SCHEMA, by_ticker=True
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        table.replace_days(make_dataframe(spark, SCHEMA, rows), day(1), day(1))
    assert_rows(table.read(), rows)
    partition_dirs = set(tmp_path.rglob("ticker=*"))
    assert [len(list(partition_dir.iterdir())) for partition_dir in partition_dirs] == [
        1
    ] * (len(tickers) + 1)

    table.append(make_dataframe(spark, SCHEMA, rows))
    assert set(tmp_path.rglob("ticker=*")) == partition_dirs
    assert_rows(table.read(), rows * 2)
    table.replace_days(make_dataframe(spark, SCHEMA, rows[:1]), day(1), day(1))
    assert (
        len(list_parquet_files(tmp_path))
        == spark.sql(f"SHOW PARTITIONS {table.files_table}").count()
        == 1
    )


def test_read_task_count_does_not_grow_with_ticker_count(spark, lake, table_name):
    n_tasks = max(SHUFFLE_PARTITIONS.of(spark), spark.sparkContext.defaultParallelism)
    rows = [("X", day(1), f"T{i}", i) for i in range(5 * n_tasks)]
    table = open_refined(spark, lake, table_name, SCHEMA, by_ticker=True)
    table.replace_days(make_dataframe(spark, SCHEMA, rows), day(1), day(1))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        published_df = table.read([day(1)])
        assert published_df.rdd.getNumPartitions() == n_tasks
        assert_rows(published_df, rows)


def test_ticker_filter_prunes_partitions(spark, lake, table_name):
    table = open_refined(spark, lake, table_name, SCHEMA, by_ticker=True)
    table.append(
        make_dataframe(
            spark,
            SCHEMA,
            [("X", day(1), "A", 1), ("X", day(1), "B", 2), ("X", day(1), "É", 3)],
        )
    )
    for file in list_parquet_files(f"{lake}/refined/anomesdia={day(1)}/ticker=B"):
        file.write_text("corrupted on purpose, so that reading it would fail the test")
    assert to_sorted_tuples(
        spark.sql(f"SELECT value FROM {table_name} WHERE ticker IN ('A', 'É')")
    ) == [(1,), (3,)]
