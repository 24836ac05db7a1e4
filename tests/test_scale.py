"""Scalability tests: pruning, shuffle counts, broadcast size checks and skew handling."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    list_parquet_files,
    day,
    make_dataframe,
    make_raw_df,
    make_raw_rows,
)
from tests.comparison import to_sorted_tuples
from weightbook import scratch, settings
from weightbook.operators.joins import blocked_join, lookup_join
from weightbook.operators.refinement import refine_range
from weightbook.operators.running import with_running_sums
from weightbook.plans import refine
from weightbook.queries import QUERIES
from weightbook.session import apply_defaults
from weightbook.sinks.catalog import open_refined
from weightbook.sinks.folders import FolderTable
from weightbook.sources.tables import InputTables

# Number of shuffles allowed per query, excluding the lookup that selects its input files.
SHUFFLE_BUDGETS = {
    "snapshot_scan": 0,
    "calendar_fill": 0,
    "weight_delta": 1,
    "company_summary": 1,
    "last_known_delta": 1,
    "latest_file_per_partition": 1,
    "membership_changes": 1,
    "membership_spells": 1,
    "moving_average": 1,
    "period_change": 1,
    "period_extremes": 1,
    "rebalance_signals": 1,
    "resolve_input_paths": 1,
    "smoothed_weight": 1,
    "weight_anomalies": 1,
    "weight_change_attribution": 1,
    "weight_streaks": 1,
    "weight_trend": 1,
    "index_concentration": 1,
    "capped_weights": 1,
    "index_turnover": 2,
    "top_movers": 2,
    "weight_ranks": 2,
}
SMALL_TASK_CONF = {
    settings.HOT_GROUP_ROWS.key: 200,
    settings.SHUFFLE_PARTITIONS.key: 12,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_queries_run_in_jvm_and_match_shuffle_budget(spark, small_tables, name):
    plan = get_query_plan(QUERIES[name](spark, small_tables))
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan)) == SHUFFLE_BUDGETS[name]
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_daily_refinement_reads_only_current_and_previous_day(spark, small_tables):
    plan = get_query_plan(
        refine_range(InputTables(spark, small_tables).raw, day(1), day(1))
    )
    assert (
        f"GreaterThanOrEqual(anomesdia,{day(0)}), LessThanOrEqual(anomesdia,{day(1)})"
        in plan
    )


def test_unused_columns_are_pruned(spark, small_tables):
    (columns,) = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(QUERIES["moving_average"](spark, small_tables)),
    )
    assert not re.search("acao|tipo|qtde_teorica|modified_at", columns)


@pytest.mark.parametrize("name", ["top_movers", "dedup_keep_first"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_tables, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES[name](spark, small_tables)),
    )


def test_sql_date_range_prunes_partitions(spark, lake, table_name):
    table = open_refined(spark, lake, table_name)
    refine.publish_range(
        make_raw_df(spark, make_raw_rows(1, {"A": 2.0}), make_raw_rows(2, {"A": 3.0})),
        table,
    )
    for file in list_parquet_files(f"{lake}/refined/anomesdia={day(1)}"):
        file.write_text("corrupted on purpose, so that reading it would fail the test")
    assert to_sorted_tuples(
        refine.query_market_breadth(spark, table_name, day(2), day(9))
    ) == [(day(2), "grande", 1, 0, 0, 0, 1)]


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (1_000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, length, is_broadcast
):
    lookup_df = make_dataframe(
        spark, "id bigint, text string", [(i, "x" * length) for i in range(5)]
    )
    with settings.overridden(spark, {settings.BROADCAST_BYTES.key: 1_000}):
        joined_df = lookup_join(
            spark.range(100),
            lookup_df.select("id", F.struct("text").alias("nested")),
            ["id"],
        )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(20_000).withColumn(
        "key", F.greatest(F.col("id") - 19_900, F.lit(0))
    )
    with settings.overridden(
        spark, {**SMALL_TASK_CONF, settings.BROADCAST_BYTES.key: 100}
    ):
        joined_df = lookup_join(df, spark.range(100).toDF("key"), ["key"])
        partition_sizes = Counter(
            to_sorted_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 4
    )


def test_shuffled_input_is_materialized_when_lookup_is_too_large_to_broadcast(spark):
    with settings.overridden(spark, {settings.BROADCAST_BYTES.key: 0}):
        joined_df = lookup_join(
            spark.range(100).groupBy("id").count(), spark.range(10), ["id"]
        )
    assert "Aggregate" not in get_query_plan(joined_df) and joined_df.count() == 10


def test_blocked_join_distributes_large_index_across_partitions(spark):
    members_df = spark.range(60_000).select(
        (F.col("id") % 3).alias("one"), F.col("id").alias("member")
    )
    pairs_df = make_dataframe(
        spark, "one bigint, other bigint", [(0, 1), (0, 2), (1, 2)]
    )
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS.key: 12}):
        partition_sizes = Counter(
            to_sorted_tuples(
                blocked_join(pairs_df, members_df, ["one"]).select(
                    F.spark_partition_id()
                )
            )
        )
    assert (
        partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 60_000 / 4
    )


def test_running_sum_distributes_skewed_group_and_preserves_order(spark):
    df = spark.range(20_000).withColumn("group", F.lit("hot"))
    with settings.overridden(spark, SMALL_TASK_CONF):
        summed_df = with_running_sums(df, ["group"], ["id"], place=F.lit(1))
        actual = to_sorted_tuples(
            summed_df.select("id", "place", F.spark_partition_id())
        )
    assert [running_sum for _, running_sum, _ in actual] == list(range(1, 20_001))
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) < 20_000 / 4
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 50_000, 1, 8).select(
        F.xxhash64("id").alias("id"), F.lit(day(1)).alias("anomesdia")
    )
    with settings.overridden(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        FolderTable(spark, lake, df.schema).append(df)
    assert len(list_parquet_files(lake)) == 8


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert (
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
            "rdd-*/part-*"
        )
    )
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(100)
    for _ in range(4):
        df = scratch.materialize(df.join(df, "id").join(df, "id"))
    assert df.count() == 100 and b"ReliableCheckpointRDD" in df.rdd.toDebugString()
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    assert apply_defaults(session).conf.get(key) == "false"
    assert apply_defaults(spark.newSession()).conf.get(key) == "true"


def test_reading_tables_does_not_modify_session_config(spark, small_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["weight_delta"](session, small_tables)
    assert session.conf.getAll == original_conf
