"""Skew-tolerant running aggregates and exact order statistics.

A window sorts each group in a single task, so it is applied directly only to regular groups. Hot groups are
range-partitioned into slices, and each slice is windowed separately and combined with the aggregate of earlier slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.joins import Lookup, build_lookup
from weightbook.scratch import materialize
from weightbook.settings import HOT_GROUP_ROWS, SHUFFLE_PARTITIONS

# Slices are hash-partitioned across tasks, so use several per task to balance the load.
SLICES_PER_PARTITION = 4

Order = Sequence[Column | str]
Aggregate = Callable[[Column], Column]


def with_running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    hot_keys: Lookup | None = None,
    /,
    **values: Column,
) -> DataFrame:
    """For each named value, add its running sum as ``NAME`` and its group total as ``NAME_total``.

    Group keys must not be null, and ``order_by`` should be unique within a group. Unless ``hot_keys`` is given,
    ``df`` is scanned one extra time to detect them, so materialize it first if it is expensive to compute.
    """
    return _with_running_aggregates(
        df,
        group_cols,
        order_by,
        hot_keys,
        values,
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
    )


def with_running_max(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    hot_keys: Lookup | None = None,
    /,
    **values: Column,
) -> DataFrame:
    """Like `with_running_sums`, but add the running maximum and the group maximum."""
    return _with_running_aggregates(
        df, group_cols, order_by, hot_keys, values, F.max, F.greatest
    )


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: list[str], order_by: Column | str
) -> DataFrame:
    """Add per-group cumulative counts to a frequency table of distinct values and their ``count``.

    A value occupies the ranks from ``before`` (exclusive) to ``through`` (inclusive), out of ``total``.
    """
    cumulative_df = with_running_sums(
        counts_df, group_cols, [order_by], through=F.col("count")
    )
    return cumulative_df.withColumnRenamed("through_total", "total").withColumn(
        "before", F.col("through") - F.col("count")
    )


def percentile_from_counts(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over ascending `with_cumulative_counts` output."""
    return F.min(
        F.when(F.col("through") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def median_from_counts(value_col: str) -> Column:
    """Return an aggregate for the median of `with_cumulative_counts` output. Even totals average the middle two."""
    return F.avg(
        F.when(
            F.col("total").between(2 * F.col("before"), 2 * F.col("through")),
            F.col(value_col),
        )
    )


def _with_window_aggregates(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_fn: Aggregate,
    last_row: int = Window.currentRow,
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, last_row)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            agg_fn(value).over(running_window).alias(name)
            for name, value in values.items()
        ),
        *(
            agg_fn(value).over(full_window).alias(f"{name}_total")
            for name, value in values.items()
        ),
    )


def _with_running_aggregates(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    hot_keys: Lookup | None,
    values: Mapping[str, Column],
    agg_fn: Aggregate,
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    spark = df.sparkSession
    if hot_keys is None:
        sizes_df = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
        hot_keys = build_lookup(
            sizes_df.filter(F.col("_size") > HOT_GROUP_ROWS.of(spark)).select(
                *group_cols
            )
        )
    if hot_keys.is_empty:
        return _with_window_aggregates(df, group_cols, order_by, values, agg_fn)

    regular_df = _with_window_aggregates(
        df.join(hot_keys.hinted, group_cols, "left_anti"),
        group_cols,
        order_by,
        values,
        agg_fn,
    )
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same slices.
    sliced_df = materialize(
        df.join(hot_keys.hinted, group_cols, "left_semi")
        .repartitionByRange(
            SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark), *group_cols, *order_by
        )
        .withColumn("_slice", F.spark_partition_id())
    )
    slice_key = [*group_cols, "_slice"]
    subtotals_df = sliced_df.groupBy(*slice_key).agg(
        *(agg_fn(value).alias(f"_own_{name}") for name, value in values.items())
    )
    prefix_values = {f"_carried_{name}": F.col(f"_own_{name}") for name in values}
    prefix_lookup = build_lookup(
        _with_window_aggregates(
            subtotals_df, group_cols, ["_slice"], prefix_values, agg_fn, last_row=-1
        )
    )
    hot_df = (
        _with_window_aggregates(sliced_df, slice_key, order_by, values, agg_fn)
        .join(prefix_lookup.hinted, slice_key)
        .withColumns(
            {
                name: combine_fn(F.col(name), F.col(f"_carried_{name}"))
                for name in values
            }
        )
        .withColumns(
            {f"{name}_total": F.col(f"_carried_{name}_total") for name in values}
        )
    )
    return regular_df.unionByName(hot_df.select(*regular_df.columns))
