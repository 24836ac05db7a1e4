"""Compare consecutive snapshots of an index, regardless of date gaps between them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.day_sets import day_bit, span_start
from weightbook.operators.joins import lookup_join
from weightbook.operators.refinement import holding_window
from weightbook.operators.snapshots import (
    count_rows_per_file,
    get_latest_files,
    build_snapshot_lookup,
    join_snapshot_lookup,
)
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY
from weightbook.scratch import materialize_with_metrics
from weightbook.settings import SHUFFLE_PARTITIONS, SORT_ROWS


def _with_adjacent_days(index_days_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("indice").orderBy("anomesdia")
    return index_days_df.withColumns(
        {
            "previous_day": F.lag("anomesdia").over(window),
            "next_day": F.lead("anomesdia").over(window),
        }
    )


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return each index's snapshot dates, with the adjacent ones in ``previous_day`` and ``next_day``."""
    return _with_adjacent_days(df.select(*INDEX_DAY_KEY).distinct())


def with_calendar(
    df: DataFrame, index_days_df: DataFrame | None = None, spread_by: str = "ticker"
) -> DataFrame:
    """Add the index's previous and next snapshot dates, taken from ``index_days_df`` if given, otherwise ``df``.

    The calendar lookup stores one bitmask of days per index and span, so its size does not depend on date gaps.
    """
    day = F.col("anomesdia")
    start_date = F.col("_span")
    day_mask = F.col("_days")
    current_bit = day_bit(day, start_date)
    span_window = Window.partitionBy("indice").orderBy("_span")
    calendar_df = (
        (df if index_days_df is None else index_days_df)
        .withColumn("_span", span_start(day))
        .groupBy("indice", "_span")
        .agg(
            F.bit_or(current_bit).alias("_days"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        .withColumns(
            {
                "_before": F.lag("last").over(span_window),
                "_after": F.lead("first").over(span_window),
            }
        )
        .drop("first", "last")
    )

    def get_latest_day(mask: Column, fallback_col: str) -> Column:
        return F.when(
            mask != 0, F.date_add(start_date, F.octet_length(F.bin(mask)) - 1)
        ).otherwise(F.col(fallback_col))

    earlier_mask = day_mask.bitwiseAND(current_bit - 1)
    later_mask = day_mask - earlier_mask - current_bit
    return (
        lookup_join(
            df.withColumn("_span", span_start(day)),
            calendar_df,
            ["indice", "_span"],
            spread_by=spread_by,
        )
        .filter(day_mask.bitwiseAND(current_bit) != 0)
        .select(
            *INDEX_DAY_KEY,
            *df.drop(*INDEX_DAY_KEY).columns,
            get_latest_day(earlier_mask, "_before").alias("previous_day"),
            get_latest_day(later_mask.bitwiseAND(-later_mask), "_after").alias(
                "next_day"
            ),
        )
    )


def get_snapshots_with_calendar(
    raw_df: DataFrame, by_holding: bool = True
) -> DataFrame:
    """Select the raw history's snapshots and apply `with_calendar`, computing the file list once for both.

    The same pass counts the rows. If they will be compared ``by_holding`` and are too many to sort in memory
    with the session's shuffle partitions, the result is repartitioned by holding into enough partitions.
    """
    spark = raw_df.sparkSession
    latest_files_df, metrics = materialize_with_metrics(
        get_latest_files(count_rows_per_file(raw_df)), n_rows=F.sum("n_rows")
    )
    snapshots_df = join_snapshot_lookup(
        raw_df,
        build_snapshot_lookup(latest_files_df.filter(F.col("n_files") > 1)),
        "left",
    )
    dated_df = with_calendar(snapshots_df, latest_files_df, spread_by="codigo")
    num_partitions = math.ceil((metrics.n_rows or 0) / SORT_ROWS.of(spark))
    if by_holding and num_partitions > SHUFFLE_PARTITIONS.of(spark):
        return dated_df.repartition(num_partitions, "codigo", "indice")
    return dated_df


def streak_start_date(tracked_cols: Sequence[str] = ()) -> Column:
    """Return the start date of a holding's streak with ``tracked_cols`` unchanged. Requires `with_calendar` rows."""
    window = holding_window()
    continues_streak = F.lag("anomesdia").over(window) == F.col("previous_day")
    for name in tracked_cols:
        continues_streak &= F.lag(name).over(window).eqNullSafe(F.col(name))
    start_date = F.when(continues_streak, None).otherwise(F.col("anomesdia"))
    return F.max(start_date).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def compute_transitions(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair each snapshot in `with_calendar` output with the previous snapshot.

    Returns one row per security in either snapshot, dated by the later one. ``before`` and ``after`` are
    structs of ``columns``, null where the security is absent. Equivalent to a full outer self-join,
    but needs only one shuffle.
    """
    window = holding_window()
    values = F.struct(*columns)
    was_held = F.lag("anomesdia").over(window) == F.col("previous_day")
    lagged_df = snapshots_df.withColumns(
        {
            "before": F.when(was_held, F.lag(values).over(window)),
            "leaves": ~F.lead("anomesdia").over(window).eqNullSafe(F.col("next_day")),
        }
    )
    current_row = F.struct("anomesdia", "previous_day", "before", values.alias("after"))
    removal_row = F.struct(
        F.col("next_day").alias("anomesdia"),
        F.col("anomesdia").alias("previous_day"),
        values.alias("before"),
        F.lit(None).alias("after"),
    )
    transitions = F.inline(F.array(current_row, F.when(F.col("leaves"), removal_row)))
    return lagged_df.select(*HOLDING_KEY, transitions).filter(
        F.col("previous_day").isNotNull()
    )
