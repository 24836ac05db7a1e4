"""Audits of raw file deliveries: completeness, timeliness and notification coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import at_hour, count_weekdays
from weightbook.functions.paths import decode_path, folder_date, is_data_file
from weightbook.operators.arrivals import (
    decode_distinct_messages,
    explode_message_records,
)
from weightbook.operators.listing import filter_data_files
from weightbook.operators.running import with_cumulative_counts, percentile_from_counts
from weightbook.operators.snapshots import count_rows_per_file, current_file_sort_key
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics


def reconcile_notifications(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile notifications with the file listing to find unprocessed, reprocessed or missing data files.

    Only the first record of a message triggers a refinement; the remaining records are counted as skipped.
    """
    notified_files = (
        explode_message_records(decode_distinct_messages(events))
        .withColumn("file_path", decode_path(F.col("input_file")))
        .filter(is_data_file(F.col("file_path")))
        .groupBy("file_path")
        .agg(
            F.count_if(F.col("pos") == 0).alias("n_triggers"),
            F.count_if(F.col("pos") > 0).alias("n_skipped"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    state = (
        F.when(F.col("listed").isNull(), "not_listed")
        .when(F.col("first_sent_at").isNull(), "unannounced")
        .when(F.col("n_triggers") == 0, "skipped")
        .when(F.col("n_triggers") > 1, "repeated")
        .otherwise("ok")
    )
    listed_files = filter_data_files(listing).select(
        "file_path", F.lit(True).alias("listed")
    )
    return (
        notified_files.join(listed_files, "file_path", "full")
        .fillna(0)
        .withColumn("state", state)
        .drop("listed")
    )


def compute_arrival_lateness(
    listing: DataFrame, scheduled_hour: int = 3, late_after_seconds: int = 3600
) -> DataFrame:
    """Compute exact daily percentiles of the delay between the scheduled time and each folder's first data file."""
    scheduled_at = at_hour(F.col("anomesdia"), scheduled_hour)
    delay_seconds = F.floor((F.col("first_at") - scheduled_at).cast("decimal(20, 6)"))
    delay_counts = materialize(
        filter_data_files(listing)
        .groupBy("folder")
        .agg(F.min("modified_at").alias("first_at"))
        .withColumn("anomesdia", folder_date(F.col("folder")))
        .groupBy("anomesdia", delay_seconds.cast("bigint").alias("delay"))
        .count()
    )
    return (
        with_cumulative_counts(
            delay_counts.filter(F.col("anomesdia").isNotNull()), ["anomesdia"], "delay"
        )
        .groupBy("anomesdia")
        .agg(
            F.sum("count").alias("n_folders"),
            F.sum(
                F.when(F.col("delay") > late_after_seconds, F.col("count")).otherwise(0)
            ).alias("n_late"),
            percentile_from_counts("delay", 50).alias("p50_seconds"),
            percentile_from_counts("delay", 95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def _with_date_span(df: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Materialize ``df`` and return it with its minimum and maximum dates as literal columns."""
    df, date_span = materialize_with_metrics(
        df, first=F.min("anomesdia"), last=F.max("anomesdia")
    )
    return df, F.lit(date_span.first).cast("date"), F.lit(date_span.last).cast("date")


def find_snapshot_gaps(feeds: DataFrame, raw: DataFrame) -> DataFrame:
    """Find date ranges with no snapshot, from each collected index's first snapshot to the end of the history.

    An index with no snapshots gets a single gap covering the entire history.
    """
    snapshot_days, min_date, max_date = _with_date_span(
        raw.select(*INDEX_DAY_KEY).distinct()
    )
    next_snapshot_date = F.lead("anomesdia").over(
        Window.partitionBy("indice").orderBy("anomesdia")
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        feeds.join(snapshot_days, "indice", "left")
        .select(
            "indice",
            F.coalesce(F.date_add("anomesdia", 1), min_date).alias("gap_start"),
            F.coalesce(F.date_sub(next_snapshot_date, 1), max_date).alias("gap_end"),
        )
        .filter(start <= end)
        .withColumns(
            {
                "n_days": F.datediff(end, start) + 1,
                "n_weekdays": count_weekdays(start, end),
                "ongoing": end == max_date,
            }
        )
    )


def get_point_in_time_portfolios(raw: DataFrame, cutoff_hour: int = 10) -> DataFrame:
    """Return each index's current portfolio file as of ``cutoff_hour`` on each day, without look-ahead.

    To avoid joining files to dates, each file is ranked only at the first cutoff at which it is visible.
    A running minimum per index then forward-fills the top-ranked file.
    """
    files, min_date, max_date = _with_date_span(count_rows_per_file(raw))
    modified_date = F.col("modified_at").cast("date")
    visible_date = F.date_add(
        modified_date,
        (F.col("modified_at") > at_hour(modified_date, cutoff_hour)).cast("int"),
    )
    index_window = Window.partitionBy("indice").orderBy("morning")
    return (
        files.groupBy("indice", F.greatest(visible_date, min_date).alias("morning"))
        .agg(
            F.min(
                F.struct(current_file_sort_key(), "anomesdia", "file_path", "n_rows")
            ).alias("file")
        )
        .filter(F.col("morning") <= max_date)
        .withColumns(
            {
                "file": F.min("file").over(index_window),
                "until": F.coalesce(
                    F.date_sub(F.lead("morning").over(index_window), 1), max_date
                ),
            }
        )
        .withColumn("known_on", F.explode(F.sequence("morning", "until")))
        .select("indice", "known_on", "file.anomesdia", "file.file_path", "file.n_rows")
        .withColumn("age_days", F.datediff("known_on", "anomesdia"))
    )
