"""Streaming jobs that trigger and monitor refinement from the raw store's notifications and new objects."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.dates import at_hour, time_bucket, timestamp_ntz_lit
from weightbook.functions.paths import (
    decode_path,
    is_data_file,
    partition_date,
    partition_index,
)
from weightbook.operators.arrivals import (
    decode_messages,
    decode_distinct_messages,
    get_triggered_paths,
)
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.plans.trigger import publish_requests, record_requests
from weightbook.schemas import EVENTS_SCHEMA, LISTING_SCHEMA
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.sinks.folders import FolderTable, by_month
from weightbook.sources.tables import HistoryReader
from weightbook.streaming.job import StreamJob, deduplicate_stream, for_each_batch

HOURLY_STATS_SCHEMA = "window_start timestamp_ntz, n_messages bigint, n_failed bigint, n_records bigint, total_bytes bigint"
BURSTS_SCHEMA = "indice string, first_at timestamp_ntz, last_at timestamp_ntz, n_files bigint, total_bytes bigint"
NOTIFICATIONS_SCHEMA = (
    "file_path string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz"
)


def publish_on_notification(
    events: DataFrame, history: HistoryReader, lake: str, table: FolderTable
) -> StreamJob:
    """Record each batch's refine requests in ``lake``, then process all pending requests and publish to ``table``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_requests(batch_df, lake)
        publish_requests(history, lake, table)

    return StreamJob(
        events.sparkSession,
        [for_each_batch(events, process_batch, f"{lake}/publishing/checkpoint")],
        table.read,
    )


def dispatch_once(events: DataFrame, folder: str) -> StreamJob:
    """Append one request to ``folder/requests`` per date-partitioned data file referenced by any message record.

    Messages with no records, or with a record missing its object URI, go to ``folder/dead_letters``. These two
    tables are the job's only state, and each batch is deduplicated only against the month partitions it touches.
    """
    spark = events.sparkSession
    path = F.col("input_file")
    requests_table = FolderTable(
        spark, f"{folder}/requests", "input_file string, anomesdia date", by_month()
    )
    dead_letter_table = FolderTable(
        spark,
        f"{folder}/dead_letters",
        f"{EVENTS_SCHEMA}, error string",
        by_month("sent_at"),
    )
    missing_uri_error = F.when(
        F.exists("records.uri", F.isnull),
        "a later record lacks a bucket name or an object key",
    )
    error = F.coalesce("error", missing_uri_error)
    error_columns = {
        "error": error,
        "payload": F.when(error.isNotNull(), F.col("payload")),
    }

    def dispatch_batch(batch_df: DataFrame, _: int) -> None:
        messages_df = materialize(
            decode_distinct_messages(batch_df).withColumns(error_columns)
        )
        paths_df = messages_df.select(
            F.explode(F.transform("records.uri", decode_path)).alias("input_file")
        )
        requests_df = (
            paths_df.filter(is_data_file(path))
            .distinct()
            .withColumn("anomesdia", partition_date(path))
        )
        requests_table.append_missing(
            requests_df.filter(F.col("anomesdia").isNotNull()), ["input_file"]
        )
        dead_letter_table.append_missing(
            messages_df.filter(F.col("error").isNotNull()), ["event_id"]
        )

    return StreamJob(
        spark,
        [for_each_batch(events, dispatch_batch, f"{folder}/checkpoint")],
        requests_table.read,
    )


def hourly_traffic(events: DataFrame, folder: str) -> StreamJob:
    """Aggregate messages, failures, records and reported bytes by hour of ``sent_at`` into ``folder/hourly``."""
    is_valid = F.col("error").isNull()
    reported_bytes = F.aggregate(
        "records.size",
        F.lit(0).cast("bigint"),
        lambda total, size: total + F.zeroifnull(size),
    )
    messages_df = decode_messages(events).select(
        "event_id",
        at_hour(F.col("sent_at").cast("date"), F.hour("sent_at")).alias("window_start"),
        F.when(is_valid, F.size("records")).alias("n_records"),
        F.when(is_valid, reported_bytes).alias("bytes"),
    )
    hourly_df = (
        deduplicate_stream(messages_df, "event_id")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("n_records").isNull()).alias("n_failed"),
            F.sum(F.zeroifnull("n_records")).alias("n_records"),
            F.sum(F.zeroifnull("bytes")).alias("total_bytes"),
        )
    )
    table = FolderTable(
        events.sparkSession,
        f"{folder}/hourly",
        HOURLY_STATS_SCHEMA,
        by_month("window_start"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["window_start"])

    return StreamJob(
        events.sparkSession,
        [for_each_batch(hourly_df, upsert_batch, f"{folder}/checkpoint", "update")],
        table.read,
    )


def _merge_slots_into_bursts(slots_df: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessionize each index's time slots into bursts, using the version of each slot with the most files."""
    index_window = Window.partitionBy("indice").orderBy("first_at")
    is_within_gap = F.col("first_at") <= F.lag("last_at").over(index_window) + gap
    span_aggs = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    return (
        slots_df.groupBy("indice", "slot")
        .agg(
            *span_aggs,
            F.max("n_files").alias("n_files"),
            F.max_by("total_bytes", "n_files").alias("total_bytes"),
        )
        .withColumn("burst", F.when(is_within_gap, None).otherwise(F.col("slot")))
        .withColumn("burst", F.max("burst").over(index_window))
        .groupBy("indice", "burst")
        .agg(
            *span_aggs,
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .filter(F.col("n_files") > 1)
        .drop("burst")
    )


def _read_spans_since(table: FolderTable, starts_df: DataFrame) -> DataFrame:
    """Read the time spans that end at or after their index's earliest ``first_at`` in ``starts_df``.

    The overall minimum start time is pushed down to the scan to skip old files.
    """
    cutoff_lookup = build_lookup(
        starts_df.groupBy("indice").agg(F.min("first_at").alias("since")),
        earliest=F.min("since"),
    )
    recent_df = table.read().filter(
        F.col("last_at") >= timestamp_ntz_lit(cutoff_lookup.figures.earliest)
    )
    return lookup_join(recent_df, cutoff_lookup, ["indice"]).filter(
        F.col("last_at") >= F.col("since")
    )


def rerun_bursts(
    objects: DataFrame, folder: str, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> StreamJob:
    """Track each index's bursts of two or more data files at most ``gap`` apart in ``folder/bursts``.

    A session window would require a watermark. Instead, files are aggregated into time slots of length ``gap``.
    Files in one slot always share a burst, so each index has few rows even at high volume. Each batch
    recomputes bursts from the earliest slot it changed, which lets a late file merge two bursts.
    """
    spark = objects.sparkSession
    path = F.col("file_path")
    modified_at = F.col("modified_at")
    slot_stats_df = (
        objects.withColumn("indice", partition_index(path))
        .filter(is_data_file(path) & F.col("indice").isNotNull())
        .groupBy("indice", time_bucket(modified_at, gap).alias("slot"))
        .agg(
            F.min(modified_at).alias("first_at"),
            F.max(modified_at).alias("last_at"),
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    slots_table = FolderTable(
        spark, f"{folder}/slots", f"{BURSTS_SCHEMA}, slot bigint", by_month("first_at")
    )
    bursts_table = FolderTable(
        spark, f"{folder}/bursts", BURSTS_SCHEMA, by_month("first_at")
    )
    burst_key = ["indice", "first_at"]

    def update_bursts(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        if not slots_table.append(batch_df):
            return
        lookback_df = batch_df.select(
            "indice", (F.col("first_at") - gap).alias("first_at")
        )
        affected_keys_df = materialize(
            _read_spans_since(bursts_table, lookback_df).select(*burst_key)
        )
        rebuilt_df = materialize(
            _merge_slots_into_bursts(
                _read_spans_since(slots_table, affected_keys_df.union(lookback_df)), gap
            )
        )
        bursts_table.replace_groups(
            rebuilt_df,
            burst_key,
            scope=affected_keys_df.union(rebuilt_df.select(*burst_key)),
        )

    return StreamJob(
        spark,
        [
            for_each_batch(
                slot_stats_df, update_bursts, f"{folder}/checkpoint", "update"
            )
        ],
        bursts_table.read,
    )


def unannounced_files(
    objects: DataFrame,
    events: DataFrame,
    folder: str,
    deadline: dt.timedelta = dt.timedelta(minutes=10),
) -> StreamJob:
    """Track data files with no triggering notification within ``deadline`` in ``folder/unannounced``.

    A stream-stream outer join would require a watermark. Instead, a file stays listed until a matching message arrives.
    Only the first and last message per path and time slot of length ``deadline`` are stored. A file's window covers
    the end of one slot and the start of the next, so if it contains any message, it contains one of these.
    """
    spark = objects.sparkSession
    modified_at = F.col("modified_at")
    notifications_table = FolderTable(
        spark, f"{folder}/announcements", NOTIFICATIONS_SCHEMA, by_month("first_at")
    )
    unannounced_table = FolderTable(
        spark, f"{folder}/unannounced", LISTING_SCHEMA, by_month("modified_at")
    )
    combined_df = objects.filter(is_data_file(F.col("file_path"))).unionByName(
        events, allowMissingColumns=True
    )

    def reconcile_batch(batch_df: DataFrame, _: int) -> None:
        notification_lookup = build_lookup(
            get_triggered_paths(
                decode_distinct_messages(
                    batch_df.filter(modified_at.isNull()).select(*events.columns)
                )
            )
            .groupBy("file_path", time_bucket(F.col("sent_at"), deadline).alias("slot"))
            .agg(F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"))
        )
        notifications_table.append(notification_lookup.rows)
        pending_df = unannounced_table.read().join(
            notification_lookup.hinted, "file_path", "left_semi"
        )
        new_files_df = batch_df.filter(modified_at.isNotNull()).select(
            *pending_df.columns
        )
        files_df, months = materialize_with_metrics(
            pending_df.union(new_files_df)
            .distinct()
            .withColumn("due_at", modified_at + deadline),
            written=by_month("modified_at").values,
            due=by_month("due_at").values,
        )
        on_time_df = (
            files_df.withColumn(
                "slot",
                F.explode(
                    F.array(
                        time_bucket(modified_at, deadline),
                        time_bucket(modified_at, deadline) + 1,
                    )
                ),
            )
            .join(
                notifications_table.read({*months.written, *months.due}),
                ["file_path", "slot"],
            )
            .filter(
                (F.col("last_at") >= modified_at)
                & (F.col("first_at") <= F.col("due_at"))
            )
        )
        unannounced_table.replace_groups(
            files_df.join(on_time_df, "file_path", "left_anti"),
            ["file_path"],
            scope=files_df,
        )

    return StreamJob(
        spark,
        [for_each_batch(combined_df, reconcile_batch, f"{folder}/checkpoint")],
        unannounced_table.read,
    )
