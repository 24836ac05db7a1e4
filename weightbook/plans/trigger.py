"""Trigger job: each file-arrival message requests one refine run for the file in its first record."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightbook.functions.paths import decode_path, partition_date, partition_date_error
from weightbook.operators.arrivals import decode_distinct_messages, get_triggered_paths
from weightbook.operators.backlog import get_required_days
from weightbook.operators.joins import coded_join, build_lookup, lookup_join
from weightbook.operators.refinement import (
    assign_periods,
    period_number,
    refine_clustered,
    refine_over_window,
)
from weightbook.operators.snapshots import (
    FILE_KEY,
    count_rows_per_file,
    get_latest_files,
    list_raw_files,
    join_latest_file_as_of,
)
from weightbook.schemas import INDEX_DAY_KEY, REFINED_SCHEMA
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.settings import HOT_GROUP_ROWS, SHUFFLE_PARTITIONS, overridden
from weightbook.sinks.folders import FolderTable, by_month, upsert_table
from weightbook.sinks.progress import PROCESSED_FILES_SCHEMA
from weightbook.sources.tables import HistoryReader

ACCEPTED, REJECTED = 200, 500
MESSAGE_SCHEMA = "event_id bigint, sent_at timestamp_ntz, status_code int"
REQUEST_OUTCOMES_SCHEMA = (
    f"event_id bigint, sent_at timestamp_ntz, {PROCESSED_FILES_SCHEMA}, error string"
)
REFINED_WITH_FILE_SCHEMA = f"{REFINED_SCHEMA}, file_path string"
# The index and period of a run's triggering file, and the run's input row count; null for an unknown file.
RUN_PARTITION_COLUMNS = ["indice", "_period", "n_read"]
# Avoids a shuffle when both sides of a join are co-partitioned on a subset of the join key.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Target size of each cell (one hash bucket of a period) of triggered runs, as a multiple of HOT_GROUP_ROWS.
GROUPS_PER_CELL = 2


def _get_request_table(spark: SparkSession, lake: str) -> FolderTable:
    return FolderTable(
        spark,
        f"{lake}/refine_requests",
        f"{MESSAGE_SCHEMA}, input_file string",
        by_month("sent_at"),
    )


def record_requests(events: DataFrame, lake: str) -> DataFrame:
    """Append valid messages to ``lake/refine_requests`` and invalid ones, with their error, to ``lake/rejected_messages``.

    Returns the union of both tables, one row per message. Messages that were already recorded are skipped.
    """
    spark = events.sparkSession
    is_valid = F.col("error").isNull()
    messages = materialize(
        decode_distinct_messages(events).select(
            "event_id",
            "sent_at",
            F.when(is_valid, ACCEPTED).otherwise(REJECTED).alias("status_code"),
            "input_file",
            "error",
            F.when(~is_valid, F.col("payload")).alias("payload"),
        )
    )
    requests = _get_request_table(spark, lake)
    partitioning = by_month("sent_at")
    rejects = FolderTable(
        spark,
        f"{lake}/rejected_messages",
        f"{MESSAGE_SCHEMA}, error string, payload string",
        partitioning,
    )
    requests.append_missing(messages.filter(is_valid), ["event_id"])
    rejects.append_missing(messages.filter(~is_valid), ["event_id"])
    return requests.read().unionByName(rejects.read(), allowMissingColumns=True)


def publish_requests(
    history: HistoryReader, lake: str, table: FolderTable
) -> DataFrame:
    """Carry out the recorded requests that have no outcome yet, and return ``lake/request_outcomes``.

    An index-day is published from the newest file that was ever requested for it, and compared with the newest
    stored file of the day before. A request that cannot be carried out gets the ``error`` ``no_date``,
    ``bad_date`` or ``unknown_file``. Outcomes are stored last, so a restart finishes what a stop left undone.
    """
    spark, path = table.spark, F.col("file_path")
    outcomes = FolderTable(
        spark, f"{lake}/request_outcomes", REQUEST_OUTCOMES_SCHEMA, by_month("sent_at")
    )
    unprocessed = (
        _get_request_table(spark, lake)
        .read()
        .join(outcomes.read(), "event_id", "left_anti")
    )
    pending, pending_metrics = materialize_with_metrics(
        unprocessed.select(
            "event_id", "sent_at", decode_path(F.col("input_file")).alias("file_path")
        ),
        n_requests=F.count("*"),
        days=F.collect_set(partition_date(path)),
    )
    if pending_metrics.n_requests:
        raw = history(get_required_days(pending_metrics.days))
        files = materialize(list_raw_files(raw))
        error = F.coalesce(
            partition_date_error(path), F.when(F.col("indice").isNull(), "unknown_file")
        )
        resolved = lookup_join(pending, files, ["file_path"], "left").withColumn(
            "error", error
        )
        new_outcomes, outcome_metrics = materialize_with_metrics(
            resolved, days=F.collect_set("anomesdia")
        )
        is_required_day = F.col("anomesdia").isin(
            get_required_days(outcome_metrics.days)
        )
        previous_outcomes = (
            outcomes.read()
            .filter(is_required_day)
            .join(files.filter(is_required_day), "file_path", "left_semi")
        )
        _publish_files(
            _find_due_files(new_outcomes, previous_outcomes),
            files.filter(is_required_day),
            raw,
            table,
        )
        outcomes.append(new_outcomes)
    return outcomes.read()


def _find_due_files(new_outcomes: DataFrame, previous_outcomes: DataFrame) -> DataFrame:
    """Return each index-day's latest requested file if it, or any file of the previous day, is newly requested."""
    requests = new_outcomes.withColumn("is_new", F.lit(True)).unionByName(
        previous_outcomes.withColumn("is_new", F.lit(False))
    )
    requested_files = (
        requests.filter(F.col("error").isNull())
        .groupBy(*FILE_KEY)
        .agg(F.min("is_new").alias("is_new"))
    )
    next_days = (
        requested_files.filter("is_new")
        .select("indice", F.date_add("anomesdia", 1).alias("anomesdia"))
        .distinct()
    )
    latest_files = get_latest_files(requested_files).join(
        next_days.withColumn("follows_new", F.lit(True)), INDEX_DAY_KEY, "left"
    )
    return materialize(
        latest_files.filter("is_new OR follows_new").select(*INDEX_DAY_KEY, "file_path")
    )


def _publish_files(
    due_files: DataFrame, files: DataFrame, raw: DataFrame, table: FolderTable
) -> None:
    """Refine and publish ``due_files``. Each day's latest file is read once and reused as the next day's baseline.

    A superseded due file is isolated in its own ``aside`` group with a copy of the previous day, so that it is
    never used as the baseline for another file.
    """
    path = F.col("file_path")
    is_target = F.col("is_own")
    is_isolated = F.col("aside").isNotNull()
    latest_files = get_latest_files(files).select(*INDEX_DAY_KEY, path.alias("newest"))
    index_days = materialize(latest_files.join(due_files, INDEX_DAY_KEY, "left"))
    isolation_key = F.when(path != F.col("newest"), F.col("anomesdia")).alias("aside")
    target_days = index_days.filter(path.isNotNull()).select(
        *INDEX_DAY_KEY, isolation_key, F.lit(True).alias("is_own")
    )
    baseline_days = target_days.withColumns(
        {"anomesdia": F.date_sub("anomesdia", 1), "is_own": F.lit(False)}
    )
    input_days = (
        target_days.union(baseline_days)
        .groupBy(*INDEX_DAY_KEY, "aside")
        .agg(F.max(is_target).alias("is_own"))
    )
    input_path = F.when(is_target, path).otherwise(F.col("newest")).alias("file_path")
    input_files, metrics = materialize_with_metrics(
        input_days.join(index_days, INDEX_DAY_KEY).select(
            *input_days.columns, input_path
        ),
        days=F.collect_set("anomesdia"),
    )
    if metrics.days:
        pruned_raw = raw.filter(F.col("anomesdia").isin(metrics.days))
        regular_rows = coded_join(
            pruned_raw,
            input_files.filter(~is_isolated),
            due_files.columns,
            spread_by="codigo",
        )
        isolated_files = build_lookup(input_files.filter(is_isolated))
        isolated_rows = coded_join(
            pruned_raw,
            isolated_files,
            due_files.columns,
            "left_semi",
            spread_by="codigo",
        )
        rows = regular_rows.unionByName(
            lookup_join(
                isolated_rows, isolated_files, due_files.columns, spread_by="codigo"
            )
        )
        refined = refine_clustered(
            rows.withColumn("published", path),
            table.buckets,
            ["indice", "ticker", "aside"],
        )
        published = refined.filter(is_target).withColumnRenamed(
            "published", "file_path"
        )
        table.upsert(published, INDEX_DAY_KEY, known_keys=due_files, clustered=True)


def plan_runs(events: DataFrame, raw: DataFrame, placed: bool = False) -> DataFrame:
    """Return the two input files and the ``status`` of the run triggered by each valid message.

    ``previous_file`` is the previous day's latest file as of ``sent_at``. The status is ``refined``,
    ``no_previous_file`` or ``failed``. For a failed run, ``error`` is ``no_date``, ``bad_date`` or ``unknown_file``.
    ``n_rows`` counts the rows of both files, and is 0 for a failed run. Set ``placed`` to include
    `RUN_PARTITION_COLUMNS`.
    """
    files = materialize(count_rows_per_file(raw))
    previous_day_keys = files.select(
        "file_path", "indice", F.date_sub("anomesdia", 1).alias("anomesdia"), "n_rows"
    )
    triggered = materialize(
        lookup_join(
            get_triggered_paths(decode_distinct_messages(events)),
            previous_day_keys,
            ["file_path"],
            "left",
        )
    )
    is_known_file = F.col("indice").isNotNull()
    runs = join_latest_file_as_of(
        triggered.filter(is_known_file), files, INDEX_DAY_KEY, "sent_at"
    ).unionByName(triggered.filter(~is_known_file), allowMissingColumns=True)
    error = F.coalesce(
        partition_date_error(F.col("file_path")), F.when(~is_known_file, "unknown_file")
    )
    status = (
        F.when(error.isNotNull(), "failed")
        .when(F.col("file_then").isNull(), "no_previous_file")
        .otherwise("refined")
    )
    row_counts = files.select("file_path", "n_rows").toDF(
        "file_then", "n_previous_rows"
    )
    n_read = F.col("n_rows") + F.zeroifnull("n_previous_rows")
    planned_runs = lookup_join(runs, row_counts, ["file_then"], "left").select(
        "event_id",
        "sent_at",
        "file_path",
        F.col("file_then").alias("previous_file"),
        status.alias("status"),
        error.alias("error"),
        F.when(error.isNull(), n_read).otherwise(0).alias("n_rows"),
        "indice",
        period_number(F.date_add("anomesdia", 1)).alias("_period"),
        n_read.alias("n_read"),
    )
    return planned_runs if placed else planned_runs.drop(*RUN_PARTITION_COLUMNS)


def refine_each_arrival(events: DataFrame, raw: DataFrame, lake: str) -> DataFrame:
    """Execute all triggered runs in one batch, each against the raw history as of the time its message was sent.

    Both days of each run are appended to ``lake/refined_runs``, whose rows are returned. The table is a per-run
    log, so a day can appear in it several times. The output of `plan_runs` is upserted into ``lake/refine_report``.
    """
    runs = materialize(plan_runs(events, raw, placed=True))
    refined = _refine_runs(runs, raw)
    log = FolderTable(
        raw.sparkSession, f"{lake}/refined_runs", f"event_id bigint, {REFINED_SCHEMA}"
    )
    with overridden(raw.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        log.append_missing(refined, ["event_id", "anomesdia", "ticker"], clustered=True)
    upsert_table(
        runs.drop(*RUN_PARTITION_COLUMNS),
        f"{lake}/refine_report",
        ["event_id"],
        by_month("sent_at"),
    )
    return log.read()


def _refine_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Refine both days of every run, clustered by day. Raw rows are shuffled once, before they fan out to their runs.

    Runs and rows are co-partitioned by period and a hash bucket of the index. An index that is skewed within a
    period is salted by security, and its runs are replicated for each salt.
    """
    group_key = ["_period", "indice"]
    partition_key = ["_period", "_lane"]
    skew_threshold = HOT_GROUP_ROWS.of(raw.sparkSession)
    matched_runs = runs.filter(F.col("indice").isNotNull())
    n_salts = F.least(F.ceil(F.sum("n_read") / skew_threshold), F.max("n_read")).alias(
        "_salts"
    )
    hot_groups = build_lookup(
        matched_runs.groupBy(*group_key).agg(n_salts).filter(F.col("_salts") > 1)
    )
    period_sizes = matched_runs.groupBy("_period").agg(F.sum("n_read").alias("n_read"))
    n_periods, max_period_rows = period_sizes.agg(F.count("*"), F.max("n_read")).first()
    n_buckets = math.ceil((max_period_rows or 1) / (GROUPS_PER_CELL * skew_threshold))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_groups.hinted, group_key, "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        bucketed = salted.withColumn(
            "_lane", F.pmod(F.xxhash64("indice", "_salt"), F.lit(n_buckets))
        )
        # The join would reshuffle inputs that have fewer partitions than the session's shuffle partition count.
        return bucketed.repartition(
            max(n_periods * n_buckets, SHUFFLE_PARTITIONS.of(raw.sparkSession)),
            *partition_key,
        )

    input_paths = F.array_compact(F.array("file_path", "previous_file"))
    run_files = matched_runs.select(
        *group_key, "event_id", F.explode(input_paths).alias("file_path")
    )
    rows = salt_and_repartition(
        assign_periods(raw), F.pmod(F.xxhash64("codigo"), "_salts")
    ).join(
        salt_and_repartition(
            run_files, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        ).hint("merge"),
        ["indice", *partition_key, "_salt", "file_path"],
    )
    return refine_over_window(
        rows,
        Window.partitionBy("ticker", "indice", "event_id", *partition_key).orderBy(
            "anomesdia"
        ),
    )
