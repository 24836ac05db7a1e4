"""Streaming jobs that maintain the refined table, tier alerts and current portfolios from incoming raw files."""

from collections.abc import Callable
from functools import reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weightbook.functions.tiers import TIER_UPPER_BOUNDS, size_tier
from weightbook.operators.backlog import Backlog, get_required_days, is_due
from weightbook.operators.day_sets import (
    day_bit,
    bitmask_to_days,
    get_max_filter_slots,
    prefilter_by_key_and_day,
    span_start,
)
from weightbook.operators.joins import lookup_join
from weightbook.operators.refinement import (
    PUBLISHED_NAMES,
    previous_day_value,
    refine,
    refine_clustered,
)
from weightbook.operators.snapshots import (
    FILE_KEY,
    current_file_sort_key,
    get_current_portfolios,
    list_raw_files,
)
from weightbook.schemas import HOLDING_KEY, INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.sinks.folders import FolderTable, by_index
from weightbook.sinks.progress import ProcessedFileLog
from weightbook.sources.tables import HistoryReader
from weightbook.streaming.job import StreamJob, for_each_batch

ALERTS_SCHEMA = (
    "indice string, anomesdia date, ticker string, from_tier string, to_tier string, "
    "previous_part_pct double, part_pct double"
)
SERVING_SCHEMA = (
    "indice string, ticker string, anomesdia date, acao string, tipo string, n_acoes_teoricas bigint, "
    "part_pct double, nivel_participacao string, file_path string, modified_at timestamp_ntz"
)
# Above this many holdings per slot, the prefilter has too many false positives to justify the extra pass.
HOLDINGS_PER_SLOT = 16


class RawStreamSource(NamedTuple):
    """A raw data source: a stream of file rows, a history reader and an optional table of files to exclude."""

    files: DataFrame
    history: HistoryReader
    withdrawn: FolderTable | None = None


def _build_refinement_writer(
    source: RawStreamSource, folder: str, publish: Callable[[Backlog, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``publish`` with each batch's `Backlog` and the raw history containing its inputs.

    The job's state is a manifest of processed files. Rows are not copied into state: rows for a new file and
    its adjacent days are read from the raw store.
    """
    files, read_history, withdrawn_table = source
    manifest = ProcessedFileLog(files.sparkSession, f"{folder}/manifest")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_files_df, metrics = materialize_with_metrics(
            list_raw_files(batch_df), days=F.collect_set("anomesdia")
        )
        processed_df = manifest.on_days(get_required_days(metrics.days))
        known_files_df = new_files_df.withColumn("is_new", F.lit(True)).unionByName(
            processed_df.withColumn("is_new", F.lit(False))
        )
        if withdrawn_table:
            known_files_df = known_files_df.join(
                withdrawn_table.read(), "file_path", "left_anti"
            )
        backlog = Backlog(known_files_df)
        if backlog.days:
            publish(backlog, read_history(backlog.days))
        manifest.append(new_files_df)

    return for_each_batch(
        files.select(*FILE_KEY), process_batch, f"{folder}/checkpoint"
    )


def refine_on_arrival(
    source: RawStreamSource, folder: str, table: FolderTable
) -> StreamJob:
    """Incrementally update a refined table. Each file replaces its index-day and corrects the next day's changes."""

    def publish(backlog: Backlog, raw_df: DataFrame) -> None:
        refined_df = refine_clustered(backlog.inputs(raw_df), table.buckets)
        table.upsert(
            refined_df.filter(is_due()),
            INDEX_DAY_KEY,
            known_keys=backlog.due,
            clustered=True,
        )

    return StreamJob(
        table.spark, [_build_refinement_writer(source, folder, publish)], table.read
    )


def detect_tier_changes(refined_df: DataFrame) -> DataFrame:
    """Return the holdings whose size tier changed from the previous day."""
    return (
        refined_df.withColumn("previous_part_pct", previous_day_value("part_pct"))
        .withColumns(
            {
                "from_tier": size_tier(F.col("previous_part_pct")),
                "to_tier": F.col("nivel_participacao"),
            }
        )
        .filter(F.col("from_tier") != F.col("to_tier"))
    )


def find_tier_change_candidates(raw_df: DataFrame) -> DataFrame:
    """Return a superset of the raw rows before and after each tier change, regardless of which files are current.

    Few holdings change tier on a given day. They are found using bitmasks of the days each holding spends in each tier,
    so only a short hash and those bitmasks are shuffled. Hash collisions only add false positives.
    """
    day = F.col("anomesdia")
    base_date = F.date_sub("_span", 1)
    n_holdings = raw_df.groupBy(day).count().agg(F.max("count")).first()[0] or 0
    if n_holdings > HOLDINGS_PER_SLOT * get_max_filter_slots(raw_df.sparkSession):
        return raw_df
    hashed_df = raw_df.withColumn(
        "_holding", F.shiftrightunsigned(F.xxhash64("indice", "codigo"), 24)
    )
    # Also include a span's last day in the next span, whose first day is compared against it.
    current_span = span_start(day)
    next_day_span = span_start(F.date_add(day, 1))
    spans = F.when(current_span == next_day_span, F.array(current_span)).otherwise(
        F.array(current_span, next_day_span)
    )
    tier_masks_df = (
        hashed_df.select(
            "_holding",
            day,
            size_tier(F.col("part_pct")).alias("tier"),
            F.explode(spans).alias("_span"),
        )
        .groupBy("_holding", "_span")
        .agg(
            *(
                F.bit_or(
                    F.when(F.col("tier") == tier, day_bit(day, base_date)).otherwise(0)
                ).alias(tier)
                for tier in TIER_UPPER_BOUNDS
            )
        )
    )
    transition_masks = [
        F.shiftleft(from_tier, 1).bitwiseAND(F.col(to_tier))
        for from_tier, to_tier in permutations(TIER_UPPER_BOUNDS, 2)
    ]
    change_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), transition_masks)
    candidate_days = bitmask_to_days(
        change_mask.bitwiseOR(F.shiftrightunsigned(change_mask, 1)), base_date
    )
    candidate_keys_df = tier_masks_df.filter(change_mask != 0).select(
        "_holding", F.explode(candidate_days).alias("anomesdia")
    )
    return prefilter_by_key_and_day(hashed_df, candidate_keys_df, "_holding").drop(
        "_holding"
    )


def build_tier_alerts_job(source: RawStreamSource, folder: str) -> StreamJob:
    """Sync ``folder/alerts`` with `detect_tier_changes`, retracting alerts invalidated by reruns or late files."""
    alerts_table = FolderTable(
        source.files.sparkSession, f"{folder}/alerts", ALERTS_SCHEMA, bucketed=True
    )

    def update_alerts(backlog: Backlog, raw_df: DataFrame) -> None:
        candidates_df = backlog.inputs(
            materialize(find_tier_change_candidates(backlog.candidates(raw_df)))
        )
        alerts_table.replace_groups(
            detect_tier_changes(refine(candidates_df)).filter(is_due()),
            INDEX_DAY_KEY,
            scope=backlog.due,
        )

    return StreamJob(
        alerts_table.spark,
        [_build_refinement_writer(source, folder, update_alerts)],
        alerts_table.read,
    )


def current_portfolios(files: DataFrame, folder: str) -> StreamJob:
    """Maintain the rows of each index's current file in the serving table ``folder/portfolios``.

    Stored rows record their source file, so they can be ranked against each batch without reading the history.
    This also merges a file whose rows span several batches. Only buckets with new rows are rewritten.
    """
    path = f"{folder}/portfolios"
    serving_table = FolderTable(
        files.sparkSession, path, SERVING_SCHEMA, by_index(files.sparkSession, path)
    )

    def read_existing(buckets: list[int]) -> DataFrame:
        raw_names = {published: name for name, published in PUBLISHED_NAMES.items()}
        return (
            serving_table.read(buckets)
            .withColumnsRenamed(raw_names)
            .drop("nivel_participacao")
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df, incoming_metrics = materialize_with_metrics(
            get_current_portfolios(batch_df), buckets=serving_table.partitioning.values
        )
        existing_df = read_existing(incoming_metrics.buckets)
        existing_sort_keys_df = existing_df.groupBy("indice").agg(
            F.min(current_file_sort_key()).alias("standing")
        )
        is_current = F.coalesce(
            current_file_sort_key() <= F.col("standing"), F.lit(True)
        )
        latest_df = (
            lookup_join(incoming_df, existing_sort_keys_df, ["indice"], "left")
            .filter(is_current)
            .drop("standing")
        )
        unmatched_df = latest_df.join(existing_df, [*FILE_KEY, "codigo"], "left_anti")
        inserts_df, insert_metrics = materialize_with_metrics(
            unmatched_df, buckets=serving_table.partitioning.values
        )
        if insert_metrics.buckets:
            current_df = get_current_portfolios(
                read_existing(insert_metrics.buckets).unionByName(inserts_df)
            ).withColumnsRenamed(PUBLISHED_NAMES)
            tiered_df = current_df.dropDuplicates(HOLDING_KEY).withColumn(
                "nivel_participacao", size_tier(F.col("part_pct"))
            )
            serving_table.replace_partitions(tiered_df)

    return StreamJob(
        files.sparkSession,
        [for_each_batch(files, merge_batch, f"{folder}/checkpoint")],
        serving_table.read,
    )
