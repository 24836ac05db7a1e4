"""Streaming extract job that handles out-of-order, late and duplicate page responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.operators.joins import lookup_join
from weightbook.operators.pages import (
    ITEM_SCHEMA,
    PAGE_KEY,
    clean_items,
    with_run_date,
    decode_responses,
    is_valid_page,
    deduplicate_items,
    get_pages_before_stop,
    explode_page_items,
)
from weightbook.plans.extract import EXTRACTED_KEY, get_raw_table
from weightbook.schemas import RUNS_SCHEMA
from weightbook.scratch import materialize_with_metrics
from weightbook.sinks.folders import FolderTable, by_bucket, by_month
from weightbook.streaming.job import StreamJob, for_each_batch

DECODED_PAGE_SCHEMA = (
    f"run_id bigint, page int, outcome string, items array<{ITEM_SCHEMA}>"
)
VALID_PAGES_SCHEMA = (
    f"{DECODED_PAGE_SCHEMA}, indice string, anomesdia date, started_at timestamp_ntz"
)


def extract_pages(responses: DataFrame, runs: DataFrame, folder: str) -> StreamJob:
    """Append a page's items to ``folder/raw`` once it and all earlier pages of its run have arrived and are valid.

    Valid pages are decoded and staged in ``folder/pages``. A batch only emits from its lowest page in each run onwards.
    Previously emitted rows always come earlier in their run, so they take precedence over later duplicates.

    ``runs`` may also be a stream. Pages from an unknown run are buffered in ``folder/parked``
    until the run arrives, or until the job is restarted with a runs table that contains it.
    """
    spark = responses.sparkSession
    pages_table = FolderTable(spark, f"{folder}/pages", VALID_PAGES_SCHEMA)
    raw_table = get_raw_table(spark, folder)
    buffer_table = FolderTable(
        spark, f"{folder}/parked", DECODED_PAGE_SCHEMA, by_bucket(column="run_id")
    )
    runs_table = FolderTable(
        spark, f"{folder}/runs", RUNS_SCHEMA, by_month("started_at")
    )

    def ingest_pages(valid_df: DataFrame) -> None:
        days = pages_table.append(valid_df)
        min_page_df = valid_df.groupBy("run_id").agg(F.min("page").alias("lowest_new"))
        ready_df = get_pages_before_stop(
            lookup_join(
                pages_table.read(days), min_page_df, ["run_id"], spread_by="page"
            )
        )
        # Deduplication also repartitions a long run's pages, which may all be in a single file.
        items_df = explode_page_items(
            ready_df.filter(F.col("page") >= F.col("lowest_new")).dropDuplicates(
                PAGE_KEY
            )
        )
        raw_table.append_missing(
            deduplicate_items(clean_items(items_df)), EXTRACTED_KEY
        )

    def flush_buffered_pages(known_runs_df: DataFrame) -> None:
        if buffer_table.holds():
            joined_df = lookup_join(
                buffer_table.read(),
                with_run_date(known_runs_df),
                ["run_id"],
                spread_by="page",
            )
            matched_df, metrics = materialize_with_metrics(
                joined_df, n_pages=F.count("*")
            )
            if metrics.n_pages:
                ingest_pages(matched_df)
                buffer_table.replace_groups(
                    matched_df.filter(F.lit(False)), ["run_id"], scope=matched_df
                )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        known_runs_df = runs
        is_unknown_run = F.col("indice").isNull()
        if runs.isStreaming:
            new_runs_df = (
                batch_df.filter(F.col("page").isNull()).select(*runs.columns).distinct()
            )
            runs_table.append_missing(new_runs_df, ["run_id"])
            flush_buffered_pages(new_runs_df)
            known_runs_df = runs_table.read()
            batch_df = batch_df.filter(F.col("page").isNotNull()).select(
                *responses.columns
            )
        joined_df = lookup_join(
            batch_df.dropDuplicates(PAGE_KEY),
            with_run_date(known_runs_df),
            ["run_id"],
            "left",
            spread_by="page",
        )
        valid_df, metrics = materialize_with_metrics(
            decode_responses(joined_df).filter(is_valid_page()),
            n_unknown=F.count_if(is_unknown_run),
        )
        if metrics.n_unknown:
            buffer_table.append(valid_df.filter(is_unknown_run))
        ingest_pages(valid_df.filter(~is_unknown_run))

    if runs.isStreaming:
        combined_df = responses.unionByName(runs, allowMissingColumns=True)
        return StreamJob(
            spark,
            [for_each_batch(combined_df, process_batch, f"{folder}/checkpoint")],
            raw_table.read,
        )
    writer = for_each_batch(responses, process_batch, f"{folder}/checkpoint")
    return StreamJob(
        spark, [writer], raw_table.read, prepare=lambda: flush_buffered_pages(runs)
    )
