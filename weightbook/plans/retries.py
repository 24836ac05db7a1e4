"""Collect pages with retries. Each attempt for an index-day resumes at the page where the previous one failed."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.audits.extraction import build_retry_plan
from weightbook.functions.addresses import SERVICE_URL
from weightbook.functions.dates import timestamp_ntz_lit
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.operators.pages import (
    PAGE_KEY,
    clean_items,
    with_run_date,
    decode_pages,
    is_valid_page,
    deduplicate_items,
    explode_page_items,
)
from weightbook.operators.running import with_running_sums
from weightbook.plans.extract import get_run_table, start_runs
from weightbook.schemas import EXTRACTED_SCHEMA, FEEDS_SCHEMA, INDEX_DAY_KEY
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.sinks.folders import FolderTable, by_month, upsert_table
from weightbook.sources import paged

# A snapshot is treated as the file of its last attempt, ``run_id``. ``read_by`` is the attempt that fetched the row's page.
ASSEMBLED_SCHEMA = (
    f"{EXTRACTED_SCHEMA}, read_by bigint, page int, n_attempts int, complete boolean"
)


def get_assembled_table(spark: SparkSession, output_dir: str) -> FolderTable:
    """Return the table of one snapshot per index-day, partitioned by day. It can be read like any raw history."""
    return FolderTable(spark, f"{output_dir}/raw", ASSEMBLED_SCHEMA, bucketed=True)


def collect_with_retry(
    runs: DataFrame,
    fetch: paged.Fetcher,
    pages_path: str,
    output_dir: str,
    feeds: DataFrame | None = None,
    service_url: str = SERVICE_URL,
) -> DataFrame:
    """Fetch all pages of each index-day, using its ``runs`` as attempts, and upsert the snapshot into ``output_dir/raw``.

    There is no page limit. Every response is stored in ``pages_path`` and is never requested again, so a restart
    or a later attempt fetches only the missing pages. ``feeds`` overrides the default request parameters.
    Returns the index-days that are still incomplete, as stored in ``output_dir/incomplete``.
    """
    spark = runs.sparkSession
    request_params = (
        spark.createDataFrame([], FEEDS_SCHEMA) if feeds is None else feeds
    ).drop("max_pages")
    numbered_runs = with_running_sums(
        with_run_date(runs),
        INDEX_DAY_KEY,
        ["started_at", "run_id"],
        n_attempts=F.lit(1),
    )
    attempts, metrics = materialize_with_metrics(
        lookup_join(numbered_runs, request_params, ["indice"], "left"),
        days=F.collect_set("anomesdia"),
    )
    pages = paged.open_page_table(spark, pages_path)
    executed = build_lookup(
        _run_attempts(
            attempts,
            paged.PageCollector(
                pages, fetch, metrics.days, service_url, retry_failed=False
            ),
        )
    )

    outcomes = executed.rows.filter("is_last").select(
        *INDEX_DAY_KEY,
        "run_id",
        "started_at",
        F.col("n_attempts").cast("int"),
        F.col("next_page").alias("resume_page"),
        F.col("is_end").alias("complete"),
    )
    attempt_pages = lookup_join(
        pages.read(metrics.days).filter(is_valid_page()),
        executed,
        ["run_id", *INDEX_DAY_KEY],
        spread_by="page",
    )
    fetched_pages = attempt_pages.filter("page >= first_page AND page < next_page")
    items = clean_items(
        explode_page_items(
            decode_pages(
                fetched_pages.select(*PAGE_KEY, *INDEX_DAY_KEY, "status", "body")
            )
        )
    )
    rows = deduplicate_items(items, INDEX_DAY_KEY).withColumnRenamed(
        "run_id", "read_by"
    )
    snapshots = lookup_join(rows, outcomes, INDEX_DAY_KEY, spread_by="codigo")
    get_assembled_table(spark, output_dir).upsert(
        snapshots, INDEX_DAY_KEY, known_keys=outcomes.filter("resume_page > 1")
    )

    incomplete = (
        outcomes.filter(~F.col("complete"))
        .withColumn("has_rows", F.col("resume_page") > 1)
        .drop("complete")
    )
    return upsert_table(
        incomplete,
        f"{output_dir}/incomplete",
        INDEX_DAY_KEY,
        by_month(),
        scope=outcomes,
    )


def execute_retry_plan(
    feeds: DataFrame,
    lake: str,
    fetch: paged.Fetcher,
    service_url: str,
    now: dt.datetime,
) -> DataFrame:
    """Start a run for each of ``feeds`` in today's `build_retry_plan` and return the `paged.collect_pages` result.

    A retry copies the pages fetched by the previous run and requests only the rest. Other jobs treat it as a
    regular run, and the latest of its day. Earlier days cannot be retried because the service only serves today's data.
    """
    spark, today = feeds.sparkSession, now.date()
    pages = paged.open_page_table(spark, f"{lake}/pages")
    started_at = F.col("started_at")
    previous_runs = (
        get_run_table(spark, lake)
        .read()
        .filter(
            (started_at.cast("date") == today) & (started_at < timestamp_ntz_lit(now))
        )
    )
    plan = materialize(
        build_retry_plan(
            previous_runs, pages.read([today]).select(*PAGE_KEY, "status", "body")
        )
    )
    retry_runs = start_runs(feeds.join(plan, "indice", "left_semi"), lake, now)
    run_mapping = plan.join(retry_runs, "indice").select(
        "last_run_id", "run_id", "resume_page"
    )
    previous_pages = lookup_join(
        pages.read([today]).withColumnRenamed("run_id", "last_run_id"),
        run_mapping,
        ["last_run_id"],
    )
    pages.append_missing(
        previous_pages.filter(F.col("page") < F.col("resume_page")), PAGE_KEY
    )
    return paged.collect_pages(feeds, retry_runs, fetch, pages.path, service_url)


def _run_attempts(attempts: DataFrame, collector: paged.PageCollector) -> DataFrame:
    """Run the first attempt for every index-day, then the second for those still incomplete, and so on.

    Returns the executed attempts, each with the page range it fetched and an ``is_last`` flag.
    """
    is_last = F.col("is_end") | (F.col("n_attempts") == F.col("n_attempts_total"))
    attempts = attempts.withColumn("max_pages", F.lit(None).cast("int"))
    executed = []
    pending = attempts.filter("n_attempts = 1").withColumn("first_page", F.lit(1))
    while True:
        executed.append(
            collector.read_on(
                pending.withColumn("next_page", F.col("first_page"))
            ).withColumn("is_last", is_last)
        )
        retry_columns = (F.col("n_attempts") + 1).alias("n_attempts"), F.col(
            "next_page"
        ).alias("first_page")
        retries = build_lookup(
            executed[-1].filter(~is_last).select(*INDEX_DAY_KEY, *retry_columns)
        )
        if retries.is_empty:
            return reduce(DataFrame.unionByName, executed)
        pending = attempts.join(retries.hinted, [*INDEX_DAY_KEY, "n_attempts"])
