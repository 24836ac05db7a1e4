"""Distributed source for the paginated portfolio service, mapping a DataFrame of requests to their responses."""

import datetime as dt
from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.functions.addresses import SERVICE_URL, build_page_url
from weightbook.functions.dates import timestamp_ntz_lit
from weightbook.operators.joins import build_lookup, lookup_join
from weightbook.operators.pages import (
    PAGE_KEY,
    with_run_date,
    decode_responses,
    is_valid_page,
)
from weightbook.schemas import INDEX_DAY_KEY, RESPONSES_SCHEMA
from weightbook.scratch import materialize, materialize_with_metrics
from weightbook.settings import SHUFFLE_PARTITIONS
from weightbook.sinks.folders import FolderTable
from weightbook.sources import transport

cloudpickle.register_pickle_by_value(transport)

FETCH_RESULTS_SCHEMA = f"{RESPONSES_SCHEMA}, error string"
STORED_PAGES_SCHEMA = f"{FETCH_RESULTS_SCHEMA}, indice string, anomesdia date, outcome string, n_items int, is_end boolean"
# Number of consecutive pages of a run fetched by one task, and the factor by which each batch grows.
PAGES_PER_CHUNK = 32
BATCH_GROWTH_FACTOR = 8

# Takes requests (``run_id``, ``indice``, ``page``, ``url``) and returns responses matching `FETCH_RESULTS_SCHEMA`.
Fetcher = Callable[[DataFrame], DataFrame]


def create_runs(feeds_df: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Create one run per feed. IDs are hashed from the index and start time, so they are stable across restarts."""
    start_ts = timestamp_ntz_lit(started_at)
    run_id = F.shiftrightunsigned(F.xxhash64("indice", start_ts), 1)
    return feeds_df.select(
        run_id.alias("run_id"), "indice", start_ts.alias("started_at")
    )


def build_page_requests(
    feeds_df: DataFrame, service_url: str = SERVICE_URL
) -> DataFrame:
    """Explode each feed into one row per page up to ``max_pages``, replacing its parameters with ``page`` and ``url``.

    Pages start at 1, or at ``next_page`` if that column exists.
    """
    url = build_page_url(
        F.col("indice"),
        F.col("page"),
        F.col("lang"),
        F.col("page_size"),
        F.col("segment"),
        service_url,
    )
    start_page = F.col("next_page") if "next_page" in feeds_df.columns else F.lit(1)
    chunk_end = F.least(F.col("_first") + (PAGES_PER_CHUNK - 1), F.col("max_pages"))
    return (
        feeds_df.filter(F.col("max_pages") >= start_page)
        .withColumn(
            "_first",
            F.explode(F.sequence(start_page, "max_pages", F.lit(PAGES_PER_CHUNK))),
        )
        # Repartition by chunk before exploding to pages, so a very long feed is spread across tasks.
        .repartition("indice", "_first")
        .withColumn("page", F.explode(F.sequence("_first", chunk_end)))
        .withColumn("url", url)
        .drop("lang", "segment", "page_size", "next_page", "max_pages", "_first")
    )


def open_page_table(spark: SparkSession, path: str) -> FolderTable:
    """Open the response table, partitioned by run date. ``is_end`` marks an empty items array after the first page."""
    return FolderTable(spark, path, STORED_PAGES_SCHEMA, bucketed=True)


class PageCollector:
    """Fetches the pages missing from ``table`` for runs on the given ``days``, and stores the responses.

    With ``retry_failed``, previously failed pages are fetched again and their stored responses are replaced.
    """

    def __init__(
        self,
        table: FolderTable,
        fetch: Fetcher,
        days: Collection[dt.date],
        service_url: str,
        retry_failed: bool,
    ) -> None:
        self._table = table
        self._fetch = fetch
        self._days = days
        self._service_url = service_url
        self._retry_failed = retry_failed

    def read_all(self, feeds_df: DataFrame) -> None:
        """Fetch every page up to ``max_pages``, continuing past failed or empty pages.

        ``feeds_df`` holds the runs, with their run dates, joined to their feeds.
        """
        self._store(self._fetch_missing(feeds_df))

    def read_on(self, feeds_df: DataFrame) -> DataFrame:
        """Fetch each run's pages from ``next_page`` through the first failed or empty page, or through ``max_pages``.

        A null ``max_pages`` means no limit. Most runs end within their first chunk, which one task fetches in order.
        The rest continue in exponentially growing batches of chunks fetched in parallel, so a very large index is
        not bottlenecked on one task. Each batch is stored before the next starts. Returns ``feeds_df`` with
        ``next_page`` advanced to where each run stopped, and ``is_end`` set if that page marks the end of the data.
        """
        stop = F.col("stop")
        n_pages_read = F.col("next_page") - 1
        chunk_offset = n_pages_read - n_pages_read % PAGES_PER_CHUNK
        finished_dfs = []
        pages_per_batch = PAGES_PER_CHUNK
        n_active = None
        while n_active != 0:
            feeds_df = feeds_df.withColumn(
                "wave_end", F.least(chunk_offset + pages_per_batch, "max_pages")
            )
            progress_df = feeds_df.join(
                self._read_wave(feeds_df), "run_id", "left"
            ).withColumns(
                {
                    "goes_on": stop.isNull()
                    & ~F.col("wave_end").eqNullSafe(F.col("max_pages")),
                    "next_page": F.coalesce(stop["page"], F.col("wave_end") + 1),
                    "is_end": F.coalesce(stop["is_end"], F.lit(False)),
                }
            )
            progress_df, (n_active,) = materialize_with_metrics(
                progress_df.drop("stop", "wave_end"), n_going=F.count_if("goes_on")
            )
            finished_dfs.append(progress_df.filter(~F.col("goes_on")).drop("goes_on"))
            feeds_df = progress_df.filter("goes_on").drop("is_end")
            pages_per_batch = pages_per_batch * BATCH_GROWTH_FACTOR
        return reduce(DataFrame.unionByName, finished_dfs)

    def _read_wave(self, feeds_df: DataFrame) -> DataFrame:
        """Fetch one batch, through ``wave_end``. Return each run's first failed or empty page, if any, as ``stop``."""

        def find_stop_pages(pages_df: DataFrame) -> DataFrame:
            return (
                pages_df.filter(~is_valid_page())
                .groupBy("run_id")
                .agg(F.min(F.struct("page", "is_end")).alias("stop"))
            )

        stored_df = lookup_join(self._settled(), feeds_df, ["run_id"]).filter(
            "page BETWEEN next_page AND wave_end"
        )
        stored_stops_df = find_stop_pages(stored_df)
        page_ranges_df = feeds_df.join(stored_stops_df, "run_id", "left").withColumn(
            "max_pages", F.least("wave_end", "stop.page")
        )
        responses_df = self._fetch_missing(page_ranges_df)
        stops_lookup = build_lookup(
            stored_stops_df.union(find_stop_pages(responses_df))
            .groupBy("run_id")
            .agg(F.min("stop").alias("stop"))
        )
        # Discard pages past the stop page, which parallel tasks fetched without knowing the run had stopped.
        is_in_range = F.coalesce(F.col("page") <= F.col("stop.page"), F.lit(True))
        self._store(
            lookup_join(
                responses_df, stops_lookup, ["run_id"], "left", spread_by="page"
            ).filter(is_in_range)
        )
        return stops_lookup.hinted

    def _settled(self) -> DataFrame:
        stored_df = self._table.read(self._days).select(*PAGE_KEY, "outcome", "is_end")
        return (
            stored_df.filter(F.col("outcome").isin("ok", "empty"))
            if self._retry_failed
            else stored_df
        )

    def _fetch_missing(self, feeds_df: DataFrame) -> DataFrame:
        runs_lookup = build_lookup(
            feeds_df.select(
                "run_id",
                *INDEX_DAY_KEY,
                "lang",
                "segment",
                "page_size",
                "next_page",
                "max_pages",
            )
        )
        responses_df = self._fetch(
            build_page_requests(runs_lookup.rows, self._service_url).join(
                self._settled(), PAGE_KEY, "left_anti"
            )
        )
        decoded_df = decode_responses(
            responses_df.withColumn("text", F.col("body"))
        ).withColumnRenamed("text", "body")
        is_end = (
            (F.col("outcome") == "empty")
            & F.col("items").isNotNull()
            & (F.col("page") > 1)
        )
        pages_df = lookup_join(
            decoded_df.withColumn("is_end", is_end),
            runs_lookup,
            ["run_id"],
            spread_by="page",
        )
        return materialize(pages_df.select(*self._table.schema.names))

    def _store(self, responses_df: DataFrame) -> None:
        is_restart = self._retry_failed and self._table.holds(self._days)
        if (
            is_restart
            and not self._table.read(self._days)
            .join(responses_df, PAGE_KEY, "left_semi")
            .isEmpty()
        ):
            self._table.upsert(responses_df, PAGE_KEY, known_keys=responses_df)
        else:
            self._table.append(responses_df)


def collect_pages(
    feeds_df: DataFrame,
    runs_df: DataFrame,
    fetch: Fetcher,
    pages_path: str,
    service_url: str = SERVICE_URL,
    all_pages: bool = False,
) -> DataFrame:
    """Fetch the pages of every run whose index has a feed, and store the responses for the extract job.

    A run stops after its first failed or empty page or, with ``all_pages``, continues through its feed's ``max_pages``.
    Failed pages are stored as regular rows. A restart fetches only missing or failed pages.
    Returns the ``status``, ``outcome`` and ``n_items`` of each stored page of these runs. ``truncated`` marks
    a valid page at which the run hit its ``max_pages`` limit.
    """
    runs_lookup = build_lookup(
        with_run_date(runs_df).select("run_id", *INDEX_DAY_KEY),
        days=F.collect_set("anomesdia"),
    )
    run_feeds_lookup = build_lookup(
        lookup_join(runs_lookup.rows, feeds_df, ["indice"]).withColumn(
            "next_page", F.lit(1)
        )
    )
    page_table = open_page_table(runs_df.sparkSession, pages_path)
    collector = PageCollector(
        page_table, fetch, runs_lookup.figures.days, service_url, retry_failed=True
    )
    (collector.read_all if all_pages else collector.read_on)(run_feeds_lookup.rows)
    stored_df = lookup_join(
        page_table.read(runs_lookup.figures.days),
        run_feeds_lookup,
        ["run_id", *INDEX_DAY_KEY],
        spread_by="page",
    )
    is_truncated = is_valid_page() & F.col("page").eqNullSafe(F.col("max_pages"))
    return stored_df.select(
        *PAGE_KEY,
        "indice",
        "status",
        "outcome",
        "n_items",
        is_truncated.alias("truncated"),
    )


def fetch_from_log(requests_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Replay logged responses. A request with no logged response gets a null status."""
    results_df = requests_df.select(*PAGE_KEY).join(
        responses.dropDuplicates(PAGE_KEY), PAGE_KEY, "left"
    )
    return results_df.withColumn(
        "error", F.when(F.col("fetched_at").isNull(), "no response was logged")
    )


def fetch_all(
    requests_df: DataFrame, get: transport.HttpGetter = transport.http_get
) -> DataFrame:
    """Send every request with ``get``, regardless of the outcome of earlier pages."""
    return _fetch(requests_df, get, stop_early=False)


def fetch_until_end(
    requests_df: DataFrame, get: transport.HttpGetter = transport.http_get
) -> DataFrame:
    """Send requests with ``get``. After a failed or empty page, a task skips its remaining pages of that run."""
    return _fetch(requests_df, get, stop_early=True)


def _fetch(
    requests_df: DataFrame, get: transport.HttpGetter, stop_early: bool
) -> DataFrame:
    """Send requests and eagerly materialize the responses, so no downstream step or retry calls the service again."""
    chunk_id = F.floor((F.col("page") - 1) / PAGES_PER_CHUNK)
    partitioned_df = requests_df.repartition(
        SHUFFLE_PARTITIONS.of(requests_df.sparkSession), "run_id", chunk_id
    )
    send_requests = partial(transport.answer_requests, get=get, stop_early=stop_early)
    return materialize(
        partitioned_df.sortWithinPartitions(*PAGE_KEY).mapInArrow(
            send_requests, FETCH_RESULTS_SCHEMA
        )
    )
