"""Transform the portfolio service's paginated JSON responses into cleaned, deduplicated snapshot rows.

A run reads pages 1, 2, ... and stops at the first missing, failed or empty page. This module applies that
rule to a whole table of responses at once, without collecting a run's pages or items in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.cleaning import clean_number, clean_percentage, clean_text
from weightbook.functions.documents import (
    parse_array_field,
    quote_numbers,
    inline_struct,
)
from weightbook.operators.joins import Lookup, build_lookup, lookup_join
from weightbook.scratch import materialize

# Item field names in the service's response: code, company, share type, quantity and weight.
ITEM_KEYS = ("cod", "asset", "type", "theoricalQty", "part")
ITEM_SCHEMA = "struct<" + ", ".join(f"{key}: string" for key in ITEM_KEYS) + ">"

PAGE_KEY = ["run_id", "page"]
HTTP_OK = 200


def is_valid_page() -> Column:
    """Return a predicate matching decoded pages that were fetched successfully and contain items."""
    return F.col("outcome") == "ok"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's ``body``, replacing it with ``items``, ``n_items`` and ``outcome``.

    The outcome is ``no_response``, ``http_error``, ``bad_body`` (not a JSON object), ``empty`` or ``ok``.
    """
    body = F.when(F.col("status") == HTTP_OK, quote_numbers(F.col("body"), ITEM_KEYS))
    n_items = F.coalesce(F.array_size("elements"), F.lit(0))
    outcome = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != HTTP_OK, "http_error")
        .when(~F.col("is_object"), "bad_body")
        .when(n_items == 0, "empty")
        .otherwise("ok")
    )
    return (
        responses.select(
            "*", inline_struct(parse_array_field(body, "results", ITEM_SCHEMA))
        )
        .withColumns({"outcome": outcome, "n_items": n_items})
        .withColumnRenamed("elements", "items")
        .drop("body", "is_object")
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by run and page, then decode them.

    Parsing a body costs several times more than shuffling it, so duplicates are dropped first. The shuffle
    also distributes parsing across all tasks, even if the input is a few highly compressed files.
    """
    return decode_responses(responses.dropDuplicates(PAGE_KEY))


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find each run's ``stop_page``, its first missing or invalid page, from the decoded pages.

    The stop page is either page 1 or follows a valid page, so it is the lowest such candidate that is not valid.
    """

    def make_marker(page: Column, is_valid: bool) -> Column:
        return F.struct(page.alias("page"), F.lit(is_valid).alias("good"))

    page = F.col("page")
    first_page_marker = make_marker(F.lit(1), False)
    markers = F.when(
        is_valid_page() & (page >= 1),
        F.array(
            first_page_marker, make_marker(page, True), make_marker(page + 1, False)
        ),
    )
    return (
        pages.select("run_id", F.inline(markers.otherwise(F.array(first_page_marker))))
        .groupBy(*PAGE_KEY)
        .agg(F.bool_or("good").alias("good"))
        .filter(~F.col("good"))
        .groupBy("run_id")
        .agg(F.min("page").alias("stop_page"))
    )


def get_pages_before_stop(pages: DataFrame) -> DataFrame:
    """Return the decoded pages that precede their run's stop page. ``pages`` is read twice."""
    with_stop_page = lookup_join(
        pages, find_stop_pages(pages), ["run_id"], spread_by="page"
    )
    return with_stop_page.filter(F.col("page").between(1, F.col("stop_page") - 1)).drop(
        "stop_page"
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item, with its position ``pos`` on the page and its fields as raw strings."""
    exploded = pages.select("*", F.posexplode("items").alias("pos", "item"))
    return exploded.select("*", "item.*").drop("items", "item", "outcome", "n_items")


def get_items_before_stop(responses: DataFrame) -> DataFrame:
    """Return the items from the pages that precede each run's stop page."""
    pages = materialize(decode_pages(responses).select(*PAGE_KEY, "outcome", "items"))
    return explode_page_items(get_pages_before_stop(pages))


def clean_items(items: DataFrame, strip_percent: bool = True) -> DataFrame:
    """Replace the items' string fields with typed raw columns. Unparseable numbers become 0."""
    return items.withColumns(
        {
            "codigo": clean_text(F.col("cod")),
            "acao": clean_text(F.col("asset")),
            "tipo": clean_text(F.col("type")),
            "qtde_teorica": clean_number(F.col("theoricalQty")),
            "part_pct": clean_percentage(F.col("part"), strip_percent),
        }
    ).drop(*ITEM_KEYS)


def deduplicate_items(
    items: DataFrame, partition_columns: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Keep the first item, by page and position, for each cleaned code within ``partition_columns``.

    Spark also applies the one-row limit before the shuffle, so a heavily duplicated code does not cause skew.
    """
    dedup_window = Window.partitionBy(*partition_columns, "codigo").orderBy(
        "page", "pos"
    )
    return (
        items.withColumn("_nth", F.row_number().over(dedup_window))
        .filter(F.col("_nth") == 1)
        .drop("_nth")
    )


def with_run_date(runs: DataFrame) -> DataFrame:
    """Add ``anomesdia``, the run's start date, which applies even if the run crosses midnight."""
    return runs.withColumn("anomesdia", F.col("started_at").cast("date"))


def build_run_lookup(runs: DataFrame) -> Lookup:
    """Build a lookup of runs, with the dates and id range needed by `prune_responses`."""
    return build_lookup(
        with_run_date(runs),
        days=F.collect_set("anomesdia"),
        lowest=F.min("run_id"),
        highest=F.max("run_id"),
    )


def prune_responses(responses: DataFrame, runs: Lookup) -> DataFrame:
    """Filter responses so that the scan skips files that cannot contain the runs from `build_run_lookup`.

    Filters on the run id range and, if the responses are partitioned by run date, on ``anomesdia``.
    """
    if "anomesdia" in responses.columns:
        responses = responses.filter(F.col("anomesdia").isin(runs.figures.days)).drop(
            "anomesdia"
        )
    return responses.filter(
        F.col("run_id").between(runs.figures.lowest, runs.figures.highest)
    )


def extract(
    runs: DataFrame, responses: DataFrame, strip_percent: bool = True
) -> DataFrame:
    """Extract each run's snapshot: its cleaned, deduplicated items with the run's index and date."""
    return extract_with_stops(build_run_lookup(runs), responses, strip_percent)[0]


def extract_with_stops(
    runs: Lookup, responses: DataFrame, strip_percent: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `extract`, and the runs with their ``stop_page``, its outcome and its fetch time.

    If ``runs`` can be broadcast, responses from other runs are dropped before parsing, as this needs no shuffle.
    """
    responses = prune_responses(responses, runs)
    if runs.fits:
        responses = responses.join(runs.hinted, "run_id", "left_semi")
    pages = materialize(
        decode_pages(responses).select(*PAGE_KEY, "fetched_at", "outcome", "items")
    )
    stop_pages = build_lookup(find_stop_pages(pages))
    with_stop_page = lookup_join(pages, stop_pages, ["run_id"], spread_by="page")
    page = F.col("page")
    stop_page = F.col("stop_page")

    items = explode_page_items(
        with_stop_page.filter(page.between(1, stop_page - 1)).drop(
            "stop_page", "fetched_at"
        )
    )
    snapshot_rows = deduplicate_items(clean_items(items, strip_percent)).drop(
        "page", "pos"
    )
    stop_details = pages.select(*PAGE_KEY, "outcome", "fetched_at").toDF(
        "run_id", "stop_page", "stop_reason", "stopped_at"
    )
    run_stops = runs.rows.join(stop_pages.hinted, "run_id", "left").fillna(
        1, ["stop_page"]
    )
    return (
        lookup_join(snapshot_rows, runs, ["run_id"], spread_by="codigo"),
        run_stops.join(stop_details, ["run_id", "stop_page"], "left").fillna(
            "no_response", ["stop_reason"]
        ),
    )
