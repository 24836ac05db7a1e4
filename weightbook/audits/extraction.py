"""Audits of the extract job, which by design coerces invalid numbers to 0 and stops paginating at a failed page."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.functions.cleaning import clean_text, parse_number, parse_percentage
from weightbook.functions.documents import parse_array_field, inline_struct
from weightbook.operators.joins import lookup_join
from weightbook.operators.pages import (
    HTTP_OK,
    ITEM_KEYS,
    PAGE_KEY,
    with_run_date,
    decode_pages,
    get_items_before_stop,
    explode_page_items,
    find_stop_pages,
)
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize

# Maps Spark type names to JSON types. Numbers are omitted because Spark has several numeric types.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _summarize_run_stops(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run's stop page, stop reason and item counts before and after that page."""
    page = F.col("page")
    stop_page = F.col("stop_page")
    run_stats = pages.groupBy("run_id", "stop_page").agg(
        F.max(F.when(page == stop_page, F.col("outcome"))).alias("stop_reason"),
        F.sum(F.when(page.between(1, stop_page), F.col("n_items"))).alias("n_items"),
        F.sum(F.when(page > stop_page, F.col("n_items"))).alias("n_items_unread"),
        F.bool_or((page == stop_page) & F.col("has_array")).alias("saw_empty_array"),
    )
    no_response_defaults = {
        "stop_page": 1,
        "stop_reason": "no_response",
        "saw_empty_array": False,
    }
    return (
        with_run_date(runs)
        .join(run_stats, "run_id", "left")
        .fillna(no_response_defaults)
        .fillna(0, ["n_items", "n_items_unread"])
    )


def _get_page_outcomes(responses: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the decoded pages without their items, joined to their run's ``stop_page``."""
    has_array = F.col("items").isNotNull().alias("has_array")
    pages = materialize(
        decode_pages(responses).select(
            *PAGE_KEY, "outcome", "n_items", has_array, *extra_cols
        )
    )
    return lookup_join(pages, find_stop_pages(pages), ["run_id"], spread_by="page")


def compute_ingest_counts(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's stop reason and its counts of read items, deduplicated rows and unread items."""
    pages = _get_page_outcomes(responses, F.col("items.cod").alias("codes"))
    deduplicated_counts = (
        pages.filter(F.col("page").between(1, F.col("stop_page")))
        .select("run_id", F.explode("codes").alias("code"))
        .groupBy("run_id")
        .agg(F.count_distinct(clean_text(F.col("code"))).alias("n_rows"))
    )
    return (
        _summarize_run_stops(runs, pages)
        .join(deduplicated_counts, "run_id", "left")
        .fillna(0, ["n_rows"])
        .select(
            "run_id",
            *INDEX_DAY_KEY,
            "stop_page",
            "stop_reason",
            "n_items",
            "n_rows",
            "n_items_unread"
        )
        .withColumn("succeeded", F.col("n_items") > 0)
    )


def build_retry_plan(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the index-days with no complete run, along with the stop page of their latest run.

    A run is complete if it read at least one page, stopped at an empty array and has no valid page after that.
    """
    pages = _get_page_outcomes(responses)
    has_saved_data = F.col("stop_page") > 1
    latest_run = F.max(F.struct("started_at", "run_id", "stop_page"))
    return (
        _summarize_run_stops(runs, pages)
        .groupBy(*INDEX_DAY_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            latest_run["run_id"].alias("last_run_id"),
            latest_run["stop_page"].alias("resume_page"),
            F.bool_or(has_saved_data).alias("partial_saved"),
            F.bool_or(
                has_saved_data
                & F.col("saw_empty_array")
                & (F.col("n_items_unread") == 0)
            ).alias("complete"),
        )
        .filter(~F.col("complete"))
        .drop("complete")
    )


def find_parse_failures(responses: DataFrame) -> DataFrame:
    """Find unparseable quantities and weights (coerced to 0) on any valid page. Empty strings are not failures."""

    def build_failure_struct(
        field: str, parsed_value: Column, percent_only: Column
    ) -> Column:
        raw_value = F.col(field)
        failure = F.struct(
            F.lit(field).alias("field"),
            raw_value.alias("raw_value"),
            percent_only.alias("percent_only"),
        )
        return F.when(parsed_value.isNull() & ~raw_value.eqNullSafe(""), failure)

    weight = F.col("part")
    failures = F.array(
        build_failure_struct(
            "theoricalQty", parse_number(F.col("theoricalQty")), F.lit(False)
        ),
        build_failure_struct(
            "part",
            parse_percentage(weight, strip_percent=False),
            parse_percentage(weight).isNotNull(),
        ),
    )
    items = explode_page_items(decode_pages(responses))
    return items.select(*PAGE_KEY, "pos", F.inline(failures), "fetched_at").filter(
        F.col("field").isNotNull()
    )


def find_dropped_duplicates(responses: DataFrame) -> DataFrame:
    """Find items dropped by deduplication on code, flagging those whose quantity or weight differs from the first."""
    item = F.struct("page", "pos", F.struct("theoricalQty", "part").alias("numbers"))
    items = get_items_before_stop(responses).select(
        "run_id", clean_text(F.col("cod")).alias("codigo"), item.alias("item")
    )
    duplicate_codes = (
        items.groupBy("run_id", "codigo")
        .agg(F.min("item").alias("kept"), F.count("*").alias("n_items"))
        .filter(F.col("n_items") > 1)
    )
    return (
        lookup_join(items, duplicate_codes, ["run_id", "codigo"])
        .filter(F.col("item") != F.col("kept"))
        .select(
            "run_id",
            "item.page",
            "item.pos",
            "codigo",
            F.col("kept.page").alias("kept_page"),
            F.col("kept.pos").alias("kept_pos"),
            (F.col("item.numbers") != F.col("kept.numbers")).alias("conflicting"),
        )
    )


def _json_type(value: Column) -> Column:
    spark_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(
        F.create_map(*map(F.lit, chain(*JSON_TYPES.items())))[spark_type],
        F.lit("number"),
    )


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile item keys and their JSON types per fetch day, including keys the extract job does not expect.

    Each item is first reduced to its schema. A run has few distinct schemas, so they are counted before exploding.
    """
    body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    item_schema = F.col("shape")
    schema_counts = materialize(
        responses.dropDuplicates(PAGE_KEY)
        .select(
            "run_id",
            "fetched_at",
            inline_struct(parse_array_field(body, "results", "map<string, variant>")),
        )
        .select(
            "run_id",
            F.col("fetched_at").cast("date").alias("fetch_day"),
            F.explode("elements").alias("item"),
        )
        .filter(F.col("item").isNotNull())
        .withColumn(
            "shape",
            F.to_json(F.transform_values("item", lambda _, value: _json_type(value))),
        )
        .groupBy("fetch_day", "run_id", "shape")
        .count()
    )
    keys = F.map_keys(item_schema)
    # If an item has duplicate keys, the extract job uses the last value.
    is_last_occurrence = F.array_position(F.reverse(keys), F.col("field")) == F.size(
        keys
    ) - F.col("nth")
    daily_totals = schema_counts.groupBy("fetch_day").agg(
        F.sum("count").alias("day_items")
    )
    return (
        schema_counts.withColumn(
            "shape", F.from_json(item_schema, "map<string, string>")
        )
        .select("*", F.posexplode(item_schema).alias("nth", "field", "json_type"))
        .filter(is_last_occurrence)
        .groupBy("fetch_day", "field", "json_type")
        .agg(
            F.sum("count").alias("n_items"), F.count_distinct("run_id").alias("n_runs")
        )
        .join(daily_totals, "fetch_day")
        .withColumns(
            {
                "share": F.col("n_items") / F.col("day_items"),
                "expected": F.col("field").isin(*ITEM_KEYS),
            }
        )
        .drop("day_items")
    )
