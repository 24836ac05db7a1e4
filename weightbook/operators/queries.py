"""Standalone queries for inspecting the output of each extraction and refinement stage.

Each query reads its full input tables from ``data_dir`` and publishes nothing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.functions import cleaning
from weightbook.operators import arrivals, listing, pages
from weightbook.operators.pages import PAGE_KEY
from weightbook.operators.refinement import refine_range
from weightbook.operators.snapshots import get_snapshots
from weightbook.scratch import materialize
from weightbook.sources.tables import InputTables, read_raw


def arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for every record in each arrival message, not just the first."""
    return arrivals.explode_message_records(
        arrivals.decode_distinct_messages(InputTables(spark, data_dir).events)
    ).drop("sent_at")


def resolve_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and split each path in the arrival messages, adding its date and the previous day's path."""
    return arrivals.resolve_paths(
        arrivals.decode_distinct_messages(InputTables(spark, data_dir).events)
    )


def latest_file_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file counts and latest data file for each folder in the raw store."""
    return listing.build_manifest(InputTables(spark, data_dir).listing)


def previous_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous day's file for each raw file, both as of arrival and as of now."""
    return listing.find_previous_files(InputTables(spark, data_dir).listing)


def partition_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files in the listing, with their folder and partition date."""
    return listing.filter_data_files(InputTables(spark, data_dir).listing)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current raw rows as the refine job does, excluding superseded files."""
    return get_snapshots(
        read_raw(spark, InputTables(spark, data_dir).path("raw_constituents"))
    )


def weight_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot row with its published column names, day-over-day change and size tier."""
    return refine_range(InputTables(spark, data_dir).raw)


def valid_page_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that precede each run's first missing, failed or empty page."""
    decoded = pages.decode_pages(InputTables(spark, data_dir).responses)
    return pages.get_pages_before_stop(
        materialize(decoded.select(*PAGE_KEY, "outcome", "n_items"))
    ).drop("outcome")


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items from all valid pages, with fields as raw strings."""
    return pages.explode_page_items(
        pages.decode_pages(InputTables(spark, data_dir).responses).select(
            *PAGE_KEY, "items"
        )
    )


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items before each run's stop page, with fields as raw strings."""
    return pages.get_items_before_stop(InputTables(spark, data_dir).responses)


def project_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cleaned, typed items before deduplication."""
    return pages.clean_items(concat_pages(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cleaned item per run and code, with its source page and position."""
    return pages.deduplicate_items(project_constituents(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw code, name and type with its count and cleaned value."""
    return _profile_cleaned_values(
        explode_results(spark, data_dir), ["cod", "asset", "type"], cleaning.clean_text
    )


def clean_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw quantity string with its count and parsed value."""
    return _profile_cleaned_values(
        explode_results(spark, data_dir), ["theoricalQty"], cleaning.clean_number
    )


def clean_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw weight string as parsed for Parquet and, without stripping ``%``, for exports."""
    profile = _profile_cleaned_values(
        explode_results(spark, data_dir), ["part"], cleaning.clean_percentage
    )
    return profile.withColumn(
        "cleaned_plain",
        cleaning.clean_percentage(F.col("raw_value"), strip_percent=False),
    )


def _profile_cleaned_values(
    items: DataFrame, fields: list[str], clean_fn: Callable[[Column], Column]
) -> DataFrame:
    values = items.unpivot([], fields, "field", "raw_value")
    value_counts = values.groupBy("field", "raw_value").agg(
        F.count("*").alias("n_items")
    )
    return value_counts.withColumn("cleaned", clean_fn(F.col("raw_value")))
