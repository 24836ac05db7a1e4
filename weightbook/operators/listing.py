"""Discover data files from a listing of the raw store, without opening them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.functions.paths import (
    path_prefix,
    path_depth,
    parent_folder,
    is_data_file,
    partition_date,
    previous_day_path,
)
from weightbook.operators.snapshots import newest_file_sort_key, join_latest_file_as_of
from weightbook.scratch import materialize_with_metrics


def filter_data_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to data files, adding ``folder`` and ``anomesdia`` (null if the path has no date)."""
    path = F.col("file_path")
    return listing.filter(is_data_file(path)).withColumns(
        {"folder": parent_folder(path), "anomesdia": partition_date(path)}
    )


def build_manifest(listing: DataFrame) -> DataFrame:
    """Summarize each folder's direct contents and find its latest data file, which supersedes earlier runs."""
    is_data = is_data_file(F.col("file_path"))
    latest_file = F.min(F.when(is_data, newest_file_sort_key()))
    return listing.groupBy(parent_folder(F.col("file_path")).alias("folder")).agg(
        F.count("*").alias("n_objects"),
        F.count_if(is_data).alias("n_data_files"),
        F.sum(F.when(is_data, F.col("size_bytes")).otherwise(0)).alias("data_bytes"),
        latest_file["file_path"].alias("latest_file"),
        latest_file["modified_at"].alias("latest_modified_at"),
    )


def find_previous_files(listing: DataFrame) -> DataFrame:
    """For each dated data file, find the previous day's latest file, both as of arrival and as of now.

    Candidates can be nested at any depth under the previous day's folder. To turn this prefix match into an
    equality match, each file is exploded into one row per ancestor, starting at the minimum depth needed.
    """
    is_dated = F.col("anomesdia").isNotNull()
    files, metrics = materialize_with_metrics(
        filter_data_files(listing)
        .withColumn("depth", path_depth(F.col("folder")))
        .drop("size_bytes"),
        shallowest=F.min(F.when(is_dated, F.col("depth"))),
    )
    min_depth = metrics.shallowest or 0
    probes = files.filter(is_dated).select(
        "file_path",
        "anomesdia",
        "modified_at",
        previous_day_path(F.col("folder"), F.col("anomesdia")).alias("previous_prefix"),
    )
    candidates = (
        files.filter(F.col("depth") >= min_depth)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), "depth")))
        .withColumn("previous_prefix", path_prefix(F.col("folder"), F.col("depth")))
    )
    return join_latest_file_as_of(
        probes, candidates, ["previous_prefix"], "modified_at"
    ).select(
        "file_path",
        "anomesdia",
        "previous_prefix",
        F.col("file_now").alias("previous_file_now"),
        F.col("file_then").alias("previous_file_at_arrival"),
    )
