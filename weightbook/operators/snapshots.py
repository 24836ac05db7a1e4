"""Deduplicate raw files by selecting the latest for each index and day.

Each extract run produces one file. When an index has several files for a day, the latest is that day's
*snapshot* and the others are superseded. An index's most recent snapshot is its *portfolio*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.functions.dates import interval_since_origin
from weightbook.operators.joins import (
    Lookup,
    compute_join_outcomes,
    build_lookup,
    lookup_join,
    apply_join_outcomes,
)
from weightbook.operators.running import with_running_max
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.scratch import materialize
from weightbook.settings import HOT_GROUP_ROWS

FILE_KEY = [*INDEX_DAY_KEY, "file_path", "modified_at"]


def newest_file_sort_key() -> Column:
    """Return a sort key that puts the latest ``modified_at`` first, breaking ties by ascending path."""
    return F.struct(
        (-interval_since_origin(F.col("modified_at"))).alias("age"),
        "file_path",
        "modified_at",
    )


def current_file_sort_key() -> Column:
    """Return a sort key that puts the latest file of the most recent day first."""
    return F.struct(
        (-F.unix_date("anomesdia")).alias("age"), newest_file_sort_key().alias("file")
    )


def list_raw_files(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw file. Rows are deduplicated map-side before the shuffle."""
    return raw_df.select(*FILE_KEY).distinct()


def count_rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw file, with its row count in ``n_rows``."""
    return raw_df.groupBy(*FILE_KEY).agg(F.count("*").alias("n_rows"))


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest file for each index-day, with the number of candidate files in ``n_files``."""
    extra_cols = [name for name in files_df.columns if name not in FILE_KEY]
    latest_file = F.min(F.struct(newest_file_sort_key().alias("key"), *extra_cols))
    latest_df = files_df.groupBy(*INDEX_DAY_KEY).agg(
        latest_file.alias("file"), F.count("*").alias("n_files")
    )
    return latest_df.select(
        *INDEX_DAY_KEY,
        "file.key.file_path",
        "file.key.modified_at",
        "file.*",
        "n_files"
    ).drop("key")


def get_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have not been superseded by a rerun.

    The lookup covers only index-days with multiple files, so it stays small enough to broadcast even when
    the full file list is far too large.
    """
    reruns_df = get_latest_files(list_raw_files(raw_df)).filter(F.col("n_files") > 1)
    return join_snapshot_lookup(raw_df, build_snapshot_lookup(reruns_df), "left")


def build_snapshot_lookup(
    latest_files_df: DataFrame, *extra_cols: str, **metrics: Column
) -> Lookup:
    """Build a lookup for `join_snapshot_lookup` from `get_latest_files` rows. Single-file index-days omit the path."""
    latest_path = F.when(F.col("n_files") > 1, F.col("file_path"))
    return build_lookup(
        latest_files_df.select(
            *INDEX_DAY_KEY, latest_path.alias("_winner"), *extra_cols
        ),
        **metrics
    )


def build_file_lookup(
    files_df: DataFrame, *extra_cols: str, **metrics: Column
) -> Lookup:
    """Like `build_snapshot_lookup`, but keep every path. Use when each index-day's file was selected from a subset."""
    return build_lookup(
        files_df.select(
            *INDEX_DAY_KEY, F.col("file_path").alias("_winner"), *extra_cols
        ),
        **metrics
    )


def get_snapshots_and_hot_keys(raw_df: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the snapshots and the index-days too large for one task, computing the file list only once."""
    is_rerun = F.col("n_files") > 1
    is_hot = F.col("n_rows") > HOT_GROUP_ROWS.of(raw_df.sparkSession)
    rerun_or_hot_df = materialize(
        get_latest_files(count_rows_per_file(raw_df)).filter(is_rerun | is_hot)
    )
    snapshots_df = join_snapshot_lookup(
        raw_df, build_snapshot_lookup(rerun_or_hot_df.filter(is_rerun)), "left"
    )
    return snapshots_df, build_lookup(
        rerun_or_hot_df.filter(is_hot).select(*INDEX_DAY_KEY)
    )


def join_snapshot_lookup(
    raw_df: DataFrame, lookup: Lookup, how: str = "inner"
) -> DataFrame:
    """Filter raw rows to the snapshots in a `build_snapshot_lookup` result and add its extra columns.

    A ``left`` join also keeps all rows of index-days missing from the lookup. A lookup too large to broadcast
    is joined to the file list instead, and the rows are filtered with `apply_join_outcomes`.
    """
    is_selected = F.col("_winner").isNull() | (F.col("file_path") == F.col("_winner"))
    if not lookup.fits:
        files_df = raw_df.select(*INDEX_DAY_KEY, "file_path")
        outcomes_df = compute_join_outcomes(
            files_df, lookup, INDEX_DAY_KEY, how
        ).withColumn("_kept", F.col("_kept") & is_selected)
        joined_df = apply_join_outcomes(
            raw_df, outcomes_df.drop("_winner"), files_df.columns
        )
        if joined_df is not None:
            return joined_df.select(
                *INDEX_DAY_KEY, *joined_df.drop(*INDEX_DAY_KEY).columns
            )
    return (
        lookup_join(raw_df, lookup, INDEX_DAY_KEY, how, spread_by="codigo")
        .filter(is_selected)
        .drop("_winner")
    )


def get_current_portfolios(raw_df: DataFrame) -> DataFrame:
    """Return each index's latest snapshot. Only two columns are read for days that are not any index's latest."""
    latest_days = build_lookup(
        raw_df.groupBy("indice").agg(F.max("anomesdia").alias("anomesdia")),
        days=F.collect_set("anomesdia"),
    )
    candidates_df = raw_df.filter(F.col("anomesdia").isin(latest_days.figures.days))
    return get_snapshots(
        materialize(lookup_join(candidates_df, latest_days, INDEX_DAY_KEY, "left_semi"))
    )


def run_file_name(run_id: Column) -> Column:
    """Return a synthetic file name for an extract run, whose rows may span many physical files.

    Names sort in descending ID order, so the larger ID counts as newer when two runs share a start time.
    """
    return F.concat(F.lit("run-"), F.lpad(F.hex(run_id.bitwiseXOR(2**63 - 1)), 16, "0"))


def with_run_file_metadata(extracted_df: DataFrame) -> DataFrame:
    """Add the ``file_path`` and ``modified_at`` columns used for snapshot selection to extracted rows."""
    return extracted_df.withColumns(
        {
            "file_path": run_file_name(F.col("run_id")),
            "modified_at": F.col("started_at"),
        }
    )


def join_latest_file_as_of(
    probe_df: DataFrame, files_df: DataFrame, join_keys: list[str], time_col: str
) -> DataFrame:
    """Add each key's latest file as of the probe row's ``time_col`` (``file_then``) and overall (``file_now``).

    The as-of join unions probe rows and files into one timeline per key instead of pairing them, so a folder
    with a million reruns needs only a sort, which `with_running_max` distributes across tasks.
    """
    file_events_df = (
        files_df.groupBy(*join_keys, F.col("modified_at").alias("_time"))
        .agg(F.min("file_path").alias("path"))
        .select(*join_keys, "_time", F.struct("_time", "path").alias("_file"))
    )
    probe_events_df = probe_df.select(
        *join_keys,
        F.col(time_col).alias("_time"),
        F.struct(*probe_df.columns).alias("_probe")
    )
    timeline_df = file_events_df.unionByName(probe_events_df, allowMissingColumns=True)
    # Nulls sort first, so a file precedes probe rows with the same timestamp.
    matched_df = with_running_max(
        timeline_df, join_keys, ["_time", "_probe"], _newest=F.col("_file")
    )
    return matched_df.filter(F.col("_probe").isNotNull()).select(
        "_probe.*",
        F.col("_newest.path").alias("file_then"),
        F.col("_newest_total.path").alias("file_now"),
    )
