"""Refine job: publish weight changes and size tiers for a single day, a date range, or incrementally."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.functions.dates import parse_iso_date
from weightbook.functions.paths import decode_path, partition_date
from weightbook.operators.backlog import Backlog, get_required_days, is_due
from weightbook.operators.refinement import refine_clustered, refine_range
from weightbook.operators.snapshots import list_raw_files
from weightbook.schemas import INDEX_DAY_KEY
from weightbook.sinks.folders import FolderTable
from weightbook.sinks.progress import ProcessedFileLog

MARKET_BREADTH_SQL = """
SELECT anomesdia,
       nivel_participacao,
       count_if(diff_part_pct > 0) AS n_up,
       count_if(diff_part_pct < 0) AS n_down,
       count_if(diff_part_pct = 0) AS n_flat,
       count_if(diff_part_pct IS NULL) AS n_unknown,
       count(DISTINCT ticker) AS n_tickers
FROM IDENTIFIER(:table)
WHERE anomesdia BETWEEN :first AND :last
GROUP BY anomesdia, nivel_participacao
"""

TIER_COVERAGE_SQL = """
SELECT anomesdia,
       count(*) AS n_rows,
       count(DISTINCT indice) AS n_indices,
       count(nivel_participacao) AS n_with_tier,
       count_if(nivel_participacao = 'grande') AS n_grande
FROM IDENTIFIER(:table)
GROUP BY anomesdia
"""


def resolve_day(spark: SparkSession, target: dt.date | str) -> dt.date:
    """Resolve a date, a ``YYYY-MM-DD`` string or a percent-encoded raw file path to a date."""
    if isinstance(target, dt.date):
        return target
    text = F.lit(target)
    day = (
        spark.range(1)
        .select(F.coalesce(parse_iso_date(text), partition_date(decode_path(text))))
        .first()[0]
    )
    if day is None:
        raise ValueError(
            f"{target!r} is neither a date nor a path with a valid anomesdia=YYYY-MM-DD."
        )
    return day


def publish_day(raw: DataFrame, table: FolderTable, target: dt.date | str) -> dt.date:
    """Resolve ``target`` with `resolve_day`, refine that day, overwrite it in the table and return the date."""
    day = resolve_day(raw.sparkSession, target)
    publish_range(raw, table, day, day)
    return day


def publish_range(
    raw: DataFrame,
    table: FolderTable,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> None:
    """Refine and overwrite a date range (all days by default). Days with no output rows are cleared."""
    refined = refine_range(
        raw, first, last, partial(refine_clustered, buckets=table.buckets)
    )
    table.replace_days(refined, first, last, clustered=True)


def publish_incremental(
    raw: DataFrame,
    table: FolderTable,
    processed_log: ProcessedFileLog,
    recent: DataFrame | None = None,
    retracted: DataFrame | None = None,
) -> DataFrame:
    """Recompute only the index-days affected by files not yet in ``processed_log`` and return the published rows.

    Each row's ``reason`` is ``new_file``, or ``previous_day`` if only the previous day has a new file. New files
    are discovered in ``recent``, which defaults to all of ``raw``. To avoid a full scan, pass the history written
    since `ProcessedFileLog.resume_time`. Files whose ``file_path`` is in ``retracted`` are excluded.
    """
    new_files = processed_log.pending(list_raw_files(raw if recent is None else recent))
    processed = processed_log.on_days(get_required_days(new_files.figures.days))
    files = new_files.rows.withColumn("is_new", F.lit(True)).unionByName(
        processed.withColumn("is_new", F.lit(False))
    )
    backlog = Backlog(
        files if retracted is None else files.join(retracted, "file_path", "left_anti")
    )
    if backlog.days:
        refined = refine_clustered(backlog.inputs(raw), table.buckets)
        table.upsert(
            refined.filter(is_due()),
            INDEX_DAY_KEY,
            known_keys=backlog.due,
            clustered=True,
        )
    if not new_files.is_empty:
        processed_log.append(new_files.rows)
    return backlog.with_reasons(table.read(backlog.days))


def query_market_breadth(
    spark: SparkSession, table: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Count constituents with rising, falling or flat weights by day and tier. Scans only partitions in the range."""
    return spark.sql(MARKET_BREADTH_SQL, {"table": table, "first": first, "last": last})


def query_tier_coverage(spark: SparkSession, table: str) -> DataFrame:
    """Count the total rows and the rows with a tier for each published day."""
    return spark.sql(TIER_COVERAGE_SQL, {"table": table})
