"""Transform snapshots into refined rows with published column names, day-over-day change and size tier.

Windows are partitioned by holding. A holding has one row per day, so window partition size is bounded by
the number of days, regardless of index size or how many indices hold a security.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weightbook.functions.dates import in_date_range
from weightbook.functions.tiers import TIER_UPPER_BOUNDS, size_tier
from weightbook.operators.snapshots import get_snapshots

# Mapping from raw to published column names.
PUBLISHED_NAMES = {"codigo": "ticker", "qtde_teorica": "n_acoes_teoricas"}
# A security is compared with the previous day only if these columns also match.
IDENTITY_COLUMNS = ("acao", "tipo")

ONE_DAY = dt.timedelta(days=1)
# Length in days of the periods used to partition rows across tasks when refining for a table write.
PERIOD_DAYS = 16


def holding_window(scope: str = "indice") -> WindowSpec:
    """Return a date-ordered window per ticker and ``scope``. Ticker is first so sort comparisons end sooner."""
    return Window.partitionBy("ticker", scope).orderBy("anomesdia")


def previous_day_value(
    column: str, same: Sequence[str] = IDENTITY_COLUMNS, scope: str = "indice"
) -> Column:
    """Return a holding's ``column`` from the previous calendar day if the ``same`` columns are unchanged."""
    return _lag_one_day(column, same, holding_window(scope))


def _lag_one_day(column: str, same: Sequence[str], history: WindowSpec) -> Column:
    is_comparable = F.lag("anomesdia").over(history) == F.date_sub("anomesdia", 1)
    for name in same:
        is_comparable &= F.lag(name).over(history).eqNullSafe(F.col(name))
    return F.when(is_comparable, F.lag(column).over(history))


def refine(
    snapshots_df: DataFrame,
    identity: Sequence[str] = IDENTITY_COLUMNS,
    tiers: Mapping[str, float] = TIER_UPPER_BOUNDS,
    scope: str = "indice",
) -> DataFrame:
    """Rename columns for publication and add ``diff_part_pct`` and ``nivel_participacao``.

    Weekends count as regular days and gaps are not filled: the change is null if the previous calendar day
    has no comparable row. Rows are compared only within the same ``scope`` value.
    """
    return refine_over_window(snapshots_df, holding_window(scope), identity, tiers)


def refine_over_window(
    snapshots_df: DataFrame,
    history: WindowSpec,
    identity: Sequence[str] = IDENTITY_COLUMNS,
    tiers: Mapping[str, float] = TIER_UPPER_BOUNDS,
) -> DataFrame:
    """Like `refine`, but use a caller-supplied per-holding window that matches the input's partitioning."""
    weight = F.col("part_pct")
    return (
        snapshots_df.drop("file_path", "modified_at")
        .withColumnsRenamed(PUBLISHED_NAMES)
        .withColumn(
            "diff_part_pct", weight - _lag_one_day("part_pct", identity, history)
        )
        .withColumn("nivel_participacao", size_tier(weight, tiers))
    )


def period_number(day: Column) -> Column:
    """Return the number of the `PERIOD_DAYS`-day period that contains ``day``."""
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def assign_periods(df: DataFrame) -> DataFrame:
    """Add ``_period``, duplicating each period's last day into the next so the lag works across boundaries."""
    day = F.col("anomesdia")
    return df.withColumn(
        "_period",
        F.explode_outer(
            F.sequence(period_number(day), period_number(F.date_add(day, 1)))
        ),
    )


def refine_clustered(
    snapshots_df: DataFrame,
    buckets: Mapping[str, Column],
    holding_cols: Sequence[str] = ("ticker", "indice"),
) -> DataFrame:
    """Like `refine`, but cluster by period and ``buckets`` so the result can be written without another shuffle.

    Rows are compared within, and sorted by, ``holding_cols``. Range partitioning scans the input one extra
    time to sample balanced boundaries.
    """
    partition_cols = ["_period", *buckets, *holding_cols]
    bucketed_df = assign_periods(
        snapshots_df.withColumnsRenamed(PUBLISHED_NAMES)
    ).withColumns(dict(buckets))
    refined_df = refine_over_window(
        bucketed_df.repartitionByRange(*partition_cols),
        Window.partitionBy(*partition_cols).orderBy("anomesdia"),
    )
    return refined_df.filter(
        F.col("_period").eqNullSafe(period_number(F.col("anomesdia")))
    ).drop("_period", *buckets)


def refine_range(
    raw_df: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    refine_fn: Callable[[DataFrame], DataFrame] = refine,
) -> DataFrame:
    """Return the refined rows for a date range, reading only that range and the preceding day."""
    day = F.col("anomesdia")
    input_df = raw_df.filter(in_date_range(day, first and first - ONE_DAY, last))
    return refine_fn(get_snapshots(input_df)).filter(in_date_range(day, first, last))
