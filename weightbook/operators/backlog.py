"""Plan incremental processing of new files from the file listing alone, without reading their rows."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.operators.day_sets import prefilter_by_key_and_day
from weightbook.operators.joins import coded_join
from weightbook.operators.refinement import ONE_DAY
from weightbook.operators.snapshots import (
    build_file_lookup,
    get_latest_files,
    join_snapshot_lookup,
)
from weightbook.schemas import INDEX_DAY_KEY


def get_required_days(days: Iterable[dt.date]) -> list[dt.date]:
    """Return the days whose files are needed to refine each of ``days`` and the day after it."""
    return sorted({day + offset * ONE_DAY for day in days for offset in (-1, 0, 1)})


def is_due() -> Column:
    """Return a predicate on `Backlog.inputs` that selects rows to publish, excluding those read only for comparison."""
    return F.col("reason").isNotNull()


class Backlog:
    """The snapshots that need reprocessing, plus the snapshots they are compared against.

    ``files`` lists every known file for the days that `get_required_days` returns for the new files, which are
    flagged ``is_new``. Superseded new files trigger no work. A file listed as both new and known is treated as new.
    """

    def __init__(self, files: DataFrame) -> None:
        window = Window.partitionBy("indice").orderBy("anomesdia")
        new_file_day = F.when(F.col("is_new"), F.col("anomesdia"))
        follows_new = F.lag(new_file_day).over(window) == F.date_sub("anomesdia", 1)
        precedes_new = F.lead(new_file_day).over(window) == F.date_add("anomesdia", 1)
        reason = F.when(F.col("is_new"), "new_file").when(follows_new, "previous_day")
        # Deduplication keeps the smaller of two entries for a file, so invert the flag to prefer the new entry.
        latest_files = get_latest_files(
            files.withColumn("is_known", ~F.col("is_new")).drop("is_new")
        )
        latest_files = latest_files.withColumn("is_new", ~F.col("is_known"))
        flagged_files = latest_files.withColumns(
            {"reason": reason, "precedes_new": precedes_new}
        )
        required_files = flagged_files.filter(is_due() | F.col("precedes_new"))
        self._snapshots = build_file_lookup(
            required_files, "reason", days=F.collect_set("anomesdia")
        )

    @property
    def days(self) -> list[dt.date]:
        """The days to read; empty if there is nothing to process."""
        return sorted(self._snapshots.figures.days)

    @property
    def due(self) -> DataFrame:
        """The index-days to publish."""
        return self._snapshots.rows.filter(is_due()).select(*INDEX_DAY_KEY)

    def candidates(self, raw: DataFrame) -> DataFrame:
        """Prefilter the raw rows to a superset of `inputs` without shuffling them, regardless of backlog size."""
        return prefilter_by_key_and_day(
            raw.filter(F.col("anomesdia").isin(self.days)),
            self._snapshots.rows,
            "indice",
        )

    def inputs(self, raw: DataFrame) -> DataFrame:
        """Return the snapshot rows to refine, with ``reason`` set on those to be published."""
        filtered_df = (
            raw.filter(F.col("anomesdia").isin(self.days))
            if self._snapshots.fits
            else self.candidates(raw)
        )
        return join_snapshot_lookup(filtered_df, self._snapshots)

    def with_reasons(self, df: DataFrame) -> DataFrame:
        """Filter to the index-days to publish and add ``reason``: ``new_file``, or ``previous_day`` if that day is new."""
        reasons = self._snapshots.rows.filter(is_due()).select(*INDEX_DAY_KEY, "reason")
        return coded_join(df, reasons, INDEX_DAY_KEY).select(*df.columns, "reason")
