"""Processed-file tracking, so an incremental job can identify its pending input."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.operators.joins import Lookup, build_lookup
from weightbook.sinks.folders import FolderTable, by_month

PROCESSED_FILES_SCHEMA = (
    "indice string, anomesdia date, file_path string, modified_at timestamp_ntz"
)


class ProcessedFileLog(FolderTable):
    """A log of the files a job has processed. Append to it only after the job has written its output.

    It tracks individual files rather than just a high-water mark, so a late-arriving file with an old
    modification time is not missed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, PROCESSED_FILES_SCHEMA, by_month())

    def on_days(self, days: Collection[dt.date]) -> DataFrame:
        """Return the logged files for the given days."""
        return self.read({day.replace(day=1) for day in days}).filter(
            F.col("anomesdia").isin(list(days))
        )

    def pending(self, files_df: DataFrame) -> Lookup:
        """Return a snapshot of the unprocessed files in ``files_df``, with their ``days`` as a metric."""
        unprocessed_df = files_df.join(
            self.read(), ["file_path", "modified_at"], "left_anti"
        )
        return build_lookup(unprocessed_df, days=F.collect_set("anomesdia"))

    def resume_time(self, lookback: dt.timedelta) -> dt.datetime | None:
        """Return the latest logged modification time minus ``lookback``, or None if the log is empty."""
        max_modified_at = self.read().agg(F.max("modified_at")).first()[0]
        return max_modified_at and max_modified_at - lookback
