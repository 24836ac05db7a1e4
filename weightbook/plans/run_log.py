"""Shared run log for the extract, trigger and refine jobs, with an alert for each failed run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.scratch import materialize
from weightbook.sinks.folders import FolderTable, by_month

RUN_SCHEMA = "job string, run_id bigint, started_at timestamp_ntz, outcome string"
# Outcomes of runs that finished, but with incomplete input.
WARNING_OUTCOMES = ("cut_short", "no_previous")


class RunLog:
    """Writer for a lake's ``run_log`` and ``run_alerts`` tables. Writes are idempotent: each run is logged once."""

    def __init__(self, spark: SparkSession, lake: str) -> None:
        partitioning = by_month("started_at")
        self.entries = FolderTable(
            spark,
            f"{lake}/run_log",
            f"{RUN_SCHEMA}, status string, n_rows bigint",
            partitioning,
        )
        self.alerts = FolderTable(
            spark, f"{lake}/run_alerts", f"{RUN_SCHEMA}, message string", partitioning
        )

    def add_extract_runs(self, report: DataFrame) -> None:
        """Log extract runs. Requires the ``n_rows`` and ``stop_reason`` columns, as in the extract job's report."""
        outcome = F.when(F.col("n_rows") == 0, "no_data").when(
            F.col("stop_reason") == "empty", "ok"
        )
        cause = F.format_string(
            "the first page of index %s gave no items (%s)", "indice", "stop_reason"
        )
        self._add("extract", report, outcome.otherwise("cut_short"), cause)

    def add_trigger_runs(self, messages: DataFrame) -> None:
        """Log trigger runs. Expects one row per message, with ``error`` set if the message is malformed."""
        outcome = F.when(F.col("error").isNull(), "ok").otherwise("bad_message")
        self._add(
            "trigger", messages.withColumn("n_rows", F.lit(0)), outcome, F.col("error")
        )

    def add_refine_runs(self, planned_runs: DataFrame) -> None:
        """Log the refine runs returned by `plans.trigger.plan_runs`."""
        error = F.replace("error", F.lit("unknown_file"), F.lit("no_file"))
        outcome = F.coalesce(
            error,
            F.when(F.col("previous_file").isNull(), "no_previous").otherwise("ok"),
        )
        error_detail = F.when(
            error == "no_file", "is not in the raw history"
        ).otherwise("names no valid day")
        self._add(
            "refine", planned_runs, outcome, F.concat_ws(" ", "file_path", error_detail)
        )

    def _add(self, job: str, runs: DataFrame, outcome: Column, cause: Column) -> None:
        status = (
            F.when(outcome == "ok", "succeeded")
            .when(outcome.isin(*WARNING_OUTCOMES), "warned")
            .otherwise("failed")
        )
        message = F.format_string(f"{job} run %d failed: %s", "run_id", cause)
        rows = materialize(
            runs.withColumnsRenamed(
                {"event_id": "run_id", "sent_at": "started_at"}
            ).select(
                F.lit(job).alias("job"),
                "run_id",
                "started_at",
                outcome.alias("outcome"),
                status.alias("status"),
                F.col("n_rows").cast("bigint"),
                F.when(status == "failed", message).alias("message"),
            )
        )
        self.entries.append_missing(rows, ["job", "run_id"])
        self.alerts.append_missing(
            rows.filter(F.col("message").isNotNull()), ["job", "run_id"]
        )
