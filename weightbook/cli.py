"""Command-line interface: one command per job, each taking its input and output locations."""

import argparse
import datetime as dt
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook import schemas
from weightbook.audits import reports
from weightbook.functions.dates import in_date_range, timestamp_ntz_lit
from weightbook.models import (
    exits,
    factors,
    file_anomalies,
    next_day,
    segments,
    training,
)
from weightbook.operators.refinement import ONE_DAY, refine_range
from weightbook.plans import (
    daily,
    extract,
    recovery,
    refine,
    retraction,
    retries,
    trigger,
    upkeep,
    versions,
)
from weightbook.plans.run_log import RunLog
from weightbook.queries import QUERIES
from weightbook.session import build_session
from weightbook.sinks.catalog import REFINED_TABLE, CatalogTable, open_refined
from weightbook.sinks.folders import FolderTable
from weightbook.sinks.progress import ProcessedFileLog
from weightbook.sources import paged, transport
from weightbook.sources.tables import DEFAULT_INDEX, HistoryReader, read_raw, read_table
from weightbook.streaming import arrivals, extraction, refinement
from weightbook.streaming.job import (
    StreamJob,
    arrived_raw,
    read_parquet_stream,
    read_raw_stream,
)

LOG = logging.getLogger(__name__)

Arguments = argparse.Namespace
# A command may return a DataFrame to show, or a streaming job to run.
Command = Callable[[SparkSession, Arguments], DataFrame | StreamJob | None]

MODELS: dict[str, Callable[[DataFrame, dt.date, str], DataFrame]] = {
    "forecast": lambda raw_df, cutoff, folder: next_day.forecast_weights(
        refine_range(raw_df), cutoff, folder
    ),
    "tier-changes": lambda raw_df, cutoff, folder: next_day.predict_tier_changes(
        refine_range(raw_df), cutoff, folder
    ),
    "exits": lambda raw_df, cutoff, folder: exits.predict_exits(
        refine_range(raw_df), cutoff, folder
    ),
    "segments": lambda raw_df, cutoff, folder: segments.fit_risk_segments(
        refine_range(raw_df, last=cutoff), folder
    ),
    "factors": lambda raw_df, cutoff, folder: factors.fit_common_factors(
        refine_range(raw_df, last=cutoff), folder
    ),
    "file-anomalies": file_anomalies.anomaly_scores,
}
OPTIONS = {
    "lake": {"help": "the folder that holds everything the jobs write"},
    "feeds": {
        "help": "Parquet table of the indices to collect; without it, just --index is collected"
    },
    "index": {
        "default": DEFAULT_INDEX,
        "help": "the index code, where the input names none",
    },
    "max-pages": {
        "type": int,
        "help": "the most pages to ask for when collecting just --index; by default all",
    },
    "service-url": {
        "help": "the service's address, to which each encoded request is appended"
    },
    "attempts": {"type": int, "default": 1, "help": "how often to try a page"},
    "all-pages": {
        "action": "store_true",
        "help": "go on after a failed or empty page, up to the feed's max_pages",
    },
    "started-at": {
        "type": dt.datetime.fromisoformat,
        "help": "the runs' start, which dates them; by default now",
    },
    "runs": {"help": "Parquet table of extract runs; by default LAKE/runs"},
    "responses": {"help": "Parquet table of page responses; by default LAKE/pages"},
    "since": {
        "type": dt.datetime.fromisoformat,
        "help": "leave out the runs that started before this date or time",
    },
    "raw": {"help": "the raw history, as a Parquet table or as folders by anomesdia"},
    "events": {"help": "Parquet table or folder of storage notifications"},
    "objects": {"help": "folder in which Parquet listings of new objects arrive"},
    "exports": {
        "help": "a backup, the folder that the export command keeps, or a folder of *.json arrays"
    },
    "files": {
        "help": "Parquet table with the file_path of each file to withdraw; by default those that fail the gate"
    },
    "day": {"help": "the one day to refine, as YYYY-MM-DD"},
    "input-file": {
        "help": "a percent-encoded raw file path, which gives the day and, by default, the history"
    },
    "first": {"type": dt.date.fromisoformat, "help": "the first day of the range"},
    "last": {"type": dt.date.fromisoformat, "help": "the last day of the range"},
    "lookback-days": {
        "type": int,
        "help": "seek new files only from this long before the latest one on record",
    },
    "table": {
        "default": REFINED_TABLE,
        "help": "the refined table's name in the catalog",
    },
    "by-ticker": {
        "action": "store_true",
        "help": "partition a new refined table by day and then by ticker",
    },
    "every": {
        "help": "keep running, with a batch this often, such as '1 minute'; by default catch up and stop"
    },
    "model": {"choices": list(MODELS), "help": "what to learn"},
    "cutoff": {
        "type": dt.date.fromisoformat,
        "help": "the day on which scoring begins; by default the last",
    },
    "folder": {"help": "a new folder for the model"},
    "text": {"help": "the SQL to run"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "data": {"help": "a folder of input tables, or a lake"},
    "output": {
        "help": "write the rows to this new Parquet folder instead of showing the first of them"
    },
}
COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a command with its required and optional `OPTIONS`, given as space-separated names."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, required.split(), optional.split()
        return handler

    return register


def _read_runs_and_responses(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    runs_df = read_table(spark, args.runs or f"{args.lake}/runs", schemas.RUNS_SCHEMA)
    if args.responses:
        responses_df = read_table(spark, args.responses, schemas.RESPONSES_SCHEMA)
    else:
        responses_df = read_table(
            spark, f"{args.lake}/pages", f"{schemas.RESPONSES_SCHEMA}, anomesdia date"
        )
    if args.since is None:
        return runs_df, responses_df
    since = timestamp_ntz_lit(args.since)
    return runs_df.filter(F.col("started_at") >= since), responses_df.filter(
        F.col("fetched_at") >= since
    )


def _open_refined_table(
    spark: SparkSession, args: Arguments, schema: str = schemas.REFINED_SCHEMA
) -> CatalogTable:
    return open_refined(spark, args.lake, args.table, schema, args.by_ticker)


def _read_unretracted_raw(spark: SparkSession, args: Arguments) -> DataFrame:
    return retraction.exclude_retracted_files(
        read_raw(spark, args.raw, args.index), args.lake
    )


def _make_history_reader(spark: SparkSession, args: Arguments) -> HistoryReader:
    return lambda days: retraction.exclude_retracted_files(
        arrived_raw(spark, args.raw, args.index, days), args.lake
    )


def _watch_arrivals(spark: SparkSession, args: Arguments) -> refinement.RawStreamSource:
    retracted_files = retraction.withdrawn_files(spark, args.lake)
    return refinement.RawStreamSource(
        read_raw_stream(spark, args.raw, args.index),
        _make_history_reader(spark, args),
        retracted_files,
    )


def _load_feeds(
    spark: SparkSession, args: Arguments, max_pages: int | None = None
) -> DataFrame:
    if args.feeds:
        return read_table(spark, args.feeds, schemas.FEEDS_SCHEMA)
    return spark.createDataFrame(
        [(args.index, None, None, None, max_pages)], schemas.FEEDS_SCHEMA
    )


def _count_rows_by_day(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy("anomesdia").agg(
        F.count_distinct("indice").alias("n_indices"), F.count("*").alias("n_rows")
    )
    return counts_df.orderBy(F.desc("anomesdia"))


def _summarize_pages(pages_df: DataFrame) -> DataFrame:
    if n_truncated := pages_df.filter("truncated").count():
        LOG.warning(
            "%d of the runs are truncated: they reached max_pages before their last page.",
            n_truncated,
        )
    return pages_df.groupBy("outcome", "truncated").agg(
        F.count("*").alias("n_pages"), F.sum("n_items").alias("n_items")
    )


def _check_extract_report(report_df: DataFrame, lake: str) -> DataFrame:
    """Log an extract report and summarize its latest day. Fail the job if any index has no rows on that day."""
    RunLog(report_df.sparkSession, lake).add_extract_runs(report_df)
    latest_day = report_df.agg(F.max("anomesdia")).first()[0]
    if latest_day is None:
        raise SystemExit("No run found any items.")
    latest_df = report_df.filter(F.col("anomesdia") == latest_day)
    if (
        n_failed := latest_df.groupBy("indice")
        .agg(F.max("n_rows").alias("n_rows"))
        .filter("n_rows = 0")
        .count()
    ):
        raise SystemExit(
            f"No run found any items on {latest_day} for {n_failed} of the indices; see {lake}/run_alerts."
        )
    return latest_df.groupBy("anomesdia", "status").agg(
        F.count("*").alias("n_runs"), F.sum("n_rows").alias("n_rows")
    )


@command(
    "collect", "lake service-url", "feeds index max-pages attempts all-pages started-at"
)
def _collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch each index's pages from the service and store the responses."""
    if args.all_pages and not (args.feeds or args.max_pages):
        raise SystemExit("--all-pages needs --max-pages or --feeds.")
    get_with_retries = transport.with_retries(transport.http_get, args.attempts)
    fetch = partial(
        paged.fetch_all if args.all_pages else paged.fetch_until_end,
        get=get_with_retries,
    )
    feeds_df = _load_feeds(spark, args, args.max_pages)
    started_at = args.started_at or transport.utc_now()
    return _summarize_pages(
        extract.collect(
            feeds_df, args.lake, fetch, args.service_url, started_at, args.all_pages
        )
    )


@command("retry", "lake service-url", "feeds index attempts started-at")
def _retry(spark: SparkSession, args: Arguments) -> DataFrame:
    """Execute today's retry plan: resume each incomplete index at the page where its last run stopped."""
    feeds_df = _load_feeds(spark, args)
    started_at = args.started_at or transport.utc_now()
    fetch = partial(
        paged.fetch_until_end,
        get=transport.with_retries(transport.http_get, args.attempts),
    )
    return _summarize_pages(
        retries.execute_retry_plan(
            feeds_df, args.lake, fetch, args.service_url, started_at
        )
    )


@command("extract", "lake", "runs responses since")
def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write cleaned raw snapshots to LAKE/raw for new runs and runs with new responses."""
    return _check_extract_report(
        extract.store_snapshots(*_read_runs_and_responses(spark, args), args.lake),
        args.lake,
    )


@command("export", "lake", "runs responses since")
def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite each index's JSON export in LAKE/export with its latest successful run."""
    return _count_rows_by_day(
        extract.export_latest_runs(*_read_runs_and_responses(spark, args), args.lake)
    )


@command("audit", "lake", "runs responses since")
def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the ingest counts, the numeric parse failures and the retry plan of index-days to refetch."""
    runs_df, responses_df = _read_runs_and_responses(spark, args)
    reports.store_ingest_counts(runs_df, responses_df, args.lake)
    reports.store_parse_failures(responses_df, args.lake)
    return reports.store_retry_plan(runs_df, responses_df, args.lake)


@command("daily", "lake", "runs responses since raw index table by-ticker")
def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract, refine and publish new data. --raw supplies older history for previous-day lookups."""
    history_df = read_raw(spark, args.raw, args.index) if args.raw else None
    table = _open_refined_table(spark, args, daily.REFINED_WITH_RUN_SCHEMA)
    return _check_extract_report(
        daily.run_daily(
            *_read_runs_and_responses(spark, args), args.lake, table, history_df
        ),
        args.lake,
    )


@command("trigger", "lake events", "raw index table by-ticker")
def _trigger(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record a refine request per storage notification. With --raw, also run the requests and publish the result."""
    events_df = read_table(spark, args.events, schemas.EVENTS_SCHEMA)
    run_log = RunLog(spark, args.lake)
    requests_df = trigger.record_requests(events_df, args.lake)
    run_log.add_trigger_runs(requests_df)
    if args.raw:
        trigger.publish_requests(
            _make_history_reader(spark, args),
            args.lake,
            _open_refined_table(spark, args, trigger.REFINED_WITH_FILE_SCHEMA),
        )
        run_log.add_refine_runs(
            trigger.plan_runs(events_df, _read_unretracted_raw(spark, args))
        )
    return requests_df.groupBy("status_code", "error").count()


@command("replay-triggers", "lake events raw", "index")
def _replay_triggers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay each storage notification against the raw data as of its send time, logging to LAKE/refined_runs."""
    events_df = read_table(spark, args.events, schemas.EVENTS_SCHEMA)
    return _count_rows_by_day(
        trigger.refine_each_arrival(
            events_df, read_raw(spark, args.raw, args.index), args.lake
        )
    )


@command("refine", "lake", "raw day input-file index table by-ticker")
def _refine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish one day's weight changes and size tiers."""
    if not (args.input_file or (args.day and args.raw)):
        raise SystemExit("Give --input-file, or --day and --raw.")
    day = refine.resolve_day(spark, args.input_file or args.day)
    raw_path = (
        args.raw
        or unquote(args.input_file).partition("/anomesdia=")[0].partition("/indice=")[0]
    )
    raw_df = read_raw(spark, raw_path, args.index, [day - ONE_DAY, day])
    table = _open_refined_table(spark, args)
    refine.publish_range(
        retraction.exclude_retracted_files(raw_df, args.lake), table, day, day
    )
    return table.read([day])


@command("backfill", "lake raw", "first last index table by-ticker")
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refine and publish a date range, by default the full history."""
    table = _open_refined_table(spark, args)
    refine.publish_range(
        _read_unretracted_raw(spark, args), table, args.first, args.last
    )
    return _count_rows_by_day(
        table.read().filter(in_date_range(F.col("anomesdia"), args.first, args.last))
    )


@command("catch-up", "lake raw", "lookback-days index table by-ticker")
def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refine and publish the data affected by files that arrived since the last run."""
    processed_log = ProcessedFileLog(spark, f"{args.lake}/progress")
    since = (
        None
        if args.lookback_days is None
        else processed_log.resume_time(args.lookback_days * ONE_DAY)
    )
    recent_df = since and read_raw(spark, args.raw, args.index, written_since=since)
    # List the full history last, so that it includes every file detected as new.
    raw_df = read_raw(spark, args.raw, args.index)
    retracted_df = retraction.withdrawn_files(spark, args.lake).read()
    return (
        refine.publish_incremental(
            raw_df,
            _open_refined_table(spark, args),
            processed_log,
            recent_df,
            retracted_df,
        )
        .groupBy("reason")
        .count()
    )


@command("retract", "lake raw", "files index table by-ticker")
def _retract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retract raw files from the refined table and record every changed row in LAKE/retracted_rows."""
    raw_df = read_raw(spark, args.raw, args.index)
    if args.files:
        bad_files_df = read_table(spark, args.files, "file_path string")
    else:
        bad_files_df = upkeep.validate_files(raw_df).filter(~F.col("passed"))
    return (
        retraction.retract(
            raw_df, bad_files_df, _open_refined_table(spark, args), args.lake
        )
        .groupBy("action", "reason")
        .count()
    )


@command("sql", "lake text", "table output")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the refined table by name."""
    open_refined(spark, args.lake, args.table)
    return spark.sql(args.text)


@command("backup", "lake raw", "first last index")
def _backup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Back up each snapshot in a date range, by default the full history, as a JSON export in LAKE/backup."""
    raw_df = _read_unretracted_raw(spark, args).filter(
        in_date_range(F.col("anomesdia"), args.first, args.last)
    )
    return recovery.back_up(raw_df, f"{args.lake}/backup").agg(
        F.count("*").alias("n_exports")
    )


@command("restore", "lake exports", "index")
def _restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a raw history in LAKE/restored from a backup, and quarantine the unreadable exports."""
    restored_df, quarantined_df = recovery.restore(
        recovery.read_exports(spark, args.exports, args.index), args.lake
    )
    if n_unreadable := quarantined_df.count():
        LOG.warning(
            "%d of the exports are unreadable; see %s/quarantined_exports.",
            n_unreadable,
            args.lake,
        )
    return _count_rows_by_day(restored_df)


@command("import-exports", "lake exports", "index")
def _import_exports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON exports into LAKE/imported and quarantine the unreadable ones."""
    return _count_rows_by_day(
        recovery.import_exports(
            recovery.read_exports(spark, args.exports, args.index), args.lake
        )
    )


@command("recover", "raw exports", "index")
def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing days from JSON exports into a raw history partitioned by anomesdia."""
    exports_df = recovery.read_exports(spark, args.exports, args.index)
    return (
        recovery.recover_missing_days(exports_df, args.raw, args.index)
        .groupBy(*schemas.INDEX_DAY_KEY)
        .count()
    )


@command("gate", "lake raw", "index")
def _gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate each raw file and route its rows to LAKE/accepted or LAKE/quarantine."""
    return (
        upkeep.apply_quality_gate(read_raw(spark, args.raw, args.index), args.lake)
        .groupBy("broken_rules")
        .count()
    )


@command("compact", "lake raw", "index")
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the raw history into a few large files in LAKE/compact, excluding superseded files."""
    return upkeep.compact(read_raw(spark, args.raw, args.index), args.lake)


@command("merge-reruns", "lake raw", "index")
def _merge_reruns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Insert each new index-day's first delivery into LAKE/deliveries, then merge reruns and count the changes."""
    raw_df = read_raw(spark, args.raw, args.index)
    table = FolderTable(spark, f"{args.lake}/deliveries", schemas.SNAPSHOT_SCHEMA)
    upkeep.store_first_deliveries(raw_df, table)
    return upkeep.merge_reruns(raw_df, table).groupBy("action").count()


@command("versions", "lake raw", "first last index")
def _versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a date range into the SCD Type 2 history of names, types and quantities in LAKE/versions."""
    merged_df = versions.merge_versions(
        read_raw(spark, args.raw, args.index), args.lake, args.first, args.last
    )
    return merged_df.groupBy(F.col("valid_to").isNull().alias("is_current")).count()


@command("stream-extract", "lake runs responses", "every")
def _stream_extract(spark: SparkSession, args: Arguments) -> StreamJob:
    """Assemble raw snapshots in LAKE/assembly/raw as runs and their page responses arrive."""
    runs_df = read_parquet_stream(spark, args.runs, schemas.RUNS_SCHEMA)
    return extraction.extract_pages(
        read_parquet_stream(spark, args.responses, schemas.RESPONSES_SCHEMA),
        runs_df,
        f"{args.lake}/assembly",
    )


@command("stream-refine", "lake raw", "index table by-ticker every")
def _stream_refine(spark: SparkSession, args: Arguments) -> StreamJob:
    """Keep the refined table up to date as raw files arrive."""
    return refinement.refine_on_arrival(
        _watch_arrivals(spark, args),
        f"{args.lake}/on_arrival",
        _open_refined_table(spark, args),
    )


@command("stream-publish", "lake events raw", "index table by-ticker every")
def _stream_publish(spark: SparkSession, args: Arguments) -> StreamJob:
    """Keep the refined table up to date by running the refine request for each storage notification."""
    events_df = read_parquet_stream(spark, args.events, schemas.EVENTS_SCHEMA)
    table = _open_refined_table(spark, args, trigger.REFINED_WITH_FILE_SCHEMA)
    return arrivals.publish_on_notification(
        events_df, _make_history_reader(spark, args), args.lake, table
    )


@command("stream-alerts", "lake raw", "index every")
def _stream_alerts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a table of the constituents that changed size tier."""
    return refinement.build_tier_alerts_job(
        _watch_arrivals(spark, args), f"{args.lake}/tiers"
    )


@command("stream-portfolios", "lake raw", "index every")
def _stream_portfolios(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a serving table of each index's current portfolio."""
    return refinement.current_portfolios(
        read_raw_stream(spark, args.raw, args.index), f"{args.lake}/serving"
    )


@command("stream-dispatch", "lake events", "every")
def _stream_dispatch(spark: SparkSession, args: Arguments) -> StreamJob:
    """Dispatch exactly one refine request for each data file in the storage notifications."""
    return arrivals.dispatch_once(
        read_parquet_stream(spark, args.events, schemas.EVENTS_SCHEMA),
        f"{args.lake}/dispatch",
    )


@command("stream-traffic", "lake events", "every")
def _stream_traffic(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain hourly counts of notifications, failures and reported bytes."""
    return arrivals.hourly_traffic(
        read_parquet_stream(spark, args.events, schemas.EVENTS_SCHEMA),
        f"{args.lake}/traffic",
    )


@command("stream-bursts", "lake objects", "every")
def _stream_bursts(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a table of file arrival bursts per index."""
    return arrivals.rerun_bursts(
        read_parquet_stream(spark, args.objects, schemas.LISTING_SCHEMA),
        f"{args.lake}/reruns",
    )


@command("stream-unannounced", "lake objects events", "every")
def _stream_unannounced(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a table of the files whose refinement was not triggered in time."""
    objects_df = read_parquet_stream(spark, args.objects, schemas.LISTING_SCHEMA)
    events_df = read_parquet_stream(spark, args.events, schemas.EVENTS_SCHEMA)
    return arrivals.unannounced_files(objects_df, events_df, f"{args.lake}/matching")


@command("train", "model raw folder", "cutoff index")
def _train(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Train a model, save it to a new folder with its results and any holdout report, and show the report."""
    raw_df = read_raw(spark, args.raw, args.index)
    cutoff = args.cutoff or raw_df.agg(F.max("anomesdia")).first()[0]
    MODELS[args.model](raw_df, cutoff, args.folder).write.parquet(
        f"{args.folder}/results"
    )
    return training.read_report(spark, args.folder)


@command("query", "name data", "output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined audit, analysis, model or trial job on a folder of tables."""
    return QUERIES[args.name](spark, args.data)


def parse_args(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments, by default from ``sys.argv``."""
    parser = argparse.ArgumentParser(prog="weightbook", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores, and not where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if handler is _query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query_name}: {query.__doc__}"
                for query_name, query in QUERIES.items()
            )
        subparser.set_defaults(command=name, handler=handler, output=None)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in an existing Spark session."""
    LOG.info("Starting %s.", args.command)
    start_time = time.monotonic()
    result = args.handler(spark, args)
    if isinstance(result, StreamJob):
        result = (
            result.run(processingTime=args.every)
            if args.every
            else result.run_available()
        )
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    LOG.info("Finished %s in %.0f s.", args.command, time.monotonic() - start_time)


def main() -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    with build_session(args.cores) as spark:
        run(spark, args)
