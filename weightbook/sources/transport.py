"""Executor-side HTTP client for fetching pages from the API.

This module imports nothing from the package, so it can be serialized by value and shipped to the executors.
"""

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa

TIMEOUT_SECONDS = 30
# No response, rate limiting, and server errors that are often transient.
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

# Takes a request row, which has at least ``url``, and returns the HTTP status and the body.
HttpGetter = Callable[[Mapping], tuple[int | None, str | None]]

RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("page", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
RESPONSES_PER_BATCH = 64


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, matching how timestamps are stored."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def http_get(
    request: Mapping, timeout: float = TIMEOUT_SECONDS
) -> tuple[int | None, str | None]:
    """Send a single GET to the request's ``url`` and return the status and body."""
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset() or "utf-8-sig"
        return response.status, response.read().decode(charset, errors="replace")


def with_retries(
    get: HttpGetter, attempts: int, pause_seconds: float = 1.0
) -> HttpGetter:
    """Wrap ``get`` to retry network errors and retryable statuses with exponential backoff."""

    def get_with_backoff(request: Mapping) -> tuple[int | None, str | None]:
        for attempt in range(attempts - 1):
            with suppress(OSError):
                status, body = get(request)
                if status not in RETRYABLE_STATUSES:
                    return status, body
            time.sleep(pause_seconds * 2**attempt)
        return get(request)

    return get_with_backoff


def _fetch_response(request: Mapping, get: HttpGetter) -> dict:
    response = {
        "run_id": request["run_id"],
        "page": request["page"],
        "status": None,
        "body": None,
    }
    try:
        response["status"], response["body"] = get(request)
    except Exception as exc:
        response["error"] = f"{type(exc).__name__}: {exc}"
    return {**response, "fetched_at": utc_now()}


def _has_items(answer: Mapping) -> bool:
    try:
        results = json.loads(answer["body"])["results"]
    except (TypeError, ValueError, KeyError, RecursionError):
        return False
    return answer["status"] == 200 and isinstance(results, list) and bool(results)


def answer_requests(
    batches: Iterator[pa.RecordBatch], get: HttpGetter, stop_early: bool
) -> Iterator[pa.RecordBatch]:
    """Execute a task's requests sequentially. An exception is recorded as a response with a null status.

    With ``stop_early``, requests must be sorted by run and page, and a run's remaining requests are
    skipped after its first page without items.
    """
    responses, stopped_run_id = [], None
    for batch in batches:
        for request in batch.to_pylist():
            if request["run_id"] == stopped_run_id:
                continue
            responses.append(_fetch_response(request, get))
            if stop_early and not _has_items(responses[-1]):
                stopped_run_id = request["run_id"]
            if len(responses) == RESPONSES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(responses, RESPONSE_ARROW_SCHEMA)
                responses = []
    yield pa.RecordBatch.from_pylist(responses, RESPONSE_ARROW_SCHEMA)
