"""Fetch a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.schemas import INPUT_TABLES, INT, STRING, build_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_CONF_PREFIX = "spark.daybook.fetch."
RESPONSE_SCHEMA = build_schema(
    INPUT_TABLES["api_responses"], attempts=INT, error=STRING
)

# Retryable HTTP status codes.
TRANSIENT_STATUSES = frozenset({429, 500, 502, 503, 504})

# Takes a request row, headers and a timeout, performs one GET, and returns the status and body.
Transport = Callable[
    [Mapping[str, Any], Mapping[str, str], float], tuple[int, str | None]
]


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings. At most ``tasks * requests_per_task`` requests are in flight.

    ``authorization`` is sent as the Authorization header and is not forwarded on redirects.
    """

    tasks: int = 8
    requests_per_task: int = 8
    timeout_seconds: float = 30.0
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    authorization: str | None = field(default=None, repr=False)


def load_fetch_policy(spark: SparkSession) -> FetchPolicy:
    """Build a ``FetchPolicy`` from the session's ``spark.daybook.fetch.*`` settings.

    The Authorization header is configured as ``authorization_secret`` so that Spark redacts it in logs.
    """
    defaults = asdict(FetchPolicy())
    numeric_settings = {
        name: type(value)(spark.conf.get(f"{FETCH_CONF_PREFIX}{name}", str(value)))
        for name, value in defaults.items()
        if name != "authorization"
    }
    return FetchPolicy(
        **numeric_settings,
        authorization=spark.conf.get(f"{FETCH_CONF_PREFIX}authorization_secret", None),
    )


def https_get(
    request: Mapping[str, Any], headers: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    """GET the request's ``url`` with certificate verification. Only HTTPS is allowed, even on redirects."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.HTTPSHandler,
        urllib.request.HTTPRedirectHandler,
        urllib.request.HTTPErrorProcessor,
        urllib.request.HTTPDefaultErrorHandler,
        urllib.request.UnknownHandler,
    ):
        opener.add_handler(handler())
    http_request = urllib.request.Request(request["url"])
    for name, value in headers.items():
        add_header = (
            http_request.add_unredirected_header
            if name == "Authorization"
            else http_request.add_header
        )
        add_header(name, value)
    try:
        response = opener.open(http_request, timeout=timeout)
    except HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch_pages(
    requests_df: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = https_get,
) -> DataFrame:
    """Return one response row per request row (``request_id``, ``url`` and ``file_name``).

    Failed requests also produce a row, with either the last status or a null status and an ``error``.
    Every action on the result resends the requests, so materialize it before use.
    """
    fetch_one = partial(_fetch, policy=policy, transport=transport)
    arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)
    max_buffered_responses = 16 * policy.requests_per_task

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.requests_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, max_buffered_responses):
                    responses = pool.map(
                        fetch_one,
                        batch.slice(offset, max_buffered_responses).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    return requests_df.repartition(policy.tasks, "request_id").mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )


def _fetch(
    request: Mapping[str, Any], policy: FetchPolicy, transport: Transport
) -> dict[str, Any]:
    headers = {
        "Accept": "application/json",
        "filename": quote(request["file_name"], safe=" /"),
    }
    if policy.authorization:
        headers["Authorization"] = policy.authorization
    for attempt in range(1, policy.max_attempts + 1):
        try:
            (status, body), error = (
                transport(request, headers, policy.timeout_seconds),
                None,
            )
        except (OSError, HTTPException, ValueError) as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt == policy.max_attempts or not (
            status is None or status in TRANSIENT_STATUSES
        ):
            break
        time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
    response_fields = {
        "http_status": status,
        "body": body,
        "attempts": attempt,
        "error": error,
    }
    return {**request, **response_fields, "fetched_at": datetime.now(timezone.utc)}
