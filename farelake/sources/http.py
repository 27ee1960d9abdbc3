"""Send HTTP requests from executors with authentication, rate limiting and retries."""

from __future__ import annotations

import math
import os
import time
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OK, GAVE_UP, REFUSED = "ok", "gave_up", "refused"

OUTCOME_SCHEMA = "attempts int, last_status int, outcome string, wait_seconds bigint, body_text string"

# Response bodies can be large, so limit how many a task buffers per Arrow batch.
_RESPONSES_PER_BATCH = 64


class Response(NamedTuple):
    """The result of one attempt. A status of None means a timeout; header names are lowercase."""

    status: int | None
    retry_after: int | None = None
    body: str | None = None
    headers: Mapping[str, str] | None = None


# Called with the request row, the 1-based attempt number and the access token, if any.
# Returns None if the request cannot be attempted or retried.
Sender = Callable[[Mapping[str, Any], int, str | None], Response | None]

# Adds credentials to a request. Authentication headers are not forwarded on redirects.
Authentication = Callable[[Request, str], None]


def key_in_header(name: str, prefix: str = "") -> Authentication:
    """Authenticate with an API key in the header `name`."""
    return lambda request, secret: request.add_unredirected_header(
        name, prefix + secret
    )


def key_in_url(name: str) -> Authentication:
    """Authenticate with an API key in the query parameter `name`."""

    def add_query_param(request: Request, secret: str) -> None:
        request.full_url += ("&" if "?" in request.full_url else "?") + urlencode(
            {name: secret}
        )

    return add_query_param


def basic_authentication(user: str) -> Authentication:
    """Use HTTP Basic authentication, with the secret as the password for `user`."""
    add_auth = key_in_header("Authorization", "Basic ")
    return lambda request, secret: add_auth(
        request, b64encode(f"{user}:{secret}".encode()).decode()
    )


BEARER_TOKEN = key_in_header("Authorization", "Bearer ")


@dataclass(frozen=True)
class Endpoint:
    """A sender that fills a URL template from request columns, e.g. '.../rides?page={page_no}'."""

    url: str
    timeout_seconds: float = 60
    authenticate: Authentication = BEARER_TOKEN

    def __call__(
        self, request: Mapping[str, Any], attempt: int, token: str | None
    ) -> Response:
        params = {
            name: quote("" if v is None else str(v), safe="")
            for name, v in request.items()
        }
        http_request = Request(
            self.url.format_map(params), headers={"Accept": "application/json"}
        )
        if token:
            self.authenticate(http_request, token)
        try:
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                body = response.read().decode(errors="replace")
                headers = {
                    name.lower(): value for name, value in response.headers.items()
                }
                return Response(
                    response.status or HTTPStatus.OK.value, None, body, headers
                )
        except HTTPError as error:
            return Response(
                error.code, _parse_retry_after(error.headers.get("Retry-After"))
            )
        except (OSError, HTTPException):
            return Response(None)


@dataclass(frozen=True)
class Client:
    """Sends requests from `concurrency` tasks, splitting `requests_per_second` evenly among them.

    Defaults to one task per core. Timeouts, 429s and 5xx responses are retried after the
    Retry-After delay, if any. The secret is read from the executor environment variable named by
    `token_variable` and passed only to the sender, so it never appears in a plan, log or table.
    """

    send: Sender
    max_attempts: int = 3
    requests_per_second: float = math.inf
    concurrency: int | None = None
    token_variable: str | None = None
    sleep: Callable[[float], None] = time.sleep

    def fetch(
        self, requests: DataFrame, *, unreturned: Iterable[str] = ()
    ) -> DataFrame:
        """Return one row per request with its outcome and, if that is 'ok', the response body.

        A failed request does not stop the others. Columns in `unreturned` are passed to the
        sender but dropped from the output.
        """
        schema = StructType(
            requests.drop(*unreturned).schema.fields
            + StructType.fromDDL(OUTCOME_SCHEMA).fields
        )
        return self.run(
            requests, lambda request, send: [request | send(request)], schema
        )

    def run(
        self,
        rows: DataFrame,
        handler: Callable[[dict, Callable[[dict], dict]], Iterable[dict]],
        schema: StructType,
    ) -> DataFrame:
        """Flat-map `handler(row, send)` over `rows`; `send` applies rate limiting and retries."""
        num_partitions = (
            self.concurrency or rows.sparkSession.sparkContext.defaultParallelism
        )
        interval = num_partitions / self.requests_per_second
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            send = _Connection(self, interval).request
            inputs = (row for batch in batches for row in batch.to_pylist())
            outputs = (output for row in inputs for output in handler(row, send))
            for chunk in batched(outputs, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return rows.repartition(num_partitions).mapInArrow(process_partition, schema)


class _Connection:
    """Per-task client state, rate limited to one attempt every `interval` seconds."""

    def __init__(self, client: Client, interval: float) -> None:
        self._client = client
        self._interval = interval
        self._next_turn = time.monotonic() + interval
        self._token = (
            os.environ[client.token_variable].strip() if client.token_variable else None
        )

    def request(self, request: Mapping[str, Any]) -> dict:
        attempts = 0
        wait_seconds = 0
        retry_delay = 0
        last_response = Response(None)
        while attempts < self._client.max_attempts and _is_retryable(
            last_response.status
        ):
            self._wait(retry_delay)
            response = self._client.send(request, attempts + 1, self._token)
            if response is None:
                break
            attempts = attempts + 1
            wait_seconds = wait_seconds + retry_delay
            last_response = response
            retry_delay = max(response.retry_after or 0, 0)

        is_ok = last_response.status == HTTPStatus.OK
        return {
            "attempts": attempts,
            "last_status": last_response.status,
            "outcome": (
                OK
                if is_ok
                else GAVE_UP if _is_retryable(last_response.status) else REFUSED
            ),
            "wait_seconds": wait_seconds,
            "body_text": last_response.body if is_ok else None,
            "response": last_response,
        }

    def _wait(self, min_delay: float) -> None:
        delay = max(min_delay, self._next_turn - time.monotonic())
        if delay > 0:
            self._client.sleep(delay)
        self._next_turn = time.monotonic() + self._interval


def _is_retryable(status: int | None) -> bool:
    return (
        status is None or status == HTTPStatus.TOO_MANY_REQUESTS or 500 <= status <= 599
    )


def _parse_retry_after(retry_after: str | None) -> int | None:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds."""
    if not retry_after:
        return None
    if retry_after.strip().isdecimal():
        return int(retry_after)
    try:
        return math.ceil(
            (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
        )
    except (TypeError, ValueError):
        return None
