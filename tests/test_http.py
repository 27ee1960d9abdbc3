import io
import json
import time
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from functools import partial
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from farelake.sources import http
from farelake.sources.http import Client, Endpoint, Response
from farelake.sources.resources import Resource
from farelake.sources.tokens import (
    follow_tokens,
    read_with_token_pagination,
    make_field_token_extractor,
)
from tests.support import collect_sorted_rows


def test_retries_respect_status_code_and_max_attempts(frame):
    mock_responses = {
        "first time": [(200, 9, "body")],
        "third time": [(None, None), (429, 4), (200, None, "body")],
        "never": [(503, -1), (500, 2), (599, 7), (200, None, "too late")],
        "refused": [(500, 1), (404, 5, "no such page")],
        "ran out": [(429, 8)],
    }

    def send(request, attempt, token):
        responses = mock_responses[request["name"]]
        return Response(*responses[attempt - 1]) if attempt <= len(responses) else None

    requests_df = frame("name string", *[(name,) for name in mock_responses])
    assert collect_sorted_rows(
        Client(send, sleep=lambda seconds: None).fetch(requests_df)
    ) == [
        ("first time", 1, 200, "ok", 0, "body"),
        ("never", 3, 599, "gave_up", 2, None),
        ("ran out", 1, 429, "gave_up", 0, None),
        ("refused", 2, 404, "refused", 1, None),
        ("third time", 3, 200, "ok", 4, "body"),
    ]


def test_client_respects_retry_after(frame):
    delays = []

    def send(request, attempt, token):
        return Response(429, 30) if attempt == 1 else Response(200, body=str(delays))

    assert (
        Client(send, sleep=delays.append).fetch(frame("n int", (1,))).first().body_text
        == "[30]"
    )


def test_rate_limit_applies_across_all_tasks(spark):
    client = Client(
        lambda *_: Response(200, body=str(time.time())),
        requests_per_second=20,
        concurrency=4,
    )
    timestamps = sorted(
        float(row.body_text) for row in client.fetch(spark.range(60)).collect()
    )
    assert len(timestamps) == 60
    assert all(
        later - earlier >= 0.99
        for earlier, later in zip(timestamps, timestamps[20:], strict=False)
    )


def test_auth_token_is_read_from_executor_environment(frame):
    def send(request, attempt, token):
        return Response(200 if token else 401)

    requests_df = frame("n int", (1,))
    assert (
        Client(send, token_variable="PATH").fetch(requests_df).first().outcome == "ok"
    )
    assert Client(send).fetch(requests_df).first().outcome == "refused"


def test_default_client_repartitions_single_partition_input(spark):
    client = Client(lambda *_: Response(200, body=str(TaskContext.get().partitionId())))
    partition_ids_df = (
        client.fetch(spark.range(200, numPartitions=1)).select("body_text").distinct()
    )
    assert partition_ids_df.count() > 1


# The URL, username and secret are dummy test values.
@pytest.mark.parametrize(
    ("authenticate", "query", "headers"),
    [
        (http.BEARER_TOKEN, "", {"Authorization": "Bearer made/up"}),
        (http.key_in_header("Key"), "", {"Key": "made/up"}),
        (http.key_in_url("key"), "&key=made%2Fup", {}),
        (
            http.basic_authentication("me"),
            "",
            {"Authorization": "Basic bWU6bWFkZS91cA=="},
        ),
    ],
)
def test_endpoint_url_encodes_values_and_uses_unredirected_auth_headers(
    monkeypatch, authenticate, query, headers
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = io.BytesIO(b"[]")
        response.status, response.headers = 200, {"Next": "b"}
        return response

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    endpoint = Endpoint(
        "https://rides.example/list?after={page_token}", authenticate=authenticate
    )
    assert endpoint({"page_token": "a&b"}, 1, "made/up") == Response(
        200, None, "[]", {"next": "b"}
    )
    assert sent_requests[0].full_url == f"https://rides.example/list?after=a%26b{query}"
    assert sent_requests[0].unredirected_hdrs == headers


@pytest.mark.parametrize("as_date", [False, True])
def test_endpoint_parses_retry_after_header_on_error(monkeypatch, as_date):
    retry_after = (
        format_datetime(datetime.now(UTC) + timedelta(seconds=120), usegmt=True)
        if as_date
        else "120"
    )

    def fake_urlopen(request, timeout):
        raise HTTPError(
            request.full_url, 429, "slow down", {"Retry-After": retry_after}, None
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    response = Endpoint("https://rides.example/")({}, 1, None)
    assert (response.status, response.retry_after) == (429, pytest.approx(120, abs=2))


def test_unreachable_endpoint_is_treated_as_timeout(tmp_path):
    assert Endpoint(f"file://{tmp_path}/absent")({}, 1, None) == Response(None)


def test_pagination_reads_tokens_and_records_from_response_body(frame):
    token_chains = {
        "end": {None: "a", "a": None},
        "dangling": {None: "a"},
        "loop": {None: "a", "a": "a"},
        "dead": {},
    }

    def send(request, attempt, token):
        next_tokens = token_chains[request["name"]]
        page_token = request["page_token"]
        if page_token not in next_tokens:
            return Response(404)
        return Response(
            200, body=json.dumps({"next": next_tokens[page_token], "rides": [{}]})
        )

    paginator = partial(follow_tokens, Client(send), make_field_token_extractor("next"))
    result = read_with_token_pagination(
        paginator, frame("name string", *[(name,) for name in token_chains]), ["rides"]
    )
    assert collect_sorted_rows(
        result.status(), "name", "stop_reason", "record_count"
    ) == [
        ("dangling", "failed", 1),
        ("dead", "failed", 0),
        ("end", "end", 2),
        ("loop", "loop", 2),
    ]


def test_resource_can_yield_records_or_pages(spark):
    def generate_records(params):
        yield from (
            {"of": params["id"], "n": n, "undeclared": 1} for n in range(params["id"])
        )

    def generate_pages(params):
        yield list(generate_records(params))

    for generate in (generate_records, generate_pages):
        Resource("counted", generate, "of bigint, n int, absent string").run(
            spark.range(3)
        )
        assert collect_sorted_rows(spark.sql("SELECT * FROM counted")) == [
            (1, 0, None),
            (2, 0, None),
            (2, 1, None),
        ]
