import json
from dataclasses import replace
from functools import partial

import pytest

from farelake.api.loads import load_by_token, load_poll, load_poll_incrementally
from farelake.api.queries import ride_payments
from farelake.api.rides import parse_rides
from farelake.sources.archive import ResponseArchive
from farelake.sources.http import Client, Endpoint, Response
from farelake.sources.paging import Paginator
from farelake.sources.tokens import follow_tokens, make_header_token_extractor
from farelake.tables.table import Table
from tests.support import recorded, collect_sorted_rows, write_lines


def ride(amount, day=20):
    return {"Total_Amt": amount, "Trip_Dropoff_DateTime": f"2009-06-{day} 10:00:00"}


@pytest.mark.parametrize("first_window", [1, 32, 10_000])
def test_pagination_stops_at_first_page_without_records(spark, first_window):
    page = [ride(1), ride(1)]
    # The malformed response bodies are synthetic test data.
    stop_reasons = {
        " [ ] ": "empty_page",
        None: "no_answer",
        503: "error_status",
        "[{}, 1]": "bad_body",
        "[{}, null]": "bad_body",
        "[{}] trailing": "bad_body",
        "{}": "bad_body",
    }
    archive = recorded(
        spark,
        {
            (n, 1): [*[page] * n, stop_page, page, []]
            for n, stop_page in enumerate(stop_reasons)
        },
    )
    listings = replace(archive.pager(), first_window=first_window, growth=2).read(
        archive.listings()
    )
    assert collect_sorted_rows(listings.status()) == [
        (n, 1, n + 1, reason, 2 * n) for n, reason in enumerate(stop_reasons.values())
    ]
    assert listings.records().count() == sum(range(len(stop_reasons))) * 2


def test_live_pagination_starts_at_configured_page(frame, tmp_path):
    for page_no, page in enumerate([[ride(0)], [ride(1)], [ride(2)], []]):
        write_lines(tmp_path / "7" / f"{page_no}.json", json.dumps(page))
    client = Client(
        Endpoint(f"file://{tmp_path}/{{feed_id}}/{{page_no}}.json"), concurrency=2
    )
    listings = Paginator(client.fetch, first_page=0, first_window=2).read(
        frame("feed_id int, poll_no int", (7, 1))
    )
    assert collect_sorted_rows(
        parse_rides(listings.complete()), "page_no", "total_amt"
    ) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    record = {
        "Total_Amt": "5",
        "total_amt": 6,
        "Passenger_Count": 2.0,
        "Rate_Code": 1.5,
        "vendor_name": 3,
    }
    archive = recorded(spark, {(1, 1): [[record | {"Payment_Type": " Cash"}], []]})
    row = parse_rides(archive.pager().read(archive.listings())).first()
    assert (row.total_amt, row.rate_code, row.vendor_name) == (None, None, None)
    assert (row.passenger_count, row.payment_type) == (2, " Cash")


def test_replace_overwrites_each_feed_independently(spark, warehouse, stopped_at):
    table = warehouse.table("rides")

    def load(listings, disposition="replace"):
        archive = recorded(spark, listings)
        return load_poll(table, archive.listings(), archive.pager(), disposition)

    load({(feed_id, 1): [[ride(feed_id)], []] for feed_id in (1, 2, 3, 4)})
    second_poll = {(1, 2): [[ride(10)], []], (2, 2): [[]], (3, 2): [[ride(30)], 500]}
    with stopped_at(Table, "_publish"):
        load(second_poll)
    assert warehouse.read("rides").count() == 4

    status_df = load(second_poll)
    assert collect_sorted_rows(status_df, "feed_id", "stop_reason")[2] == (
        3,
        "error_status",
    )
    assert collect_sorted_rows(table.read(), "feed_id", "total_amt") == [
        (1, 10),
        (3, 3),
        (4, 4),
    ]

    load({(1, 3): [[ride(10)], []]}, "append")
    assert table.read().select("_row_id").distinct().count() == 4


def test_incremental_load_is_idempotent(spark, warehouse):
    archive = recorded(
        spark,
        {(1, 1): [[ride(1, day=14), ride(2), ride(2), {}], []], (2, 1): [[ride(3)]]},
    )
    table = warehouse.table("rides")
    log_columns = [
        "load_status",
        "fetched_rows",
        "loaded_rows",
        "old_rows",
        "seen_rows",
        "no_cursor_rows",
    ]
    for expected in [("loaded", 4, 2, 1, 0, 1), ("nothing_new", 4, 0, 1, 2, 1)]:
        log_df = load_poll_incrementally(table, archive.listings(), archive.pager())
        assert collect_sorted_rows(log_df, *log_columns) == [
            ("failed", 0, 0, 0, 0, 0),
            expected,
        ]
    assert table.read().count() == 2


@pytest.mark.parametrize("is_live", [False, True])
def test_token_pagination_stops_consistently_for_live_and_recorded_responses(
    frame, warehouse, is_live
):
    page = json.dumps([ride(1.5), ride("x")])
    # Synthetic responses for each feed, as (page token, status, body, next token).
    feeds = [
        [(None, 503, None, "x"), (None, 200, "[]", ""), ("", 200, page, None)],
        [(None, 200, page, "a"), ("a", 200, page, "a")],
        [(None, 200, page, "lost")],
        [(None, 200, "[1]", "a"), ("a", 200, page, None)],
        [(None, 429, None, None)] * 3 + [(None, 200, page, None)],
        [("a", 200, page, None)],
    ]

    def fake_send(request, attempt, secret):
        responses = [
            row for row in feeds[request["feed_id"]] if row[0] == request["page_token"]
        ]
        if attempt > len(responses):
            return None
        _, status, body, next_token = responses[attempt - 1]
        return Response(status, None, body, {"next": next_token})

    rows = [
        (feed_id, 1, *row, None) for feed_id, feed in enumerate(feeds) for row in feed
    ]
    schema = (
        "response_id bigint, feed_id bigint, poll_no int, page_token string, http_status int, "
        "body_text string, next_token string, retry_after int"
    )
    archive = ResponseArchive(frame(schema, *[(n, *row) for n, row in enumerate(rows)]))
    paginate_live = partial(
        follow_tokens, Client(fake_send), make_header_token_extractor("Next")
    )
    paginate = (
        paginate_live if is_live else partial(archive.follow_tokens, Client(fake_send))
    )
    for _ in range(2):
        assert collect_sorted_rows(
            load_by_token(warehouse.table("rides"), archive.listings(), paginate)
        ) == [
            (0, 1, "end", 3, 2, 2, 1.5),
            (1, 1, "loop", 2, 2, 0, None),
            (2, 1, "failed", 1, 1, 0, None),
            (3, 1, "bad_body", 1, 0, 0, None),
            (4, 1, "failed", 3, 0, 0, None),
            (5, 1, "failed", 0, 0, 0, None),
        ]
    assert warehouse.read("rides").count() == 2


def test_cursor_field_is_configurable(spark, warehouse):
    archive = recorded(spark, {(1, 1): [[ride(1), ride(5)], []]})
    load_args = (warehouse.table("rides"), archive.listings(), archive.pager())
    assert collect_sorted_rows(
        load_poll_incrementally(*load_args, "Total_Amt", "2"),
        "loaded_rows",
        "mark_after",
    ) == [(1, 5)]
    with pytest.raises(ValueError, match="no field"):
        load_poll_incrementally(*load_args, "Typo")


@pytest.mark.parametrize(
    "body", [None, "[{}, 1]", '[{"Total_Amt": NaN}]', '[{"a": 1}', "{}"]
)
def test_payment_resource_yields_no_rows_for_invalid_body(body):
    assert not list(ride_payments.generate({"response_id": 1, "body_text": body}))
