"""Subcommands that load JSON from the ride API or from files."""

from __future__ import annotations

import math
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.api import loads
from farelake.cli.commands import command, fail_if_any, option, show
from farelake.nested import destinations
from farelake.nested.loader import load_documents, read_json_lines
from farelake.nested.normalize import DocumentType
from farelake.nested.rides import RIDES
from farelake.session import literal_frame
from farelake.sources import http, tokens
from farelake.sources.archive import ResponseArchive
from farelake.sources.database import Database
from farelake.sources.paging import EMPTY_PAGE, END, Paginator
from farelake.tables.loads import APPEND, DISPOSITIONS, REPLACE
from farelake.tables.warehouse import Warehouse

POLL = (
    option("--table", default="rides"),
    option("--poll", type=int, default=1, help="the number of this poll"),
    option(
        "--feeds", type=int, nargs="+", default=[1], help="the feeds to ask a URL for"
    ),
    option("--rate", type=float, default=math.inf, help="most requests per second"),
    option("--token-variable", help="environment variable that holds the secret"),
    option(
        "--key-header", help="send the secret in this header, not as a bearer token"
    ),
    option("--key-parameter", help="send the secret in this URL parameter"),
    option("--user", help="send the secret as this user's password"),
)
API = (
    option(
        "--source",
        required=True,
        help="a URL that holds {page_no} and may hold {feed_id}, or a Parquet archive of responses",
    ),
    option("--first-page", type=int, default=1),
    *POLL,
)
DOCUMENTS = (
    option("files", nargs="+", help="files with one JSON document per line"),
    option(
        "--table",
        default=RIDES.name,
        help="the root table; 'rides' has a declared core",
    ),
)


@command(*API, option("--disposition", choices=(REPLACE, APPEND), default=REPLACE))
def load_api(warehouse: Warehouse, args: Namespace) -> None:
    """Load one poll of the ride API, replacing or appending to the existing rides."""
    listings, paginator = _build_listings_and_pager(warehouse.spark, args)
    status = loads.load_poll(
        warehouse.table(args.table), listings, paginator, args.disposition
    )
    show(status.orderBy("feed_id"))
    fail_if_any(status.filter(F.col("stop_reason") != EMPTY_PAGE), "listings broke off")


@command(
    *API,
    option("--cursor", default=loads.DEFAULT_CURSOR, help="the record field to follow"),
    option("--initial-value", default=loads.DEFAULT_INITIAL_VALUE),
)
def load_api_incremental(warehouse: Warehouse, args: Namespace) -> None:
    """Append only the new rides from one poll, based on the stored watermark."""
    listings, paginator = _build_listings_and_pager(warehouse.spark, args)
    table = warehouse.table(args.table)
    log = loads.load_poll_incrementally(
        table, listings, paginator, args.cursor, args.initial_value
    )
    show(log.orderBy("feed_id"))
    fail_if_any(log.filter(F.col("load_status") == "failed"), "listings broke off")


@command(
    option(
        "--source",
        required=True,
        help="a URL that holds {page_token} and may hold {feed_id}",
    ),
    option(
        "--next-header", default="Next-Token", help="the header that has the next token"
    ),
    option(
        "--next-field", help="the field of the body that has the next token instead"
    ),
    option(
        "--records-path", nargs="+", default=[], help="the keys above a body's records"
    ),
    *POLL,
)
def load_api_by_token(warehouse: Warehouse, args: Namespace) -> None:
    """Load one poll of a ride API that uses token pagination."""
    field_extractor = args.next_field and tokens.make_field_token_extractor(
        args.next_field
    )
    token_extractor = field_extractor or tokens.make_header_token_extractor(
        args.next_header
    )
    paginate = partial(tokens.follow_tokens, _client(args), token_extractor)
    listings = _listings(warehouse.spark, args)
    status = loads.load_by_token(
        warehouse.table(args.table), listings, paginate, args.records_path
    )
    show(status.orderBy("feed_id"))
    fail_if_any(status.filter(F.col("end_reason") != END), "listings broke off")


@command(
    *DOCUMENTS,
    option("--disposition", choices=DISPOSITIONS, default=REPLACE),
    option("--key", help="path of the string that identifies a document"),
    option(
        "--load-id",
        help="give the same id again to repeat an append without doubling it",
    ),
)
def load_json(warehouse: Warehouse, args: Namespace) -> None:
    """Normalize nested JSON documents into a root table and child tables."""
    base_type = _document_type(args)
    document_type = DocumentType(
        base_type.name, base_type.fields, args.key or base_type.key
    )
    raw_documents = read_json_lines(warehouse.spark, args.files)
    show(
        load_documents(
            warehouse, raw_documents, document_type, args.disposition, args.load_id
        )
    )


@command(
    *DOCUMENTS,
    option("--destination", help="a JDBC URL or a lake folder; default: the warehouse"),
    option("--user"),
    option(
        "--password-variable",
        help="environment variable that holds the database password",
    ),
)
def send_json(warehouse: Warehouse, args: Namespace) -> None:
    """Normalize nested JSON documents into any destination, with the namespace as the dataset."""
    spark = warehouse.spark
    if args.destination is None:
        destination = destinations.WarehouseDestination(spark)
    elif args.destination.startswith("jdbc:"):
        database = Database(args.destination, args.user, args.password_variable)
        destination = destinations.DatabaseDestination(spark, database)
    else:
        destination = destinations.LakeDestination(spark, args.destination)
    raw_documents = read_json_lines(spark, args.files)
    destinations.load_to(
        destination, warehouse.namespace, _document_type(args), raw_documents
    )


def _document_type(args: Namespace) -> DocumentType:
    return RIDES if args.table == RIDES.name else DocumentType(args.table)


def _build_listings_and_pager(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Paginator]:
    if "{page_no}" not in args.source:
        archive = ResponseArchive(
            spark.read.parquet(args.source).filter(F.col("poll_no") == args.poll)
        )
        return archive.listings(), archive.pager(args.first_page)
    return _listings(spark, args), Paginator(_client(args).fetch, args.first_page)


def _listings(spark: SparkSession, args: Namespace) -> DataFrame:
    listings = [(feed_id, args.poll) for feed_id in set(args.feeds)]
    return literal_frame(spark, listings, "feed_id bigint, poll_no int")


def _client(args: Namespace) -> http.Client:
    auth_methods = {
        http.key_in_header: args.key_header,
        http.key_in_url: args.key_parameter,
        http.basic_authentication: args.user,
    }
    authenticate = next(
        (method(name) for method, name in auth_methods.items() if name),
        http.BEARER_TOKEN,
    )
    endpoint = http.Endpoint(args.source, authenticate=authenticate)
    return http.Client(
        endpoint, requests_per_second=args.rate, token_variable=args.token_variable
    )
