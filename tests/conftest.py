"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from farelake.session import literal_frame, get_or_create_session, temporary_setting
from farelake.sources.database import Database
from farelake.tables.warehouse import Warehouse
from tests.support import InjectedFailure, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a DST time zone to catch time-zone-dependent results."""
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty("derby.stream.error.file", str(root / "derby.log"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_frame(spark, rows, schema)


@pytest.fixture
def zones(frame: Callable[..., DataFrame]) -> DataFrame:
    """Return a zone lookup with two IDs sharing a name, a placeholder and null attributes."""
    return frame(
        "locationid bigint, borough string, zone string, service_zone string",
        (1, "East", "Harbour", "Boro Zone"),
        (2, "West", "Hill", "Yellow Zone"),
        (3, "East", "Harbour", "Boro Zone"),
        (4, "Unknown", "NA", "N/A"),
        (5, None, None, None),
    )


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_setting(spark, key, str(value))
        )


@pytest.fixture
def session_database(
    spark: SparkSession, setting: Callable[[str, object], None]
) -> Database:
    """Create an embedded database and set its URL in the session config."""
    database = Database.embedded(spark)
    setting("spark.farelake.database.url", database.url)
    return database


@pytest.fixture
def stopped_at() -> Callable[..., AbstractContextManager]:
    """Provide a context manager that injects a failure into a function and expects it to raise.

    If `when` is given, only calls whose positional arguments satisfy it fail.
    """

    @contextmanager
    def inject_failure(
        target: object, name: str, when: Callable[..., bool] | None = None
    ) -> Iterator[None]:
        original = getattr(target, name)

        def maybe_fail(*args: object, **kwargs: object) -> object:
            if when is None or when(*args):
                raise InjectedFailure("stopped by the test")
            return original(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="by the test"
        ):
            patch.setattr(target, name, maybe_fail)
            yield

    return inject_failure
