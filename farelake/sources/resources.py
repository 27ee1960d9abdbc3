"""Resources: user-defined record generators that run on executors and are exposed as tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.session import materialized
from farelake.tables.loads import APPEND, DISPOSITIONS, MERGE

Record = Mapping[str, Any]
Generator = Callable[[Record], Iterable[Record | Iterable[Record]]]

RECORDS_PER_BATCH = 10_000
CHECKPOINT_MARKER = "mark"


@dataclass(frozen=True)
class Resource:
    """Wraps a generator that takes one parameter row and yields records or pages of records.

    Records are emitted in batches, so a generator may yield more than fits in memory.
    `disposition` sets the write mode, and `key` is the merge key. If a `cursor` field is set,
    the parameter row also contains the stored high-water mark under 'mark', which starts at
    `initial_value`.
    """

    name: str
    generate: Generator
    schema: str | None = None
    disposition: str = APPEND
    key: str | None = None
    cursor: str | None = None
    initial_value: object = None

    def __post_init__(self) -> None:
        if self.disposition not in DISPOSITIONS or (
            self.disposition == MERGE and not self.key
        ):
            raise ValueError(
                f"disposition must be one of {DISPOSITIONS}, and a merge needs a key"
            )
        supports_cursor = (
            self.schema
            and self.initial_value is not None
            and self.disposition == APPEND
        )
        if self.cursor and not supports_cursor:
            raise ValueError(
                "a cursor needs a schema and an initial value, and only appends"
            )

    def records(self, parameters: DataFrame) -> DataFrame:
        """Return all generated records with the declared schema."""
        if self.schema is None:
            raise ValueError(
                f"{self.name} declares no schema; normalize its deliveries instead"
            )
        return _flat_map(parameters, self._records, self.schema)

    def run(self, parameters: DataFrame) -> DataFrame:
        """Register the records as a temporary view named after the resource and return it."""
        self.records(parameters).createOrReplaceTempView(self.name)
        return parameters.sparkSession.table(self.name)

    def deliveries(self, parameters: DataFrame, key: str) -> DataFrame:
        """Return records of any nesting depth as JSON documents to normalize.

        `key` is the column that identifies a parameter row.
        """

        def generate_documents(parameter_row: Record) -> Iterator[Record]:
            for item_no, record in enumerate(self._records(parameter_row)):
                doc_text = json.dumps(dict(record), default=str)
                yield {
                    "delivery_id": f"{parameter_row[key]}/{item_no:019d}",
                    "doc_text": doc_text,
                }

        # Materialize immediately, because rerunning the generator may yield different records.
        return materialized(
            _flat_map(
                parameters, generate_documents, "delivery_id string, doc_text string"
            )
        )

    def _records(self, parameter_row: Record) -> Iterator[Record]:
        for record_or_page in self.generate(parameter_row):
            yield from (
                [record_or_page]
                if isinstance(record_or_page, Mapping)
                else record_or_page
            )


def resource(
    schema: str | None = None, name: str | None = None, **options: Any
) -> Callable[[Generator], Resource]:
    """Declare a generator function as a resource, named after the function by default."""
    return lambda generate: Resource(
        name or generate.__name__, generate, schema, **options
    )


def _flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        )
        for chunk in batched(records, RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)
