"""Load a user-defined resource into the table of the same name, in full or incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.changes.cursor import IncrementalTable
from farelake.changes.merge import merge_batch
from farelake.functions.text_types import typed_literal
from farelake.nested.loader import load_documents
from farelake.nested.normalize import DocumentType
from farelake.operators.ranking import descending
from farelake.session import materialized, scratch_scope
from farelake.sources.resources import CHECKPOINT_MARKER, Resource
from farelake.tables.loads import (
    APPEND,
    LOAD_LAYOUT,
    MERGE,
    with_load_partition,
    new_load_id,
    write_load,
)
from farelake.tables.warehouse import Warehouse

START_WATERMARK = "_start_mark"

_SCOPE_COLUMN = "_resource"


def load_resource(
    warehouse: Warehouse, resource: Resource, parameters: DataFrame
) -> None:
    """Run a resource once per row of `parameters` and write its records as one load.

    Records without a declared schema are normalized; the first column of `parameters` must then
    be unique. With a cursor, only new records are appended, and `_start_mark` holds the watermark
    that was passed to the generator.
    """
    table = warehouse.table(resource.name)
    load_id = new_load_id()
    with scratch_scope():
        if resource.cursor:
            _append_new(warehouse, resource, parameters, load_id)
        elif resource.schema is None:
            raw_documents = resource.deliveries(parameters, parameters.columns[0])
            document_type = DocumentType(resource.name, key=resource.key)
            load_documents(
                warehouse, raw_documents, document_type, resource.disposition, load_id
            )
        elif resource.disposition == MERGE:
            records = materialized(resource.records(parameters))
            merge_batch(
                table, records, load_id, [resource.key], descending(*records.columns)
            )
        elif resource.disposition == APPEND:
            write_load(table, resource.records(parameters), load_id)
        else:
            table.replace(
                with_load_partition(resource.records(parameters), load_id), LOAD_LAYOUT
            )


def _append_new(
    warehouse: Warehouse, resource: Resource, parameters: DataFrame, load_id: str
) -> None:
    schema = StructType.fromDDL(resource.schema)
    initial = typed_literal(
        resource.initial_value, schema[resource.cursor].dataType.simpleString()
    )
    table = warehouse.table(resource.name)
    target = IncrementalTable(
        table, [_SCOPE_COLUMN], resource.cursor, initial, schema.names
    )

    def add_watermark(df: DataFrame, col_name: str) -> DataFrame:
        return target.with_marks(
            df.withColumn(_SCOPE_COLUMN, F.lit(resource.name)), col_name
        )

    # Materialize eagerly, because rerunning the generator may yield different records.
    records = materialized(
        resource.records(
            add_watermark(parameters, CHECKPOINT_MARKER).drop(_SCOPE_COLUMN)
        )
    )
    target.append_new(add_watermark(records, START_WATERMARK), load_id)
