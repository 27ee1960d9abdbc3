"""Load JSON documents into root and child tables by replace, append or merge."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.changes.merge import replace_groups
from farelake.functions import variants
from farelake.nested.names import LEVEL_SEPARATOR, parse_path
from farelake.nested.normalize import DOCUMENT, MISFIT_SUFFIX, DocumentType, normalize
from farelake.operators.frames import ensure_min_partitions, union_with_tag
from farelake.operators.ranking import descending, first_per_key
from farelake.session import (
    cached,
    literal_frame,
    materialized,
    run_concurrently,
    scratch_scope,
    temporary_setting,
)
from farelake.tables.loads import (
    APPEND,
    LOAD_LAYOUT,
    DISPOSITIONS,
    LOAD_ID,
    LOAD_PARTITION,
    MERGE,
    REJECTS_SUFFIX,
    REPLACE,
    ROW_ID,
    with_load_partition,
    new_load_id,
    read_load,
    write_load,
)
from farelake.tables.warehouse import Warehouse

DELIVERY_ID = "_delivery_id"
DOCUMENT_KEY = "_document_key"

# Shredding stores one column per field, which would force every reader to reassemble the document.
_DISABLE_VARIANT_SHREDDING = ("spark.sql.variant.inferShreddingSchema", "false")


def read_json_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read JSON Lines files as deliveries, with ids that sort by file and then by line."""
    delivery_id = F.format_string(
        "%s:%019d:%019d",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(list(patterns))
    deliveries = lines.select(
        delivery_id.alias("delivery_id"), F.col("value").alias("doc_text")
    )
    return deliveries.filter(F.trim("doc_text") != "")


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse `doc_text` into `_document`, which is null unless the text is a single JSON object."""
    parsed = variants.with_parsed_json(
        ensure_min_partitions(deliveries), DOCUMENT, "doc_text"
    )
    document = F.col(DOCUMENT)
    return parsed.withColumn(DOCUMENT, F.when(variants.is_object(document), document))


def filter_valid_documents(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that contain a JSON object, parsed into `_document`."""
    return (
        parse_deliveries(deliveries)
        .filter(F.col(DOCUMENT).isNotNull())
        .drop("doc_text")
    )


@contextmanager
def normalized_tables(
    deliveries: DataFrame, document_type: DocumentType
) -> Iterator[dict[str, DataFrame]]:
    """Yield the root, child and reject tables of one load, keyed by name.

    The documents are parsed once and cached for the duration of the `with` block.
    """
    with scratch_scope(), cached(
        _validate_deliveries(deliveries, document_type, REPLACE)
    ) as validated:
        tables = normalize(
            _get_accepted_documents(validated, REPLACE, new_load_id()), document_type
        )
        yield tables | {
            document_type.name + REJECTS_SUFFIX: _get_rejected_deliveries(validated)
        }


@scratch_scope()
def load_documents(
    warehouse: Warehouse,
    deliveries: DataFrame,
    document_type: DocumentType,
    disposition: str = REPLACE,
    load_id: str | None = None,
) -> DataFrame:
    """Normalize one load of documents and write all of its tables.

    `deliveries` must have `doc_text` and a unique `delivery_id`. The id and any extra columns are
    stored with an underscore prefix. Documents that cannot be loaded go to `<name>_rejects`.

    - 'replace' overwrites the tables with this load.
    - 'append' adds this load; reusing a `load_id` overwrites that load instead of duplicating it.
    - 'merge' upserts the latest delivery per key, replacing that key's rows in every table.

    Rerunning an interrupted load restores consistency across all tables. Returns a report with
    each table's row count for this load.
    """
    if disposition not in DISPOSITIONS:
        raise ValueError(
            f"disposition must be one of {DISPOSITIONS}, not {disposition!r}"
        )
    if disposition == MERGE and not document_type.key:
        raise ValueError(
            f"documents of type {document_type.name!r} have no key to merge by"
        )
    start_time, load_id = time.monotonic(), load_id or new_load_id()
    existing_tables = _read_root_and_child_tables(warehouse, document_type.name)
    # Replace resets the schema; the other dispositions must conform to the existing column types.
    existing_types = {
        name: dict(df.dtypes)
        for name, df in existing_tables.items()
        if disposition != REPLACE
    }

    with cached(
        _validate_deliveries(deliveries, document_type, disposition)
    ) as validated:
        documents = _get_accepted_documents(validated, disposition, load_id)
        # A child table with no rows in this load may still have stale rows to delete.
        output_dfs = {name: df.limit(0) for name, df in existing_tables.items()}
        output_dfs.update(normalize(documents, document_type, existing_types))

        def write_table(name: str, df: DataFrame, mode: str) -> None:
            table = warehouse.table(name)
            if mode == REPLACE:
                table.replace(with_load_partition(df, load_id), LOAD_LAYOUT)
            elif mode == APPEND:
                write_load(table, df, load_id)
            else:
                merge_keys = documents.select(DOCUMENT_KEY)
                replace_groups(
                    table, df, merge_keys, load_id, document_type.key_buckets
                )

        writes = {
            name: partial(write_table, name, df, disposition)
            for name, df in output_dfs.items()
        }
        rejects_table = document_type.name + REJECTS_SUFFIX
        writes[rejects_table] = partial(
            write_table,
            rejects_table,
            _get_rejected_deliveries(validated),
            APPEND if disposition == MERGE else disposition,
        )
        run_concurrently(warehouse.spark, writes.values())
    return _build_load_report(
        warehouse, list(writes), load_id, time.monotonic() - start_time
    )


def summarize_schema_evolution(
    df: DataFrame, batch_col: str = "_batch_no"
) -> DataFrame:
    """Summarize each data column of a normalized table.

    Reports the first batch that populated the column and its non-null and null row counts.
    """
    column_stats = []
    for name in df.columns:
        if (
            name.startswith("_")
            or name.endswith(MISFIT_SUFFIX)
            or name == LOAD_PARTITION
        ):
            continue
        is_populated = F.col(name).isNotNull()
        if name + MISFIT_SUFFIX in df.columns:
            is_populated |= F.col(name + MISFIT_SUFFIX).isNotNull()
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.min(F.when(is_populated, F.col(batch_col))).alias("first_batch"),
                F.count_if(is_populated).alias("filled_rows"),
                (F.count("*") - F.count_if(is_populated)).alias("null_rows"),
            )
        )
    if not column_stats:
        schema = (
            "column_name string, first_batch int, filled_rows bigint, null_rows bigint"
        )
        return literal_frame(df.sparkSession, [], schema)
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def _validate_deliveries(
    deliveries: DataFrame, document_type: DocumentType, disposition: str
) -> DataFrame:
    """Parse the deliveries and set a rejection `reason` on those that cannot be loaded."""
    renames = {name: f"_{name}" for name in deliveries.columns if name != "doc_text"}
    parsed = parse_deliveries(deliveries.withColumnsRenamed(renames))
    reason = F.when(F.col(DOCUMENT).isNull(), "invalid")
    if document_type.key:
        key = variants.get_at_path(F.col(DOCUMENT), parse_path(document_type.key))
        parsed = variants.select_typed(
            parsed, parsed.columns, {DOCUMENT_KEY: (key, "string")}
        )
    if disposition == MERGE:
        reason = reason.when(F.col(DOCUMENT_KEY).isNull(), "no_key")
    validated = parsed.withColumn("reason", reason)
    return validated.withColumn(
        "doc_text", F.when(F.col("reason").isNotNull(), F.col("doc_text"))
    )


def _get_accepted_documents(
    validated: DataFrame, disposition: str, load_id: str
) -> DataFrame:
    """Return the valid documents with load and row ids, deduplicated by key when merging."""
    documents = validated.filter("reason IS NULL").drop("doc_text", "reason")
    if disposition == MERGE:
        latest = first_per_key(documents, [DOCUMENT_KEY], descending(DELIVERY_ID))
        with temporary_setting(validated.sparkSession, *_DISABLE_VARIANT_SHREDDING):
            documents = materialized(latest)
    row_id = F.md5(F.concat_ws("/", F.lit(load_id), DELIVERY_ID))
    return documents.withColumns({LOAD_ID: F.lit(load_id), ROW_ID: row_id})


def _get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").drop(DOCUMENT, DOCUMENT_KEY)


def _read_root_and_child_tables(
    warehouse: Warehouse, root: str
) -> dict[str, DataFrame]:
    """Read any existing root and child tables, keyed by name."""
    table_names = [
        n
        for n in warehouse.names()
        if n == root or n.startswith(root + LEVEL_SEPARATOR)
    ]
    return {name: warehouse.table(name).read() for name in table_names}


def _build_load_report(
    warehouse: Warehouse,
    table_names: Sequence[str],
    load_id: str,
    elapsed_seconds: float,
) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    counts = {
        name: read_load(warehouse.table(name), load_id).agg(row_count)
        for name in table_names
    }
    return union_with_tag(counts, "table_name").withColumns(
        {"load_id": F.lit(load_id), "elapsed_seconds": F.lit(elapsed_seconds)}
    )
