"""Shared helpers for corpus operators: input projection, lookup joins and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.operators.frames import estimate_source_sizes
from farelake.session import materialized

Columns = Mapping[str, object]

CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's size, which caps the row count when texts are empty.
ROW_BYTES = 256
# IDs and hashes take roughly 10x their on-disk size in a hash table.
MAX_LOOKUP_BYTES = 8 << 20
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def sanitize_text(column: str = "text") -> Column:
    """Return `column` as `text`, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_text_columns(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid clashes with intermediate columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_cols
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's source files are small enough to broadcast."""
    return sum(estimate_source_sizes(df)) <= MAX_LOOKUP_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized DataFrame; larger ones use a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its actual size is small enough."""
    return broadcast_if_small(materialized(rows))


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) indices of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with at most `max_bytes` of text beyond the first row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, end in iter_runs(np.cumsum(row_sizes) // max_bytes):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to list or array.

    Spark's default batch size assumes short rows, and each batch is copied several times off-heap.
    To limit memory use, `BATCH_BYTES` is applied to the session unless it is already configured.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES[0], None) is None:
        rows.sparkSession.conf.set(*BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole texts, so task memory scales with the longest text."""
    return map_batches(
        texts, lambda batches: map(func, iter_chunks(batches, max_bytes)), schema
    )


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose rows are the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
