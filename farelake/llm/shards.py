"""Shuffle large numbers of small integer records by packing thousands into each binary row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.frames import Columns, sizes_to_offsets
from farelake.llm.text import mix64, utf8_bytes
from farelake.operators.frames import estimate_source_sizes

SHARD_SCHEMA = "shard long, records binary"
SHARD_BYTES = 4 << 20


def shard_count(df: DataFrame) -> int:
    """Return a shard count for materialized `df`: one per `SHARD_BYTES`, at least four per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(sum(estimate_source_sizes(df)) // SHARD_BYTES, 4 * n_cores)


def packed(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of `records` into a binary column, one value per consecutive offset pair."""
    records = np.ascontiguousarray(records, np.int64)
    byte_offsets = np.asarray(offsets, np.int64) * records.shape[1] * records.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.ravel())]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_records(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into records of `width` integers and their source row indices."""
    data, offsets = utf8_bytes(column)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets) // (8 * width))
    return data.view(np.int64).reshape(-1, width), rows


def partition_records(records: np.ndarray, keys: np.ndarray, n_shards: int) -> Columns:
    """Hash-partition `records` by `keys` into one `SHARD_SCHEMA` row per non-empty shard."""
    shard_ids = (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    sizes = np.bincount(shard_ids)
    non_empty = np.flatnonzero(sizes)
    sorted_records = records.take(np.argsort(shard_ids, kind="stable"), axis=0)
    return {
        "shard": non_empty,
        "records": packed(sorted_records, sizes_to_offsets(sizes[non_empty])),
    }


def map_shards(
    df: DataFrame, width: int, func: Callable[[np.ndarray], Columns], schema: str
) -> DataFrame:
    """Group `SHARD_SCHEMA` rows by shard and apply `func` to each shard's unpacked records."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            func(unpack_records(shard["records"].combine_chunks(), width)[0])
        )

    return df.groupBy("shard").applyInArrow(process_shard, schema)
