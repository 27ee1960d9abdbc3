"""Measure the files, blocks and row groups that contain a query's matching rows."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.files import resolve_filesystem


def matching_blocks(scan_df: DataFrame, condition: Column) -> DataFrame:
    """Summarize the blocks of a table scan that contain at least one row matching `condition`.

    Returns one row with `matching_files`, `matching_blocks`, and the total `block_rows` and
    `block_bytes` of those blocks. A block is a Spark file split (a byte range), and a row group
    belongs to the block containing its midpoint. A query may also read blocks with no matches.
    """
    blocks = scan_df.groupBy(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    ).agg(F.count("*").alias("rows"), F.bool_or(condition).alias("matches"))
    return blocks.filter("matches").agg(
        F.count_distinct("file_path").alias("matching_files"),
        F.count("*").alias("matching_blocks"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("block_rows"),
        F.coalesce(F.sum("file_block_length"), F.lit(0)).alias("block_bytes"),
    )


def measure_column_bytes(filtered_df: DataFrame, columns: Collection[str]) -> int:
    """Return the compressed size of `columns` in the row groups holding a filtered scan's rows."""

    def measure_file(bitmap: pa.Table) -> pa.Table:
        file_system, fs_path = resolve_filesystem(
            unquote(bitmap["file_path"][0].as_py())
        )
        footer = pq.read_metadata(fs_path, filesystem=file_system)
        row_groups = list(map(footer.row_group, range(footer.num_row_groups)))
        bits = np.unpackbits(
            bitmap["bits"].to_numpy().view(np.uint8), bitorder="little"
        )
        word_indexes, bit_offsets = np.nonzero(bits.reshape(-1, 64))
        row_indexes = 64 * bitmap["word"].to_numpy()[word_indexes] + bit_offsets
        group_indexes = np.unique(
            np.cumsum([g.num_rows for g in row_groups]).searchsorted(
                row_indexes, "right"
            )
        )
        chunks = (
            row_groups[i].column(j)
            for i in group_indexes
            for j in range(footer.num_columns)
        )
        size = sum(
            c.total_compressed_size for c in chunks if c.path_in_schema in columns
        )
        return pa.table({"size": [size]})

    row_positions = filtered_df.select("_metadata.file_path", "_metadata.row_index")
    bitmaps = row_positions.groupBy(
        "file_path", F.expr("row_index DIV 64").alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(row_index % 64)))").alias("bits"))
    sizes = bitmaps.groupBy("file_path").applyInArrow(measure_file, "size bigint")
    return sizes.agg(F.sum("size")).first()[0] or 0
