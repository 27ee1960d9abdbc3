"""Pack documents into cost-balanced training sequences.

With attention masked between documents, a sequence's cost is the sum of its segment costs, and a
segment of n tokens costs `linear * n + quadratic * n**2`. Segments are assigned, longest first, to
the lowest-cost sequence with enough space. Documents are hash-partitioned into bounded-size pools
that are packed independently, so the result does not depend on the input partitioning.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import Columns, iter_chunks, map_batches, select_text_columns
from farelake.llm.tokens import ID_TYPE, TextEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_POOL_SHIFT = 32
_ENCODE_BATCH_BYTES = 4 << 20
# Per-document overhead added to the text size when sizing pools.
_DOCUMENT_BYTES = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cost model.

    The default cost models a transformer with hidden size 1024, where attention takes as long as
    the rest of the model at 6 * 1024 tokens. A segment that fits in no sequence is split to fill
    the largest gap. If that gap is below `min_fragment`, it starts a new sequence instead.
    """

    capacity: int = 1024
    end_id: int = 0
    linear: float = 1.0
    quadratic: float = 1 / 6144
    min_fragment: int = 8

    def cost(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """A document segment of `length` tokens from `start`, placed in a sequence at `offset`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize and pack `documents` (`doc_id`, `text`), one row per segment (`SEGMENT_SCHEMA`).

    Each document is encoded as its token ids followed by `end_id`. The `ids` column stores a
    segment's tokens as little-endian 32-bit values. Sequence ids are unique but not consecutive.
    Each pool holds about `pool_bytes` of text. `tokenizer_file` is read on the driver and
    broadcast; it defaults to `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR
    environment variable.

    Null or empty texts encode to just `end_id`, and long texts span as many sequences as needed.
    Duplicate rows are packed once, and rows without an id are packed with a null id. Segments of
    equal length are ordered by id. Other columns are ignored, and empty input returns an empty
    result.
    """
    texts = select_text_columns(documents)
    doc_bytes = F.octet_length("text").cast("long") + _DOCUMENT_BYTES
    n_pools = math.ceil((texts.agg(F.sum(doc_bytes)).first()[0] or 1) / pool_bytes)
    sc = documents.sparkSession.sparkContext
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = sc.broadcast({"definition": path.read_text(encoding="utf-8")})

    def get_encoder() -> TextEncoder:
        """Return the encoder, cached in the broadcast value that a worker reuses across tasks."""
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        return tokenizer_broadcast.value["encoder"]

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for chunk in iter_chunks(batches, _ENCODE_BATCH_BYTES):
            token_ids = get_encoder().encode(chunk["text"])
            yield from zip(
                chunk["pool"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                token_ids,
                strict=True,
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pool_id, rows in groupby(encode_batches(batches), itemgetter(0)):
            _, doc_ids, token_ids = zip(*rows, strict=True)
            yield _pack_pool(pool_id, doc_ids, token_ids, config)

    partitioned_texts = (
        texts.withColumn("pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)))
        .repartition("pool")
        .distinct()
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    return map_batches(partitioned_texts, pack_partition, SEGMENT_SCHEMA)


def assemble_sequences(
    segments: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    Returns `sequence_id`, segment `lengths`, `cost`, `padding` and `ids`. A sequence is padded to
    capacity unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("used"),
    )
    padding = F.when(F.bit_count("used") == 1, 0).otherwise(
        config.capacity - F.col("used")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = ((F.col("used") + padding) * ID_TYPE.itemsize).cast("int")
    cost = F.aggregate("pieces.length", F.lit(0.0), lambda acc, n: acc + config.cost(n))
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("lengths"),
        cost.alias("cost"),
        padding.alias("padding"),
        F.rpad(
            token_ids, padded_bytes, F.lit(np.array([pad_id], ID_TYPE).tobytes())
        ).alias("ids"),
    )


def assign_to_sequences(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[Placement]:
    """Assign document segments, longest first, to the lowest-cost sequence with enough space.

    Starts with the minimum number of sequences that can hold documents of the given `lengths`.
    """
    segment_heap = [
        (-min(config.capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, config.capacity)
    ]
    heapq.heapify(segment_heap)
    # A sequence stays in `space_heap` until the current segment fits. Segment lengths never
    # increase, so any later segment fits too.
    cost_heap: list[tuple[float, int, int]] = []
    n_sequences = math.ceil(sum(lengths) / config.capacity)
    space_heap = [(-config.capacity, 0.0, sequence) for sequence in range(n_sequences)]
    while segment_heap:
        neg_size, doc_index, start = heapq.heappop(segment_heap)
        length = -neg_size
        while space_heap and -space_heap[0][0] >= length:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_size))
        if cost_heap:
            cost, sequence, free_space = heapq.heappop(cost_heap)
        elif space_heap and -space_heap[0][0] >= config.min_fragment:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_size
            heapq.heappush(
                segment_heap, (free_space - length, doc_index, start + free_space)
            )
            length = free_space
        else:
            cost, sequence, free_space = 0.0, n_sequences, config.capacity
            n_sequences += 1
        yield Placement(
            doc_index, start, length, sequence, config.capacity - free_space
        )
        if free_space > length:
            heapq.heappush(
                space_heap, (length - free_space, cost + config.cost(length), sequence)
            )


def _pack_pool(
    pool_id: int,
    doc_ids: Sequence[int | None],
    token_ids: Iterable[np.ndarray],
    config: PackingConfig,
) -> Columns:
    end_token = np.array([config.end_id], ID_TYPE)
    tokens = [np.concatenate([ids, end_token]) for ids in token_ids]
    placements = list(
        assign_to_sequences([len(doc_tokens) for doc_tokens in tokens], config)
    )
    return {
        "doc_id": [doc_ids[p.document] for p in placements],
        "start": [p.start for p in placements],
        "length": [p.length for p in placements],
        "doc_tokens": [len(tokens[p.document]) for p in placements],
        "sequence_id": [(pool_id << _POOL_SHIFT) + p.sequence for p in placements],
        "offset": [p.offset for p in placements],
        "ids": [
            tokens[p.document][p.start : p.start + p.length].tobytes()
            for p in placements
        ],
    }
