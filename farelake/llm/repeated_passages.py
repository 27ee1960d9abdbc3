"""Remove repeated passages from a corpus using relative Lempel-Ziv parsing.

All earlier text serves as the reference. Parsing every document against all of it would be
quadratic, so the text is split into blocks, and an index maps each block to only the reference
blocks that can provide a long match (factor):

1. An exact duplicate of an earlier document is a single factor and skips the remaining steps.
2. Each sliding window of words has an anchor: its minimizer, the n-gram with the smallest hash.
   Text whose anchors are unique in the corpus has no duplicates; the rest is split into blocks.
3. The index links each previously seen window in those blocks to a source block containing it.
4. Each block with such a window is factorized word by word against its source blocks.

Fingerprints only select candidate references; removal is based on exact word comparison.
Every table here grows with the corpus, so none is broadcast. Each is materialized before the next
is built, so only one step's shuffle files exist at a time. Anchors and windows are shuffled as
packed records, and a hot key is sent to its shard only once per batch to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    Columns,
    map_batches,
    map_chunks,
    iter_runs,
    select_text_columns,
)
from farelake.llm.lempel_ziv import RelativeParse, merge_spans
from farelake.llm.shards import (
    SHARD_SCHEMA,
    partition_records,
    map_shards,
    packed,
    shard_count,
    unpack_records,
)
from farelake.llm.text import Words, window_hashes
from farelake.session import materialized, scratch_scope

SPANS = "array<struct<start: long, end: long>>"
_LINKS = "doc_id long, start long, source_id long, source_start long"
_BLOCK = ["doc_id", "start"]
_SOURCE = ["source_id", "source_start"]
_POSITION_BITS = (1 << 32) - 1


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, block_words: int = 256
) -> DataFrame:
    """Remove repeated passages of at least `min_words` words from `documents` (`doc_id`, `text`).

    A passage is repeated if it also starts in a document with a smaller id or earlier in the same
    text. Matching always uses the original input, so the first occurrence is kept. Returns
    `doc_id`, `n_words`, `n_removed`, `spans` (the removed word ranges, end-exclusive) and `text`
    (the remaining words, joined by single spaces). Each block is compared with at most
    `block_words` references, regardless of how often its text is duplicated.

    Null text is treated as empty. Rows with a null id cannot be ordered, so they keep all their
    words and are never used as references. Rows that share an id are treated as one document, and
    its spans are removed from each of them. Texts are not truncated, other columns are ignored,
    and empty input produces an empty result.
    """
    texts = select_text_columns(documents)
    with scratch_scope() as persist:
        with scratch_scope() as persist_for_parsing:
            originals, duplicates = _split_originals_and_duplicates(
                texts.where("doc_id IS NOT NULL"), min_words
            )
            duplicates = persist_for_parsing(duplicates)
            recurring = persist_for_parsing(_find_recurring_anchors(originals))
        blocks = materialized(
            _build_candidate_blocks(texts, recurring, min_words, block_words)
        )
        matches = duplicates.union(
            _find_repeated_spans(
                blocks.join(_collect_reference_texts(blocks), _BLOCK), min_words
            )
        )
        spans = persist(
            matches.groupBy("doc_id").agg(
                F.flatten(F.collect_set("spans")).alias("spans")
            )
        )
    return map_chunks(
        _join_texts(texts, spans, "left"),
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, spans {SPANS}, text string",
    )


def _join_texts(texts: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Join document metadata to `texts`, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(metadata.hint("shuffle_hash"), "doc_id", how)


def _compute_anchors(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, anchor position and anchor fingerprint of each window.

    Identical windows have identical anchors, and adjacent windows usually share an anchor.
    """
    anchor_words = max(2 * min_words // 5, 1)
    fingerprints = window_hashes(words.hashes, anchor_words)
    minimizers = (fingerprints & ~_POSITION_BITS) | np.arange(len(fingerprints))
    n_covered = 1
    n_candidates = min_words - anchor_words + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = words.window_starts(min_words)
    positions = minimizers[starts] & _POSITION_BITS
    return starts, positions, fingerprints[positions]


def _split_originals_and_duplicates(
    texts: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return anchors for each text's first occurrence and a full-text span for each duplicate."""

    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        _, positions, anchors = _compute_anchors(words, min_words)
        is_new = np.diff(positions, prepend=-1) != 0
        offsets = np.searchsorted(positions[is_new], words.offsets)
        return {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "n_words": words.counts,
            "anchors": packed(anchors[is_new, None], offsets),
        }

    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = "doc_id long, digest binary, n_words long, anchors binary"
    docs = map_chunks(hashed, extract_anchors, schema).where(
        F.col("n_words") >= min_words
    )
    full_span = F.array(F.struct(F.lit(0), "n_words")).cast(SPANS).alias("spans")
    with scratch_scope() as persist:
        docs = materialized(docs)
        originals = persist(
            docs.groupBy("digest", "anchors").agg(F.min("doc_id").alias("doc_id"))
        )
        duplicates = persist(
            docs.join(originals, "doc_id", "left_anti").select("doc_id", full_span)
        )
    return originals, duplicates


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of `keys`."""
    codes, _ = pd.factorize(keys)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _find_recurring_anchors(originals: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once in the corpus, grouped by document."""
    n_shards = shard_count(originals)

    def partition_anchors(batch: pa.RecordBatch) -> Columns:
        anchors, rows = unpack_records(batch["anchors"], 1)
        anchors, first_idx = anchors[:, 0], _first_occurrence_indices(anchors[:, 0])
        doc_rows, positions = np.divmod(
            pd.unique(rows * len(rows) + first_idx), len(rows)
        )
        doc_ids = batch["doc_id"].to_numpy()[doc_rows]
        records = np.column_stack(
            [doc_ids, anchors[positions], np.bincount(first_idx)[positions] > 1]
        )
        # Later occurrences in the batch are already flagged as recurring and can go to any shard.
        return partition_records(
            records,
            np.where(doc_rows == rows[positions], anchors[positions], doc_ids),
            n_shards,
        )

    def filter_recurring(records: np.ndarray) -> Columns:
        _, anchors, recurs_in_batch = records.T
        recurring = records[
            (recurs_in_batch == 1) | pd.Index(anchors).duplicated(keep=False), :2
        ]
        return partition_records(recurring, recurring[:, 0], n_shards)

    def group_by_document(records: np.ndarray) -> Columns:
        records = records.take(np.argsort(records[:, 0]), axis=0)
        doc_ids, first_idx = np.unique(records[:, 0], return_index=True)
        offsets = np.append(first_idx, len(records))
        return {"doc_id": doc_ids, "recurring": packed(records[:, 1:], offsets)}

    sharded = map_batches(
        originals.select("doc_id", "anchors"),
        partial(map, partition_anchors),
        SHARD_SCHEMA,
    )
    recurring = map_shards(sharded, 3, filter_recurring, SHARD_SCHEMA)
    return map_shards(recurring, 2, group_by_document, "doc_id long, recurring binary")


def _build_candidate_blocks(
    texts: DataFrame, recurring: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Group windows with a recurring anchor into blocks of text, window hashes and anchors."""

    def split_into_blocks(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"])
        starts, _, anchors = _compute_anchors(words, min_words)
        is_recurring = pc.is_in(
            anchors, pa.array(unpack_records(chunk["recurring"], 1)[0][:, 0])
        )
        is_recurring = is_recurring.to_numpy(zero_copy_only=False)
        starts = starts[is_recurring]
        windows = np.column_stack(
            [window_hashes(words.hashes, min_words)[starts], anchors[is_recurring]]
        )
        rows = words.text_of[starts]
        local_starts = starts - words.offsets[rows]
        bounds = np.array(
            list(iter_runs(starts - local_starts % block_words)), np.int64
        ).reshape(-1, 2)
        first_idx = bounds[:, 0]
        last_idx = bounds[:, 1] - 1
        lengths = starts[last_idx] - starts[first_idx] + min_words
        return {
            "doc_id": chunk["doc_id"].take(rows[first_idx]),
            "start": local_starts[first_idx],
            "words": list(map(words.excerpt, starts[first_idx], lengths)),
            "windows": packed(windows, np.append(first_idx, len(starts))),
        }

    schema = "doc_id long, start long, words binary, windows binary"
    return map_chunks(_join_texts(texts, recurring, "inner"), split_into_blocks, schema)


def _link_source_blocks(blocks: DataFrame) -> DataFrame:
    """Link each block to a source block, possibly itself, for every previously seen window.

    The source is the first block in the same batch that contains the window. Only that occurrence
    is sent to the window's shard, where it is linked to the first occurrence in the corpus.
    """
    n_shards = shard_count(blocks)

    def unpack_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        batch = batch.sort_by([(name, "ascending") for name in _BLOCK])
        block_keys = np.column_stack([batch[name].to_numpy() for name in _BLOCK])
        windows, rows = unpack_records(batch["windows"], 2)
        return block_keys, windows, rows, _first_occurrence_indices(windows[:, 0])

    def build_links(targets: np.ndarray, sources: np.ndarray) -> Columns:
        links = np.hstack([targets, sources])
        is_new = np.ones(len(links), bool)
        is_new[1:] = (links[1:] != links[:-1]).any(axis=1)
        return dict(zip(_BLOCK + _SOURCE, links[is_new].T, strict=True))

    def link_within_batch(batch: pa.RecordBatch) -> Columns:
        block_keys, _, rows, first_idx = unpack_batch(batch)
        pairs = (rows * len(block_keys) + rows[first_idx])[
            first_idx != np.arange(len(rows))
        ]
        targets, sources = np.divmod(pd.unique(pairs), len(block_keys))
        return build_links(block_keys[targets], block_keys[sources])

    def partition_windows(batch: pa.RecordBatch) -> Columns:
        block_keys, windows, rows, first_idx = unpack_batch(batch)
        unique_idx = np.flatnonzero(first_idx == np.arange(len(rows)))
        hashes, anchors = windows.take(unique_idx, axis=0).T
        # Partition by anchor so that adjacent windows are co-located and produce a single link.
        return partition_records(
            np.column_stack([block_keys.take(rows[unique_idx], axis=0), hashes]),
            anchors,
            n_shards,
        )

    def link_across_batches(records: np.ndarray) -> Columns:
        records = records.take(np.lexsort((records[:, 1], records[:, 0])), axis=0)
        first_idx = _first_occurrence_indices(records[:, 2])
        duplicate_idx = np.flatnonzero(first_idx != np.arange(len(records)))
        return build_links(
            records[duplicate_idx, :2], records[first_idx[duplicate_idx], :2]
        )

    block_windows = blocks.select(*_BLOCK, "windows")
    local_links = map_batches(block_windows, partial(map, link_within_batch), _LINKS)
    global_links = map_shards(
        map_batches(block_windows, partial(map, partition_windows), SHARD_SCHEMA),
        3,
        link_across_batches,
        _LINKS,
    )
    return local_links.union(global_links).distinct()


def _collect_reference_texts(blocks: DataFrame) -> DataFrame:
    """Collect the text of earlier source blocks for each block with a previously seen window."""
    source_texts = blocks.select(*_BLOCK, "words").toDF(*_SOURCE, "words")
    is_other_block = (F.col("source_id") != F.col("doc_id")) | (
        F.col("source_start") != F.col("start")
    )
    return (
        materialized(_link_source_blocks(blocks))
        .join(source_texts, _SOURCE)
        .groupBy(*_BLOCK)
        .agg(F.collect_list(F.when(is_other_block, F.col("words"))).alias("references"))
    )


def _find_repeated_spans(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return each block's repeated spans as word offsets from the start of its document."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_spans = []
            for start, words, references in zip(*batch.columns[1:], strict=True):
                ref_words = map(bytes.split, dict.fromkeys(references.as_py()))
                spans = RelativeParse(words.as_py().split(), ref_words).repeated_spans(
                    min_words
                )
                batch_spans.append(
                    [(start.as_py() + low, start.as_py() + high) for low, high in spans]
                )
            yield {"doc_id": batch["doc_id"], "spans": batch_spans}

    candidates = blocks.select(*_BLOCK, "words", "references")
    return map_batches(candidates, parse_batches, f"doc_id long, spans {SPANS}").where(
        F.size("spans") > 0
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    result: dict[str, list] = {"n_words": [], "n_removed": [], "spans": [], "text": []}
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for text, raw_spans in zip(texts, chunk["spans"].to_pylist(), strict=True):
        words = text.split()
        spans = merge_spans((span["start"], span["end"]) for span in raw_spans or [])
        remaining_words, offset = [], 0
        for start, end in [*spans, (len(words), len(words))]:
            remaining_words += words[offset:start]
            offset = end
        result["n_words"].append(len(words))
        result["n_removed"].append(len(words) - len(remaining_words))
        result["spans"].append(spans)
        result["text"].append(b" ".join(remaining_words))
    return {"doc_id": chunk["doc_id"], **result}
