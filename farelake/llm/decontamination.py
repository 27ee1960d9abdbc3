"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so the search instead measures
how much of the item's bottom-k sketch (its smallest shingle hashes) the document contains. Items
are partitioned by size, and each partition uses the smallest sketch that meets the false-negative
bound. Candidates are then verified against the actual shingles. Items shorter than one shingle are
matched in full with an exact join. Everything runs in Spark SQL.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    broadcast_if_small,
    materialize_lookup,
    select_text_columns,
    sanitize_text,
)
from farelake.operators.frames import with_column_computed_once
from farelake.session import materialized, scratch_scope

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Partition p holds items with a shingle count in (2^(p-1), 2^p].
PARTITIONS = range(32)


@dataclass(frozen=True)
class ContainmentRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A match needs at least `min_percent` of the item's distinct shingles. A candidate needs `votes`
    hash matches against the item's sketch, so that a single common phrase is not enough.
    """

    shingle_words: int = 5
    min_percent: int = 80
    votes: int = 2
    miss_probability: float = 1e-9

    def sketch_size(self, max_shingles: int) -> int:
        """Return the number of hashes to keep for items with up to `max_shingles` shingles.

        Small items keep more hashes than a matching document can lack, so they are never missed.
        Large items keep enough to hold the false-negative rate below `miss_probability`.
        """
        full_recall_size = max_shingles * (100 - self.min_percent) // 100 + self.votes
        hit_rate, size = self.min_percent / 100, self.votes
        while size < full_recall_size and self.miss_probability < sum(
            math.comb(size, hits) * hit_rate**hits * (1 - hit_rate) ** (size - hits)
            for hits in range(self.votes)
        ):
            size += 1
        return size


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Match documents (`doc_id`, `text`) to the benchmark items (`item_id`, `text`) they contain.

    Returns `doc_id`, `item_id` and `containment`, the fraction of the item's shingles found. Words
    are lowercased runs of letters and digits, so matching ignores case and punctuation.

    An item shorter than one shingle matches if all its words appear consecutively. Text that is
    null or has no words matches nothing, and documents with a null id are skipped. Duplicate rows
    count once; items with a shared or null id are distinguished by their text. Texts are not
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_text_columns(documents).filter(F.col("doc_id").isNotNull())
    with scratch_scope() as keep:
        items = materialized(_items(benchmark, rule))
        candidate_pairs = materialized(_find_candidate_pairs(texts, items, rule))
        candidate_docs = texts.join(
            broadcast_if_small(candidate_pairs.select("doc_id")), "doc_id", "left_semi"
        )
        item_shingles = items.select(
            "item", "item_id", "size", F.explode("shingles").alias("shingle")
        )
        overlaps = (
            _explode_shingles(candidate_docs, rule, "doc_id")
            .join(materialize_lookup(item_shingles), "shingle")
            .join(broadcast_if_small(candidate_pairs), ["doc_id", "item"], "left_semi")
            .groupBy("doc_id", "item", "item_id", "size")
            .agg(F.count_distinct("shingle").alias("found"))
        )
        verified_pairs = overlaps.filter(
            100 * F.col("found") >= rule.min_percent * F.col("size")
        )
        containment = (F.col("found") / F.col("size")).alias("containment")
        matches = verified_pairs.select("doc_id", "item_id", containment)
        return keep(
            reduce(
                DataFrame.union,
                _find_short_item_matches(texts, benchmark, rule),
                matches,
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the rows of `documents` that contain any `benchmark` item."""
    contaminated_ids = find_contamination(documents, benchmark, rule).select("doc_id")
    return documents.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _with_item_key(benchmark: DataFrame) -> DataFrame:
    texts = benchmark.select("item_id", sanitize_text())
    return texts.withColumn("item", F.md5(F.to_json(F.struct("item_id", "text"))))


def _find_short_item_matches(
    texts: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> list[DataFrame]:
    """Find exact matches for items shorter than one shingle, as one DataFrame per item length."""
    items = _with_item_key(benchmark).select(
        "item",
        "item_id",
        F.size(_tokenize()).alias("length"),
        F.array_join(_tokenize(), " ").alias("shingle"),
    )
    short_items = materialized(
        items.filter(F.col("length").between(1, rule.shingle_words - 1))
    )
    return [
        _explode_shingles(texts, replace(rule, shingle_words=length), "doc_id")
        .join(
            broadcast_if_small(short_items.filter(F.col("length") == length)), "shingle"
        )
        .select("doc_id", "item", "item_id")
        .distinct()
        .select("doc_id", "item_id", F.lit(1.0).alias("containment"))
        for (length,) in short_items.select("length").distinct().collect()
    ]


def _explode_shingles(
    texts: DataFrame, rule: ContainmentRule, *key_cols: str
) -> DataFrame:
    """Explode each text into one row per shingle, with `key_cols` and the text's shingle count."""
    num_shingles = F.greatest(F.size("words") - rule.shingle_words + 1, F.lit(0))
    word_cols = [f"word_{offset}" for offset in range(rule.shingle_words)]
    shifted = [
        F.slice("words", offset + 1, num_shingles)
        for offset in range(rule.shingle_words)
    ]
    windows = with_column_computed_once(texts, "words", _tokenize()).select(
        *key_cols,
        num_shingles.alias("n_shingles"),
        F.arrays_zip(*shifted).alias("windows"),
    )
    exploded = windows.select(
        *key_cols, "n_shingles", F.inline_outer("windows").alias(*word_cols)
    )
    return exploded.filter(F.col(word_cols[0]).isNotNull()).select(
        *key_cols, "n_shingles", F.concat_ws(" ", *word_cols).alias("shingle")
    )


def _items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute each item's distinct shingles, size partition and sketch."""
    sketch_sizes = F.array(
        *[F.lit(rule.sketch_size(2**partition)) for partition in PARTITIONS]
    )
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    return (
        _explode_shingles(_with_item_key(benchmark), rule, "item", "item_id")
        .groupBy("item", "item_id")
        .agg(F.collect_set("shingle").alias("shingles"))
        .withColumn("size", F.size("shingles").cast("long"))
        .withColumn("partition", F.ceil(F.log2("size")).cast("int"))
        .withColumn(
            "sketch", F.slice(hashes, 1, F.get(sketch_sizes, F.col("partition")))
        )
    )


def _sketch_hash_threshold(items: DataFrame, rule: ContainmentRule) -> Column:
    """Return the maximum sketch hash over partitions with an item short enough for the document.

    The threshold is null if no partition qualifies. A document's sketch consists of all its hashes
    up to this threshold, so it grows with document length.
    """
    partition_stats = items.groupBy("partition").agg(
        F.min("size"), F.max(F.array_max("sketch"))
    )
    threshold = F.lit(None).cast("long")
    for _, min_size, max_hash in partition_stats.collect():
        can_contain = F.col("n_shingles") >= -(-min_size * rule.min_percent // 100)
        threshold = F.greatest(
            threshold, F.when(can_contain, F.lit(max_hash).cast("long"))
        )
    return threshold


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Find the (document, item) pairs with enough sketch hash matches to need verification."""
    min_votes = F.least(
        F.lit(rule.votes), F.ceil(F.col("size") * rule.min_percent / 100)
    )
    inverted_index = items.select(
        "item", min_votes.alias("needed"), F.explode("sketch").alias("hash")
    )
    doc_sketches = (
        _explode_shingles(texts, rule, "doc_id")
        .withColumn("hash", F.xxhash64("shingle"))
        .filter(F.col("hash") <= _sketch_hash_threshold(items, rule))
    )
    return (
        doc_sketches.join(materialize_lookup(inverted_index), "hash")
        .groupBy("doc_id", "item", "needed")
        .agg(F.count("*").alias("votes"))
        .filter("votes >= needed")
        .select("doc_id", "item")
    )
