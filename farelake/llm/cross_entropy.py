"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are trained, one on the target documents and one on the whole corpus. They
share the corpus vocabulary and the same smoothing, with corpus counts scaled to the target's size:

    P(word | context) = (count(context, word) + prior * P(word)) / (count(context) + prior)

Every word and bigram is counted by its 64-bit hash. Frequent n-grams are broadcast, since their
number is bounded and they would be hot keys in a join. The remaining bigrams are hash-partitioned
into shards. A shard receives all occurrences of its bigrams and rare words, so it counts them
locally. N-grams are shuffled as packed arrays, which is much cheaper than one row each, and in
sequential waves, so that only one wave's shuffle files exist at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    iter_runs,
    select_text_columns,
)
from farelake.llm.text import Words, mix64
from farelake.operators.frames import union_by_name
from farelake.session import materialized, scratch_scope

MODELS = ("target", "background")
PACKED = "shard long, size long, packed binary"

_BOUNDARY, _UNKNOWN = 0, 1
_CHUNK_BYTES = 4 << 20
_MIN_SHARDS = 128
_WAVES = 2
# Fixed-point unit for losses, in bits. Integer sums do not depend on aggregation order.
_LOSS_UNIT = 2.0**-20

# Row layout of a bigram array: the document id, the two tokens, and the in-document counts of the
# bigram and of the word for each of `MODELS`.
_DOC_ID = 0
_CONTEXT = 1
_WORD = 2
_OWN = slice(3, 5)
_OWN_WORD = slice(5, 7)
_BIGRAM_ROWS = 7


def cross_entropy_difference(
    documents: DataFrame,
    prior: float = 500.0,
    min_share: float = 1e-6,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Score `documents` (`doc_id`, `text`, `in_target`) by similarity to the target documents.

    Returns `doc_id`, `n_tokens` (words plus an end token) and, in bits per token, `target_loss`,
    `background_loss` and `score` (target minus background; lower is closer to the target).
    Scoring is leave-one-out: a document's own bigrams are excluded from the counts that score it.

    The vocabulary is uncapped and includes every word seen at least twice; singletons map to one
    unknown token. Words and bigrams with a relative frequency of at least `min_share` are
    broadcast (at most `1 / min_share` of each), and each shard covers about `shard_bytes` of text.
    Neither setting affects the scores.

    Null text is scored as just the end token, and a null `in_target` is treated as false. With no
    target documents, every score is 0. Rows with a null id are dropped, and rows sharing an id are
    reported as one document. Texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    in_target = F.coalesce(F.col("in_target").cast("boolean"), F.lit(False)).alias(
        "in_target"
    )
    texts = select_text_columns(documents, in_target).where(F.col("doc_id").isNotNull())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / shard_bytes), _MIN_SHARDS)
    texts = texts.withColumn("holder", F.xxhash64("doc_id", "text"))
    with scratch_scope() as keep:
        with scratch_scope() as keep_for_scoring:
            words = materialized(_count_words(texts, num_shards))
            models = _build_unigram_models(words, prior, min_share)
            singletons = keep_for_scoring(_find_singleton_words(words))
        texts = texts.join(singletons.hint("shuffle_hash"), "holder", "left")
        texts = materialized(texts.drop("holder"))
        frequent_bigrams = _broadcast_frequent_bigrams(
            texts, models, min_share, num_shards
        )
        wave_losses = (
            _compute_losses(texts, models, frequent_bigrams, num_shards // _WAVES, wave)
            for wave in range(_WAVES)
        )
        losses = union_by_name(map(materialized, wave_losses))
        mean_losses = [
            (F.sum(m) * _LOSS_UNIT / F.sum("n_tokens")).alias(f"{m}_loss")
            for m in MODELS
        ]
        scored = losses.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), *mean_losses
        )
        return keep(
            scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


@dataclass
class _LanguageModels:
    """Model state shared with every task. Count arrays have one row for each of `MODELS`.

    A frequent word's token id is its index in `frequent_words`; other words use their hash.
    """

    frequent_words: Broadcast
    word_counts: Broadcast
    totals: np.ndarray
    vocabulary_size: int
    prior: float

    def is_frequent(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens >= 0) & (tokens < len(self.frequent_words.value))

    def losses(
        self, bigrams: np.ndarray, counts: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each document's id, token count and losses, given bigram and word counts.

        Within a text, every token occurs equally often as a context and as a word. Each bigram
        can therefore use its word's denominator, so context counts are not needed.
        """
        scale = self.totals[0] / np.maximum(self.totals, 1)
        prior_weight = self.prior / (self.totals[0] + self.vocabulary_size)
        occurrences = bigrams[_OWN][1]
        sums = [occurrences]
        for model, factor in enumerate(scale):
            numerator = factor * (counts[model] - bigrams[_OWN][model])
            numerator += prior_weight * (factor * word_counts[model] + 1)
            denominator = (
                factor * (word_counts[model] - bigrams[_OWN_WORD][model]) + self.prior
            )
            sums.append(
                occurrences
                * np.rint(np.log2(denominator / numerator) / _LOSS_UNIT).astype(
                    np.int64
                )
            )
        return np.vstack(_sum_by_key(bigrams[_DOC_ID], np.stack(sums)))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the per-key sums of each row of `values`."""
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, _scatter_add(codes, len(unique_keys), values)


def _sum_over_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return per-key sums of each row of `values`, aligned with `keys` like a window sum."""
    codes, unique_keys = pd.factorize(keys)
    return _scatter_add(codes, len(unique_keys), values).take(codes, axis=1)


def _scatter_add(indices: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values), size), np.int64)
    for acc, row in zip(sums, values, strict=True):
        np.add.at(acc, indices, row)
    return sums


def _pack_by_shard(num_shards: int, keys: np.ndarray, values: np.ndarray) -> Columns:
    """Hash-partition the columns of `values` by key into one packed row per non-empty shard.

    Bytes are grouped by significance (byte shuffling) so that small integers compress well.
    """
    shard_ids = (mix64(keys.view(np.uint64)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    columns = {"shard": [], "size": [], "packed": []}
    for start, end in iter_runs(shard_ids[order]):
        byte_planes = (
            values.take(order[start:end], axis=1)
            .reshape(-1, 1)
            .view(np.uint8)
            .T.tobytes()
        )
        columns["shard"].append(int(shard_ids[order[start]]))
        columns["size"].append(len(byte_planes))
        columns["packed"].append(pa.compress(byte_planes, "zstd", asbytes=True))
    return columns


def _unpack_shards(rows: pa.RecordBatch | pa.Table, num_fields: int) -> np.ndarray:
    """Unpack the arrays that `_pack_by_shard` wrote to `rows` and concatenate them column-wise."""
    arrays = []
    for size, packed in zip(
        rows["size"].to_pylist(), rows["packed"].to_pylist(), strict=True
    ):
        byte_planes = np.frombuffer(
            pa.decompress(packed, size, "zstd", asbytes=True), np.uint8
        )
        arrays.append(
            np.stack(byte_planes.reshape(8, -1), axis=1)
            .view(np.int64)
            .reshape(num_fields, -1)
        )
    return np.hstack(arrays)


def _merge_shard_counts(
    partial_counts: DataFrame, *value_cols: str, min_count: float = 0
) -> DataFrame:
    """Sum packed partial counts by `key`, keeping keys with a corpus count >= `min_count`."""
    columns = ["key", *value_cols]

    def merge_shard(
        shard_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = np.empty((len(columns), 0), np.int64)
        for batch in batches:
            combined = np.hstack([merged, _unpack_shards(batch, len(columns))])
            merged = np.vstack(_sum_by_key(combined[0], combined[1:]))
        meets_min_count = merged[columns.index("background")] >= min_count
        yield pa.record_batch([values[meets_min_count] for values in merged], columns)

    return partial_counts.groupBy("shard").applyInArrow(
        merge_shard, ", ".join(f"{c} long" for c in columns)
    )


def _hash_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's word hashes, with an end token after each text, and their row indices."""
    words = Words(chunk["text"])
    hashes = np.insert(words.hashes.view(np.int64), words.offsets[1:], _BOUNDARY)
    return hashes, np.repeat(np.arange(len(chunk)), words.counts + 1)


def _count_words(texts: DataFrame, num_shards: int) -> DataFrame:
    """Count all words. `holder` is also summed, so for a singleton it identifies the source text."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        hashes, rows = _hash_words(chunk)
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
        row_values = np.stack(
            [in_target, np.ones_like(in_target), chunk["holder"].to_numpy()]
        )
        keys, sums = _sum_by_key(hashes, row_values.take(rows, axis=1))
        return _pack_by_shard(num_shards, keys, np.vstack([keys, sums]))

    return _merge_shard_counts(
        map_chunks(texts, count_chunk, PACKED, _CHUNK_BYTES), *MODELS, "holder"
    )


def _find_singleton_words(words: DataFrame) -> DataFrame:
    """Return the words that occur exactly once, grouped by source text."""
    singletons = words.where((F.col("background") == 1) & (F.col("key") != _BOUNDARY))
    return singletons.groupBy("holder").agg(F.collect_list("key").alias("unknown"))


def _build_unigram_models(
    words: DataFrame, prior: float, min_share: float
) -> _LanguageModels:
    """Compute model sizes and broadcast the counts of the end, unknown and frequent tokens."""
    special_token = F.when(F.col("key") == _BOUNDARY, _BOUNDARY).when(
        F.col("background") == 1, _UNKNOWN
    )
    stats_rows = (
        words.groupBy(special_token).agg(F.count("*"), *map(F.sum, MODELS)).collect()
    )
    stats_by_kind = {kind: values for kind, *values in stats_rows}
    stats = np.array(
        [stats_by_kind.get(kind, [0, 0, 0]) for kind in (_BOUNDARY, _UNKNOWN, None)]
    ).T
    totals = stats[1:].sum(axis=1)
    is_frequent = special_token.isNull() & (
        F.col("background") >= min_share * int(totals[1])
    )
    frequent = words.where(is_frequent).drop("holder").toArrow()
    frequent = frequent.sort_by([("background", "descending"), ("key", "ascending")])
    hashes = np.append([_BOUNDARY, _UNKNOWN], frequent["key"].to_numpy())
    counts = np.hstack(
        [stats[1:, :2], np.stack([frequent[model].to_numpy() for model in MODELS])]
    )
    broadcast = words.sparkSession.sparkContext.broadcast
    return _LanguageModels(
        broadcast(hashes), broadcast(counts), totals, int(stats[0, 2]) + 2, prior
    )


def _extract_bigrams(
    batches: Iterator[pa.RecordBatch], models: _LanguageModels
) -> Iterator[np.ndarray]:
    """Yield one array per chunk containing the distinct bigrams of each text."""
    frequent_index = pd.Index(models.frequent_words.value)

    def extract_from_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        hashes, rows = _hash_words(chunk)
        is_unknown = pc.is_in(hashes, pc.list_flatten(chunk["unknown"]))
        hashes[is_unknown.to_numpy(zero_copy_only=False)] = _UNKNOWN
        codes, unique_hashes = pd.factorize(hashes)
        positions = frequent_index.get_indexer(unique_hashes)
        tokens = np.where(positions < 0, unique_hashes, positions)
        num_unique = len(unique_hashes)
        row_word_codes, row_word_keys = pd.factorize(rows * num_unique + codes)
        pairs, occurrences = np.unique(
            row_word_codes * num_unique + np.roll(codes, 1), return_counts=True
        )
        row_word_idx, contexts = np.divmod(pairs, num_unique)
        rows, words = np.divmod(row_word_keys[row_word_idx], num_unique)
        bigrams = np.empty((_BIGRAM_ROWS, len(pairs)), np.int64)
        bigrams[_DOC_ID] = chunk["doc_id"].to_numpy()[rows]
        bigrams[_CONTEXT], bigrams[_WORD] = tokens[contexts], tokens[words]
        bigrams[_OWN], bigrams[_OWN_WORD] = (
            occurrences,
            np.bincount(row_word_codes)[row_word_idx],
        )
        for count_slice in (_OWN, _OWN_WORD):
            bigrams[count_slice][0] *= chunk["in_target"].to_numpy(
                zero_copy_only=False
            )[rows]
        return bigrams

    return map(extract_from_chunk, iter_chunks(batches, _CHUNK_BYTES))


def _hash_bigrams(bigrams: np.ndarray) -> np.ndarray:
    contexts = bigrams[_CONTEXT].view(np.uint64)
    words = bigrams[_WORD].view(np.uint64)
    return mix64(mix64(~contexts) + words).view(np.int64)


def _broadcast_frequent_bigrams(
    texts: DataFrame, models: _LanguageModels, min_share: float, num_shards: int
) -> Broadcast:
    """Broadcast the keys and counts of bigrams with a relative frequency of at least `min_share`.

    A bigram can only be frequent if both of its words are, so other bigrams are not counted.
    """

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bigrams in _extract_bigrams(batches, models):
            is_candidate = models.is_frequent(bigrams[_CONTEXT]) & models.is_frequent(
                bigrams[_WORD]
            )
            keys, sums = _sum_by_key(
                _hash_bigrams(bigrams)[is_candidate],
                bigrams[_OWN].compress(is_candidate, axis=1),
            )
            yield _pack_by_shard(num_shards, keys, np.vstack([keys, sums]))

    partial_counts = map_batches(texts, count_bigrams, PACKED)
    frequent = materialized(
        _merge_shard_counts(
            partial_counts, *MODELS, min_count=min_share * models.totals[1]
        )
    ).toArrow()
    counts = np.stack([frequent[model].to_numpy() for model in MODELS])
    return texts.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), counts)
    )


def _compute_losses(
    texts: DataFrame,
    models: _LanguageModels,
    frequent_bigrams: Broadcast,
    num_shards: int,
    wave: int,
) -> DataFrame:
    """Compute per-document losses for the bigrams in one wave.

    Frequent bigrams are scored map-side, and their partial sums pass through the shuffle under
    negative shard ids. The rest are partitioned so that bigrams ending in the same rare word are
    co-located in one wave and shard.
    """

    def pack_by_document(sums: np.ndarray) -> Columns:
        return _pack_by_shard(num_shards // 4, sums[_DOC_ID], sums)

    def route_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent_index = pd.Index(frequent_bigrams.value[0])
        counts = frequent_bigrams.value[1]
        for bigrams in _extract_bigrams(batches, models):
            keys = _hash_bigrams(bigrams)
            partition_keys = np.where(
                models.is_frequent(bigrams[_WORD]), keys, bigrams[_WORD]
            )
            wave_idx = np.flatnonzero(partition_keys % _WAVES == wave)
            positions = frequent_index.get_indexer(keys[wave_idx])
            rare_idx = wave_idx[positions < 0]
            frequent = bigrams.take(wave_idx[positions >= 0], axis=1)
            yield _pack_by_shard(
                num_shards, partition_keys[rare_idx], bigrams.take(rare_idx, axis=1)
            )
            word_counts = models.word_counts.value.take(frequent[_WORD], axis=1)
            sums = models.losses(
                frequent, counts.take(positions[positions >= 0], axis=1), word_counts
            )
            scored = pack_by_document(sums)
            yield {**scored, "shard": [~shard for shard in scored["shard"]]}

    def score_shard(shard: pa.Table) -> pa.Table:
        if shard["shard"][0].as_py() < 0:
            return shard.set_column(0, "shard", pc.bit_wise_not(shard["shard"]))
        bigrams = _unpack_shards(shard, _BIGRAM_ROWS)
        words = bigrams[_WORD]
        word_counts = _sum_over_key(words, bigrams[_OWN])
        is_frequent = models.is_frequent(words)
        word_counts[:, is_frequent] = models.word_counts.value.take(
            words[is_frequent], axis=1
        )
        counts = _sum_over_key(_hash_bigrams(bigrams), bigrams[_OWN])
        return pa.table(pack_by_document(models.losses(bigrams, counts, word_counts)))

    scored = (
        map_batches(texts, route_bigrams, PACKED)
        .groupBy("shard")
        .applyInArrow(score_shard, PACKED)
    )
    doc_losses = _merge_shard_counts(scored, "n_tokens", *MODELS, min_count=-math.inf)
    return doc_losses.withColumnRenamed("key", "doc_id")
