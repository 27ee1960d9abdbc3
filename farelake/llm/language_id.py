"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. An n-gram vector is the element-wise product of its
letter vectors, each rotated by position. N-gram vectors are summed into text profiles, and those
into language prototypes. All sums are integer-valued, so results do not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import Columns, map_chunks, select_text_columns, sanitize_text
from farelake.llm.text import map_characters, mix64

UNDETERMINED = "und"

# Three 21-bit code points are packed into one 64-bit n-gram.
_NGRAM, _POINT_BITS = 3, 21
_CHUNK_BYTES = 256 << 10
_NGRAMS_AT_ONCE = 512
# Limits the weight matrix size: large-alphabet texts share few n-grams, so need smaller batches.
_WEIGHTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, with one row of `vectors` per language in alphabetical order."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(labelled_documents: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit one prototype per `lang` from its `text` values. `dimensions` must be a multiple of 64.

    Only the prototypes are collected to the driver. Rows with a null language or no letters are
    ignored, duplicate rows each count, and empty input produces no prototypes.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def aggregate_by_language(chunk: pa.RecordBatch) -> Columns:
        labels = chunk["lang"].dictionary_encode()
        profiles = compute_profiles(
            chunk["text"].to_pylist(), labels.indices.to_numpy(), dimensions
        )
        has_letters = profiles.any(axis=1)
        vectors = list(profiles[has_letters].astype(np.int64))
        return {"lang": labels.dictionary.filter(has_letters), "vector": vectors}

    texts = labelled_documents.select(
        sanitize_text(), F.col("lang").cast("string").alias("lang")
    )
    partial_sums = map_chunks(
        texts.where(F.col("lang").isNotNull()),
        aggregate_by_language,
        "lang string, vector array<long>",
        _CHUNK_BYTES,
    )
    prototypes_df = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"])
    )
    vector_by_lang = dict(sorted(prototypes_df.collect()))
    return Prototypes(
        tuple(vector_by_lang),
        np.array(list(vector_by_lang.values()), float).reshape(-1, dimensions),
    )


def identify_language(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict the language of each row (`doc_id`, `text`) by cosine similarity to the prototypes.

    Returns `doc_id`, `lang_pred` and `score` (the similarity, clipped to [0, 1]). Ties are broken
    alphabetically. Null texts and texts with no letters get `und` with score 0, as do all texts if
    there are no prototypes. Rows are scored independently and without truncation, even with a null
    or duplicate ID. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        prototypes.vectors
    )
    labels = np.array([*prototypes.languages, UNDETERMINED])

    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        prototype_vectors = broadcast_vectors.value
        profiles = compute_profiles(
            chunk["text"].to_pylist(), np.arange(len(chunk)), prototype_vectors.shape[1]
        )
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(prototype_vectors, axis=1)
        )
        similarities = np.full((len(chunk), len(labels)), -np.inf)
        similarities[:, :-1] = profiles @ prototype_vectors.T / np.maximum(norms, 1)
        best_idx = np.where(profiles.any(axis=1), similarities.argmax(axis=1), -1)
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels[best_idx],
            "score": similarities[np.arange(len(chunk)), best_idx].clip(0, 1).round(9),
        }

    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(
        select_text_columns(documents), classify_chunk, schema, _CHUNK_BYTES
    )


def compute_profiles(
    texts: list[str], groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute one profile vector per group; `groups` holds each text's zero-based group index.

    Each n-gram is weighted by ceil(sqrt(count)) within a text, so that a single repeated word
    cannot dominate the profile.
    """
    text_indices, ngrams = _extract_ngrams(texts)
    codes, ngrams = pd.factorize(ngrams, size_hint=1 << 13)
    profiles = np.zeros((groups.max() + 1, dimensions))
    batch_size = _WEIGHTS_AT_ONCE // (len(ngrams) + 1) + 1
    for start in range(0, len(texts), batch_size):
        batch_groups, group_indices = np.unique(
            groups[start : start + batch_size], return_inverse=True
        )
        batch = slice(*np.searchsorted(text_indices, [start, start + batch_size]))
        flat_indices = (text_indices[batch] - start) * len(ngrams) + codes[batch]
        counts = np.bincount(flat_indices, minlength=len(group_indices) * len(ngrams))
        weights = np.ceil(np.sqrt(counts, dtype=np.float32)).reshape(
            len(group_indices), len(ngrams)
        )
        weights = (
            np.eye(len(batch_groups), dtype=np.float32)[:, group_indices] @ weights
        )
        nonzero_mask = weights.any(axis=0)
        profiles[batch_groups] += _sum_ngram_vectors(
            ngrams[nonzero_mask], weights.compress(nonzero_mask, axis=1), dimensions
        )
    return profiles


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a pseudorandom sign vector per code point, as bits where 1 represents -1."""
    seeds = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
        1, dimensions // 64 + 1, 1, "u8"
    )
    return np.unpackbits(mix64(seeds).astype("<u8").view(np.uint8), axis=1)


def _extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and packed trigrams, collapsing non-letter runs into one separator."""
    code_points, offsets = map_characters(
        [f" {text} " for text in texts],
        lambda c: ord(c.lower()[0]) if c.isalpha() else 0,
    )
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[keep_mask]
    code_points = code_points[keep_mask]
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigrams = (
        (code_points[:-2] << 2 * _POINT_BITS)
        | (code_points[1:-1] << _POINT_BITS)
        | code_points[2:]
    )
    return text_indices[:-2][in_same_text], trigrams[in_same_text]


def _sum_ngram_vectors(
    ngrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the n-gram vectors for each row of `weights`."""
    packed_vectors = np.zeros((len(ngrams), dimensions // 8), np.uint8)
    for shift in range(_NGRAM):
        code_points = (ngrams >> shift * _POINT_BITS) & ((1 << _POINT_BITS) - 1)
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        rotated = np.roll(
            generate_letter_vectors(unique_code_points, dimensions), shift, axis=1
        )
        packed_vectors ^= np.packbits(rotated, axis=1)[inverse]
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(ngrams), _NGRAMS_AT_ONCE):
        batch = slice(start, start + _NGRAMS_AT_ONCE)
        negative_sums += weights[:, batch] @ np.unpackbits(
            packed_vectors[batch], axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums
