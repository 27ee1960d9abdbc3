"""Quality filters based on length, repetition and divergence from language references.

A reference holds two histograms for a language: character classes and common words. Symbol noise
and all-caps text diverge from the first; menus and keyword lists, which lack function words,
diverge from the second.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_chunks,
    materialize_lookup,
    select_text_columns,
    sanitize_text,
)
from farelake.llm.text import Words, map_characters, mix64, window_hashes

CLASSES = LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, EMPHASIS, SYMBOL, OTHER = range(8)
SYMBOLS = "#*$%&|<>"
# Minimum average occurrences of a common word per text that contains it.
MIN_RECURRENCE = 1.25

VERDICT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, "
    "reference string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    a repeated trigram. Each Jensen-Shannon distance is corrected for sampling bias given the text
    size, and is ignored below `min_chars_compared` or `min_words_compared` respectively. The
    Euclidean norm of the two corrected distances must not exceed `max_distance`. Texts with more
    than `max_reference_marks` symbols, `!` and `?` per word are excluded when fitting references.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.26
    min_chars_compared: int = 100
    min_words_compared: int = 50
    max_reference_marks: float = 0.1


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word counts; the last word bin counts all others."""

    class_counts: tuple[int, ...]
    common_words: tuple[str, ...]
    word_counts: tuple[int, ...]

    def distance_of_strangers(self) -> float:
        """Return the word distance of a text with only out-of-vocabulary (OOV) words."""
        oov_counts = np.eye(len(self.word_counts))[-1:]
        return jensen_shannon_distance(oov_counts, self.word_counts)[0]


def fit_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    min_frequency: float = 0.005,
    min_reference_words: int = 1000,
) -> dict[str, LanguageReference]:
    """Fit a reference for each `lang` from every `text` that is eligible under `rules`.

    Exact duplicates count once. Common words are alphabetic words with a relative frequency of at
    least `min_frequency` in their language, both before and after deduplication, so a reference
    has at most `1 / min_frequency` of them. They must also recur within texts, which excludes words
    from a single text with many near-duplicates. Rows with a null language and languages with
    fewer than `min_reference_words` words are skipped. Empty input returns no references.
    """
    texts = documents.select(
        sanitize_text(), F.col("lang").cast("string").alias("lang")
    )
    texts = texts.where(F.col("lang").isNotNull())
    candidates = _find_frequent_word_candidates(
        texts, rules, min_frequency, min_reference_words
    )
    references = {}
    for language, (dedup_counts, raw_counts) in _compute_exact_counts(
        texts, rules, candidates
    ).items():
        words = candidates[language]
        word_slice = slice(len(CLASSES), len(CLASSES) + len(words) + 1)
        word_counts, doc_counts = (
            dedup_counts[word_slice],
            dedup_counts[word_slice.stop :],
        )
        frequencies = np.minimum(
            *(counts / counts.sum() for counts in (word_counts, raw_counts[word_slice]))
        )
        common_indices = np.flatnonzero(
            (
                (frequencies >= min_frequency)
                & (word_counts >= MIN_RECURRENCE * doc_counts)
            )[:-1]
        )
        if word_counts.sum() >= min_reference_words:
            references[language] = LanguageReference(
                tuple(dedup_counts[: len(CLASSES)].tolist()),
                tuple(words[i] for i in common_indices),
                (
                    *word_counts[common_indices].tolist(),
                    int(word_counts.sum() - word_counts[common_indices].sum()),
                ),
            )
    return references


def evaluate_quality(
    documents: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return metrics and a verdict (`VERDICT_SCHEMA`) for each (`doc_id`, `text`, `lang`) row.

    Each document is compared with its nearest reference, so a wrong or null language is not
    penalized. Another language's reference is only a fallback if it has too few common words to
    detect their absence. With no references or no words, the distances are null and only the base
    rules apply.

    A null text has no words and fails. Each row is evaluated independently and in full, even if
    its id is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_text_columns(documents, F.col("lang").cast("string").alias("lang"))

    def evaluate(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], **_evaluate_chunk(chunk, references, rules)}

    return map_chunks(texts, evaluate, VERDICT_SCHEMA)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `rules`, using references fitted on `documents`.

    This is a plain filter: no text is shuffled, and ids and other columns do not affect it.
    """
    references = fit_references(documents, rules)

    @F.arrow_udf("boolean")
    def passes(text: pa.Array, lang: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "lang": lang})
        verdicts = [
            _evaluate_chunk(chunk, references, rules)
            for chunk in iter_chunks([batch], CHUNK_BYTES)
        ]
        return pa.array(np.concatenate([verdict["kept"] for verdict in verdicts]))

    return documents.where(passes(sanitize_text(), F.col("lang").cast("string")))


def jensen_shannon_distance(counts: np.ndarray, reference: Sequence[int]) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each `counts` row from `reference` counts."""
    sample_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    reference_probs = np.broadcast_to(
        np.divide(reference, sum(reference)), sample_probs.shape
    )
    mixture = (sample_probs + reference_probs) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        ratios = np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
        return (probs * np.log2(ratios)).sum(axis=1)

    return np.sqrt(
        np.maximum(kl_divergence(sample_probs) + kl_divergence(reference_probs), 0) / 2
    )


def character_class(character: str) -> int:
    """Classify a character as one of `CLASSES`."""
    for class_chars, char_class in (
        (" \t\n\v\f\r", SPACE),
        (SYMBOLS, SYMBOL),
        ("!?", EMPHASIS),
    ):
        if character in class_chars:
            return char_class
    category = unicodedata.category(character)
    if category == "Lu":
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], OTHER
    )


class _TextMetrics:
    """Lazily computed quality metrics for a chunk of texts."""

    def __init__(self, chunk: pa.RecordBatch, rules: QualityRules) -> None:
        self.chunk, self.rules = chunk, rules
        self.words = Words(chunk["text"])
        self.languages = chunk["lang"].to_numpy(zero_copy_only=False)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        starts = self.words.window_starts(3)
        salts = mix64(self.words.text_of[starts].astype(np.uint64)).view(np.int64)
        trigrams = pd.Index(window_hashes(self.words.hashes, 3)[starts] ^ salts)
        repeated_starts = starts[trigrams.duplicated(keep=False)]
        is_repeated = np.zeros(len(self.words.hashes), bool)
        is_repeated[repeated_starts[:, None] + np.arange(3)] = True
        return np.bincount(self.words.text_of[is_repeated], minlength=len(self.chunk))

    @cached_property
    def n_dup_lines(self) -> list[int]:
        texts = self.chunk["text"].cast(pa.binary()).to_pylist()
        nonblank_lines = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return [len(lines) - len(set(lines)) for lines in nonblank_lines]

    @cached_property
    def base_failed(self) -> np.ndarray:
        is_repetitive = (
            100 * self.n_repeat_words
            > self.rules.max_repeat_percent * self.words.counts
        )
        return (self.words.counts < self.rules.min_words) | is_repetitive

    @cached_property
    def class_counts(self) -> np.ndarray:
        classes, offsets = map_characters(
            self.chunk["text"].to_pylist(), character_class
        )
        classes_by_text = np.split(classes, offsets[1:-1])
        return np.array(
            [
                np.bincount(text_classes, minlength=len(CLASSES))
                for text_classes in classes_by_text
            ]
        )

    def word_counts(self, common_words: Sequence[str]) -> np.ndarray:
        """Count each of `common_words` per text, with a final bin for all other words."""
        vocabulary = pd.Index(Words(pa.array([" ".join(common_words)])).hashes)
        n_bins = len(common_words) + 1
        flat_indices = (
            self.words.text_of * n_bins
            + vocabulary.get_indexer(self.words.hashes) % n_bins
        )
        return np.bincount(flat_indices, minlength=len(self.chunk) * n_bins).reshape(
            -1, n_bins
        )

    def sound_rows(self) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each language with a mask of the rows eligible for fitting its reference."""
        n_marks = self.class_counts[:, [SYMBOL, EMPHASIS]].sum(axis=1)
        is_eligible = ~self.base_failed & (
            n_marks <= self.rules.max_reference_marks * self.words.counts
        )
        for language in set(self.languages[is_eligible]):
            yield language, (self.languages == language) & is_eligible


def _find_frequent_word_candidates(
    texts: DataFrame, rules: QualityRules, min_frequency: float, min_words: int
) -> dict[str, list[str]]:
    """Return, per language, a superset of the words that reach `min_frequency`.

    There are at most `2 / min_frequency` candidates. Each chunk emits only words that reach half
    the threshold locally. A word's omitted counts therefore total less than half the threshold, so
    any word that reaches it globally has at least the other half emitted.
    """

    def count_frequent_words(chunk: pa.RecordBatch) -> Columns:
        metrics, rows = _TextMetrics(chunk, rules), []
        for language, mask in metrics.sound_rows():
            positions = np.flatnonzero(mask[metrics.words.text_of])
            codes, unique_hashes = pd.factorize(metrics.words.hashes[positions])
            counts = np.bincount(codes)
            sample_positions = np.empty(len(unique_hashes), np.int64)
            sample_positions[codes] = positions
            rows.append((language, None, len(positions)))
            for code in np.flatnonzero(2 * counts >= min_frequency * len(positions)):
                word = metrics.words.excerpt(sample_positions[code]).decode()
                if word.isalpha():
                    rows.append((language, word, counts[code]))
        return {
            name: [row[i] for row in rows]
            for i, name in enumerate(("lang", "word", "n"))
        }

    partial_counts = map_chunks(
        texts, count_frequent_words, "lang string, word string, n long"
    )
    word_counts = materialize_lookup(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    language_totals = word_counts.where(
        F.col("word").isNull() & (F.col("n") >= max(min_words, 1))
    )
    frequent_words = word_counts.join(
        language_totals.select("lang", F.col("n").alias("total")), "lang"
    ).where(2 * F.col("n") >= min_frequency * F.col("total"))
    return dict(
        frequent_words.groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")))
        .collect()
    )


def _compute_exact_counts(
    texts: DataFrame, rules: QualityRules, candidates: Mapping[str, list[str]]
) -> dict[str, np.ndarray]:
    """Return two rows of counts per language: one deduplicated and one including duplicates.

    Each row holds the character class counts, the word counts for the language's `candidates`
    plus an out-of-vocabulary bin, and then the document frequency of each word bin.
    """

    def count_features(chunk: pa.RecordBatch) -> Columns:
        metrics = _TextMetrics(chunk, rules)
        columns = {"lang": [], "digest": [], "counts": []}
        for language, mask in metrics.sound_rows():
            if language in candidates:
                word_counts = metrics.word_counts(candidates[language])
                features = np.hstack(
                    [metrics.class_counts, word_counts, word_counts > 0]
                )
                columns["lang"] += [language] * mask.sum()
                columns["digest"] += chunk["digest"].filter(mask).to_pylist()
                columns["counts"] += list(features[mask])
        return columns

    hashed_texts = texts.withColumn("digest", F.xxhash64("text"))
    feature_totals = (
        map_chunks(
            hashed_texts, count_features, "lang string, digest long, counts array<long>"
        )
        .groupBy("lang", "digest", "counts")
        .agg(F.count("*").alias("copies"))
        .select("lang", "copies", F.posexplode("counts"))
        .groupBy("lang", "pos")
        .agg(F.sum("col"), F.sum(F.col("col") * F.col("copies")))
    )
    totals_by_language = defaultdict(list)
    for language, _, *totals in sorted(feature_totals.collect()):
        totals_by_language[language].append(totals)
    return {
        language: np.transpose(totals)
        for language, totals in totals_by_language.items()
    }


def _correct_sampling_bias(
    distance: np.ndarray, counts: np.ndarray, min_size: int
) -> np.ndarray:
    """Return the squared distance minus its expected sampling bias, or 0 below `min_size`."""
    sample_sizes = counts.sum(axis=1)
    bias = (counts.shape[1] - 1) / (8 * math.log(2) * np.maximum(sample_sizes, 1))
    return np.where(sample_sizes >= min_size, np.maximum(distance**2 - bias, 0), 0)


def _evaluate_chunk(
    chunk: pa.RecordBatch,
    references: Mapping[str, LanguageReference],
    rules: QualityRules,
) -> Columns:
    metrics = _TextMetrics(chunk, rules)
    class_counts = metrics.class_counts
    nearest_language = np.full(len(chunk), None)
    distances = np.full((2, len(chunk)), np.inf)
    best_score = np.full(len(chunk), np.inf)
    is_divergent = np.zeros(len(chunk), bool)
    for language, reference in sorted(references.items()):
        word_counts = metrics.word_counts(reference.common_words)
        char_distance = jensen_shannon_distance(class_counts, reference.class_counts)
        word_distance = jensen_shannon_distance(word_counts, reference.word_counts)
        divergence = _correct_sampling_bias(
            char_distance, class_counts, rules.min_chars_compared
        )
        divergence += _correct_sampling_bias(
            word_distance, word_counts, rules.min_words_compared
        )
        is_discriminative = reference.distance_of_strangers() > rules.max_distance
        # The two distances sum to at most 2, so a penalty of 2 ranks fallback references last.
        score = (
            char_distance
            + word_distance
            + 2 * ~(is_discriminative | (metrics.languages == language))
        )
        is_closer = (metrics.words.counts > 0) & (score < best_score)
        best_score[is_closer] = score[is_closer]
        nearest_language[is_closer], is_divergent[is_closer] = (
            language,
            divergence[is_closer] > rules.max_distance**2,
        )
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]
    return {
        "n_words": metrics.words.counts,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": metrics.n_dup_lines,
        "n_repeat_words": metrics.n_repeat_words,
        "base_failed": metrics.base_failed,
        "kept": ~(metrics.base_failed | is_divergent),
        "reference": nearest_language,
        "char_distance": pa.array(distances[0], mask=np.isinf(distances[0])),
        "word_distance": pa.array(distances[1], mask=np.isinf(distances[1])),
    }
