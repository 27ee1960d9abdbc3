"""The low-quality texts in this module are synthetic test data."""

from collections import Counter

import numpy as np
import pytest

from farelake.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import FUNCTION_WORDS, documents, generate_text, split_words
from tests.support import collect_sorted_rows

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 60 + 7 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 20)
]
BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_baseline_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(
            spark,
            [*CLEAN_DOCUMENTS, (98, None, "cc"), (99, generate_text(1, 5000), None)],
        )
    )


def test_base_counts_match_python_baseline(spark, references):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        *(None, "", " \n \n", "a a a a", "a b c", "a b c"),
        *("x\n\nx\nx \n\r\n\r\nx", "𝔘\xa0<é>\x1c|"),
        " ".join(unique_words),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
        generate_text(0, 300_000),
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)), references)
    assert collect_sorted_rows(quality_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *compute_baseline_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_reference_counts_are_exact_regardless_of_partitioning(spark, references):
    word_counts = Counter(
        word
        for _, text, lang in CLEAN_DOCUMENTS
        if lang == "aa"
        for word in text.split()
    )
    common_words = sorted(
        word
        for word, count in word_counts.items()
        if count >= 0.005 * word_counts.total()
    )
    assert references.keys() == {"aa", "bb"}
    assert references["aa"].common_words == tuple(common_words)
    assert references["aa"].word_counts[:-1] == tuple(
        word_counts[word] for word in common_words
    )
    assert (
        fit_references(documents(spark, CLEAN_DOCUMENTS).repartition(7)) == references
    )


def test_heavily_duplicated_text_does_not_skew_language_reference(spark):
    duplicates = [(n, generate_text("copied", 100), "aa") for n in range(100, 700)]
    assert drop_low_quality(
        documents(spark, CLEAN_DOCUMENTS + duplicates)
    ).count() == len(CLEAN_DOCUMENTS + duplicates)


def test_divergence_rejects_low_quality_text_and_keeps_mislabelled_prose(
    spark, references
):
    words = generate_text("junk", 300).split()
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words if word not in FUNCTION_WORDS["aa"]),
        " ".join(str(hash((n, 1)) % 10**6) for n in range(300)),
    ]
    rows = [
        *((-n, text) for n, text in enumerate(low_quality_texts, 1)),
        *CLEAN_DOCUMENTS,
    ]
    rows += [
        (70, generate_text(70, 80, "bb"), "aa"),
        (71, generate_text(71, 80, "bb"), None),
    ]
    quality_df = evaluate_quality(documents(spark, rows), references)
    assert collect_sorted_rows(
        quality_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(n, False) for n in range(-4, 0)]
    assert collect_sorted_rows(quality_df.filter("doc_id >= 70"), "reference") == [
        ("bb",),
        ("bb",),
    ]


def test_text_too_short_to_compare_uses_only_base_rules(spark, references):
    docs_df = documents(spark, [(1, "$$$ ###")])
    assert evaluate_quality(docs_df, references, QualityRules(min_words=1)).first().kept


def test_falls_back_to_base_rules_without_references(spark):
    text = generate_text(1, 60)
    docs_df = documents(spark, [(1, text), (1, text), (2, "short"), (None, text)])
    quality_df = evaluate_quality(docs_df, fit_references(docs_df))
    assert collect_sorted_rows(quality_df, "doc_id", "kept", "char_distance") == [
        (None, True, None),
        (1, True, None),
        (1, True, None),
        (2, False, None),
    ]
    filtered_df = drop_low_quality(docs_df)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (1,), (1,)],
    )
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), (7, 7, 0)
    )
    assert distances == pytest.approx([0, 1, 0.557923])
