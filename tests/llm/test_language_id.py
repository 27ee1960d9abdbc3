import math
import re
from collections import Counter

import numpy as np
import pytest

from farelake.llm import language_id
from farelake.llm.language_id import (
    fit_prototypes,
    identify_language,
    generate_letter_vectors,
    compute_profiles,
)
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import collect_sorted_rows

TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_prototypes(
        documents(spark, [*TRAINING_ROWS, (90, "zzz", None), (91, "12 3", "digits")])
    )


@pytest.mark.parametrize("at_once", [1, 1000])
def test_profiles_match_reference_trigram_hypervectors(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "_WEIGHTS_AT_ONCE", at_once)

    def compute_reference_profile(text):
        letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        profile = np.zeros(128)
        for trigram, count in Counter(
            zip(letters, letters[1:], letters[2:], strict=False)
        ).items():
            code_points = np.array(
                [0 if letter == " " else ord(letter) for letter in trigram]
            )
            first, second, third = 1 - 2 * generate_letter_vectors(
                code_points, 128
            ).astype(int)
            profile += (
                math.ceil(count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
            )
        return profile

    texts = ["Abab, abab  ÉA 7x", "", "?!", "名"]
    assert np.array_equal(
        compute_profiles(texts, np.arange(4), 128),
        list(map(compute_reference_profile, texts)),
    )
    assert np.array_equal(
        compute_profiles(texts, np.zeros(4, int), 128),
        [sum(map(compute_reference_profile, texts))],
    )


def test_classifies_unseen_texts_ignoring_existing_labels(spark, prototypes):
    languages = [*SYLLABLES] * 20
    rows = [
        (n, generate_text(("new", n), 4 + n, lang), "wrong")
        for n, lang in enumerate(languages)
    ]
    predictions_df = identify_language(documents(spark, rows), prototypes)
    assert prototypes.languages == tuple(SYLLABLES)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(languages)
    )
    assert predictions_df.filter("score NOT BETWEEN 0.1 AND 1").isEmpty()


def test_uses_full_text_and_handles_edge_case_rows(spark, prototypes):
    mixed_language_text = f"{generate_text(1, 300)} {generate_text(2, 150_000, 'cc')}"
    rows = [(1, None), (2, ""), (2, ""), (3, "42 %"), (None, mixed_language_text)]
    actual = collect_sorted_rows(identify_language(documents(spark, rows), prototypes))
    assert actual[0][:2] == (None, "cc")
    assert actual[1:] == [(doc_id, "und", 0) for doc_id in (1, 2, 2, 3)]
    assert identify_language(documents(spark, []), prototypes).isEmpty()


def test_prototypes_do_not_depend_on_partitioning(spark, prototypes):
    refitted = fit_prototypes(documents(spark, TRAINING_ROWS[::-1]).repartition(6))
    assert np.array_equal(refitted.vectors, prototypes.vectors)


@pytest.mark.parametrize(
    ("labels", "answer"), [(["z", "y"], ("y", 1)), ([], ("und", 0))]
)
def test_ties_break_alphabetically_and_empty_model_returns_undetermined(
    spark, labels, answer
):
    model = fit_prototypes(
        documents(spark, [(1, "same text", label) for label in labels])
    )
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "same text")]), model)
    ) == [(1, *answer)]
