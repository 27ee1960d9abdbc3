import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from farelake.llm import cross_entropy, frames
from farelake.llm.cross_entropy import cross_entropy_difference
from farelake.session import materialized
from tests.llm.support import documents, generate_text, split_words
from tests.support import collect_sorted_rows

PRIOR = 20.0


def compute_scores(spark, corpus, target_ids, **kwargs):
    docs_df = documents(spark, corpus).withColumn(
        "in_target", F.col("doc_id").isin(target_ids)
    )
    return cross_entropy_difference(docs_df, PRIOR, **kwargs)


def brute_force_scores(corpus, target_ids):
    word_counts = Counter(
        word for text in corpus.values() for word in split_words(text)
    )
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    bigrams = {
        doc_id: list(
            pairwise(
                [
                    0,
                    *(word if word in vocabulary else 1 for word in split_words(text)),
                    0,
                ]
            )
        )
        for doc_id, text in corpus.items()
    }
    target_size = sum(len(bigrams[doc_id]) for doc_id in target_ids)

    def compute_loss(doc_id, train_ids):
        unigram_counts = Counter(
            word for train_id in train_ids for _, word in bigrams[train_id]
        )
        bigram_counts = Counter(
            pair
            for train_id in train_ids
            if train_id != doc_id
            for pair in bigrams[train_id]
        )
        context_counts = Counter(context for context, _ in bigram_counts.elements())
        scale = target_size / unigram_counts.total()
        bits = 0
        for context, word in bigrams[doc_id]:
            prior = (
                PRIOR
                * (scale * unigram_counts[word] + 1)
                / (target_size + len(vocabulary) + 2)
            )
            probability = (scale * bigram_counts[context, word] + prior) / (
                scale * context_counts[context] + PRIOR
            )
            bits -= math.log2(probability)
        return bits / len(bigrams[doc_id])

    return [
        (n, len(bigrams[n]), compute_loss(n, target_ids), compute_loss(n, corpus))
        for n in sorted(corpus)
    ]


@pytest.mark.parametrize("min_share", [1e-6, 0.003])
def test_losses_match_reference_bigram_models(spark, min_share):
    corpus = {
        n: generate_text(n, 20 + 9 * n, "bb" if n % 3 == 0 else "aa") for n in range(24)
    }
    corpus |= {
        30: None,
        31: "",
        32: "na na na na",
        33: corpus[1],
        34: generate_text(34, 20_000),
    }
    target_ids = [1, 2, 4, 5, 7, 8, 31]
    actual = collect_sorted_rows(
        compute_scores(spark, corpus.items(), target_ids, min_share=min_share)
    )
    for row, expected in zip(
        actual, brute_force_scores(corpus, target_ids), strict=True
    ):
        assert row == pytest.approx((*expected, expected[2] - expected[3]), abs=1e-5)


def test_scores_do_not_depend_on_broadcast_thresholds(spark, monkeypatch):
    corpus = [
        (n % 10, f"{generate_text(n, 80, 'bb' if n % 3 else 'aa')} once{n}")
        for n in range(12)
    ]
    expected = collect_sorted_rows(compute_scores(spark, corpus, [0, 3, 6]))
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", 0)
    for min_share in (1, 1e-9):
        assert (
            collect_sorted_rows(
                compute_scores(spark, corpus, [0, 3, 6], min_share=min_share)
            )
            == expected
        )


def test_held_out_in_domain_documents_score_lowest(spark):
    corpus = [(n, generate_text(n, 150, "aa" if n < 40 else "bb")) for n in range(80)]
    ranked = (
        compute_scores(spark, corpus, list(range(20)))
        .filter("doc_id >= 20")
        .orderBy("score")
        .collect()
    )
    assert {row.doc_id for row in ranked[:20]} == set(range(20, 40))


def test_handles_empty_target_duplicate_rows_null_ids_and_empty_input(spark):
    scores_df = compute_scores(
        spark, [(1, "a b"), (1, "a b"), (2, None), (None, "a")], [None]
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_tokens", "score") == [
        (1, 6, 0),
        (2, 1, 0),
    ]
    assert compute_scores(spark, [], [1]).isEmpty()


def test_bigram_scoring_is_split_across_steps(spark, monkeypatch):
    token_counts = []

    def materialized_spy(df):
        materialized_df = materialized(df)
        if "n_tokens" in materialized_df.columns:
            token_counts.append(materialized_df.agg(F.sum("n_tokens")).first()[0])
        return materialized_df

    monkeypatch.setattr(cross_entropy, "materialized", materialized_spy)
    compute_scores(
        spark, [(n, generate_text(n, 199)) for n in range(10)], [0, 1], min_share=1
    )
    assert sum(token_counts) == 2000 and max(token_counts) < 1700
