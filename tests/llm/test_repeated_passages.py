import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import repeated_passages
from farelake.llm.lempel_ziv import RelativeParse, merge_spans
from farelake.llm.repeated_passages import remove_repeated_passages
from farelake.session import materialized
from tests.llm.support import documents, mutate_text, generate_text, split_words
from tests.support import get_physical_plan, collect_sorted_rows

TOKEN_SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def repeated(words, seen, width):
    spans = []
    for start, window in enumerate(windows(words, width)):
        spans += [(start, start + width)] * (window in seen)
        seen.add(window)
    return merge_spans(spans)


def brute_force_repeated_passages(corpus, width):
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        words = split_words(text)
        removed_indices = {
            i for span in repeated(words, seen, width) for i in range(*span)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows.append((doc_id, len(words), len(removed_indices), deduped_text))
    return rows


@settings(deadline=None, database=None, max_examples=300)
@given(TOKEN_SEQUENCES, st.lists(TOKEN_SEQUENCES, max_size=3), st.integers(1, 6))
def test_factors_and_boundary_checks_find_every_repeated_window(
    target, references, width
):
    seen = {window for reference in references for window in windows(reference, width)}
    assert RelativeParse(target, references).repeated_spans(width) == repeated(
        target, seen, width
    )


def test_finds_repeat_spanning_greedy_factor_boundary():
    parse = RelativeParse(b"x a b c d".split(), [b"x a b".split(), b"a b c d".split()])
    assert list(parse.factors()) == [(0, 3), (3, 5)]
    assert parse.repeated_spans(4) == [(1, 5)]


@pytest.mark.parametrize(("width", "block_words"), [(8, 5), (1, 256)])
def test_small_vocabulary_texts_match_brute_force(spark, width, block_words):
    rng = random.Random(width)
    corpus = {
        n: " ".join(rng.choices("abc", k=rng.randrange(90))) for n in range(-20, 40)
    }
    deduped_df = remove_repeated_passages(
        documents(spark, corpus.items()), width, block_words
    )
    assert collect_sorted_rows(
        deduped_df.drop("spans")
    ) == brute_force_repeated_passages(corpus, width)


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 50_000)
    passage = generate_text(2, 55)
    texts = [
        *(None, "", "\n", "ha " * 21, "ha " * 20, "ha " * 19, long_text, long_text),
        mutate_text(long_text, 900, 0),
        *(
            f"{generate_text(n, 30, 'bb')} {passage} {generate_text(-n, 5, 'cc')}"
            for n in range(50)
        ),
        passage.replace(" ", "\r\n\t"),
        passage.replace(" ", "\xa0"),
        passage.upper(),
    ]
    corpus = dict(enumerate(texts))
    deduped_df = remove_repeated_passages(
        documents(spark, reversed(corpus.items())), min_words=20
    )
    assert collect_sorted_rows(
        deduped_df.drop("spans")
    ) == brute_force_repeated_passages(corpus, 20)
    assert [tuple(span) for span in deduped_df.filter("doc_id = 59").first().spans] == [
        (0, 55)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(3, 60)
    docs_df = documents(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 60),
        (2, 60),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_deduplicates_near_duplicates_without_exploding_windows_or_sorting_texts(
    spark, setting, monkeypatch, batch_rows
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialized(df)

    monkeypatch.setattr(repeated_passages, "materialized", capture_plan_and_materialize)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    corpus = {n: mutate_text(generate_text(n % 3, 700), 6, n) for n in range(-15, 15)}
    deduped_df = remove_repeated_passages(
        documents(spark, reversed(corpus.items())), min_words=20
    )
    assert collect_sorted_rows(
        deduped_df.drop("spans")
    ) == brute_force_repeated_passages(corpus, 20)
    assert plans and not any("explode" in plan for plan in plans)
    assert "Sort" not in get_physical_plan(deduped_df)
