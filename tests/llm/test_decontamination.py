import random
import re

import pytest

from farelake.llm import decontamination, frames
from farelake.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("lookup_bytes", [0, frames.MAX_LOOKUP_BYTES])
def test_matches_brute_force_across_item_sizes(
    spark, frame, monkeypatch, setting, lookup_bytes
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", lookup_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    items = {
        n: generate_text(n, size)
        for n, size in enumerate([5, 6, 9, 14, 30, 70, 300, 900])
    }
    corpus = {}
    for doc_id in range(80):
        item = items[doc_id % len(items)]
        leaked_text = mutate_text(
            item, rng.randrange(1 + len(item.split()) // 14), doc_id
        )
        corpus[doc_id] = (
            f"{generate_text(doc_id, 20_000 if doc_id < 3 else 40, 'bb')} {leaked_text} the end"
        )
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in zip(
            corpus, map(shingles, corpus.values()), strict=True
        )
        for item_id, item_shingles in zip(
            items, map(shingles, items.values()), strict=True
        )
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    ]
    matches_df = find_contamination(
        documents(spark, corpus.items()), frame(ITEM_SCHEMA, *items.items())
    )
    assert collect_sorted_rows(matches_df) == expected
    assert 40 < len(expected) < 80


def test_handles_edge_cases_in_corpus_and_benchmark(spark, frame):
    item = generate_text(1, 24)
    other_item = generate_text(2, 12)
    reformatted = item.upper().replace(" ", "!!\n")
    at_threshold = " ".join(item.split()[:20])
    rows = [
        (1, reformatted),
        (1, reformatted),
        (2, at_threshold),
        (3, at_threshold[:-1]),
    ]
    docs_df = documents(
        spark, [*rows, (4, None), (5, ""), (6, f"yes it is {other_item}"), (None, item)]
    )
    items = [(7, item), (7, item), (8, None), (9, "yes it is"), (None, other_item)]
    benchmark_df = with_clashing_columns(frame(ITEM_SCHEMA, *items))
    expected = [(1, 7, 1), (2, 7, 0.8), (6, None, 1), (6, 9, 1)]
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (3,), (4,), (5,)],
    )


def test_items_shorter_than_a_shingle_require_full_match(spark, frame):
    benchmark_df = frame(ITEM_SCHEMA, (1, "ab"), (2, "c d"), (4, "e f g h"), (5, "?!"))
    docs_df = documents(
        spark, enumerate(["AB", "abc d c ?!", "x c, d y c d e f g h", "e f g x h"])
    )
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == [
        (0, 1, 1),
        (2, 2, 1),
        (2, 4, 1),
    ]


def test_handles_empty_inputs(spark, frame):
    text = generate_text(1, 20)
    assert find_contamination(
        documents(spark, [(1, text)]), frame(ITEM_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), frame(ITEM_SCHEMA, (1, text))
    ).isEmpty()


def test_sketch_size_grows_with_item_size_then_plateaus():
    sizes = [ContainmentRule().sketch_size(2**partition) for partition in range(12)]
    assert sizes[:7] == [2, 2, 2, 3, 5, 8, 14]
    assert sizes[7] == sizes[11] < 20


def test_candidate_search_uses_broadcast_join_without_python_udfs(spark, frame):
    rule = ContainmentRule()
    text = generate_text(1, 20)
    items_df = decontamination._items(frame(ITEM_SCHEMA, (1, text)), rule)
    texts_df = frames.select_text_columns(documents(spark, [(1, text)]))
    plan = get_physical_plan(
        decontamination._find_candidate_pairs(texts_df, items_df, rule)
    )
    assert "BroadcastHashJoin" in plan and not re.search("Python|Pandas|Arrow", plan)
