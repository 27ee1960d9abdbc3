import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import near_duplicates
from farelake.llm.components import connected_components
from farelake.llm.minhash import HASH_TYPE, SimilarityConfig
from farelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, mutate_text, generate_text
from tests.support import collect_sorted_rows

FOUR_GRAM_SIMILARITY = SimilarityConfig(shingle_words=4)


def brute_force_clusters(corpus):
    shingles = {}
    for doc_id, text in corpus.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in corpus}
    for a, b in combinations(corpus, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in corpus
    )


def compute_signatures(*texts):
    shingle_sets = FOUR_GRAM_SIMILARITY.shingle_sets(pa.array(texts))
    return np.array(
        [
            np.frombuffer(FOUR_GRAM_SIMILARITY.signature(s), HASH_TYPE)
            for s in shingle_sets
        ]
    )


@pytest.mark.parametrize("tile_side", [8, 128])
def test_large_clusters_match_brute_force(spark, tile_side):
    original = generate_text(1, 150)
    passage = generate_text(2, 120)
    template = generate_text(3, 170)
    chain = [generate_text(4, 100)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 2, step))
    texts = [
        *[mutate_text(original, n % 9, n) for n in range(120)],
        *[f"{passage} {generate_text((5, n), 50)}" for n in range(40)],
        *[f"{template} {generate_text((6, n), 16 + n)}" for n in range(30)],
        *chain,
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    corpus = dict(zip(doc_ids, texts, strict=True))
    clusters_df = find_near_duplicate_groups(
        documents(spark, corpus.items()), FOUR_GRAM_SIMILARITY, tile_side
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(corpus)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(103)]
    long_text = generate_text(7, 60_000)
    corpus = dict(
        enumerate(
            [
                *(None, None, "", " \n", "a b", "A\tB ", "a b c", "É", "é"),
                *(" ".join(words[:size]) for size in (103, 83)),
                " ".join(words[21:]),
                *(
                    long_text,
                    mutate_text(long_text, 100, 0),
                    long_text[: len(long_text) // 2],
                ),
            ]
        )
    )
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            documents(spark, corpus.items()), FOUR_GRAM_SIMILARITY
        )
    )
    assert actual == brute_force_clusters(corpus)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [5, 10, 13]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(8, 60)
    docs_df = documents(spark, [(2, text), (2, text), (3, text), (None, text)])
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df).drop("n_shingles")
    ) == [
        (None, None, True),
        (2, 2, True),
        (2, 2, True),
        (3, 2, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (docs_df.columns, [(None,), (2,)])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_skips_tiling_for_documents_sharing_only_a_passage(spark, monkeypatch):
    original_sides = near_duplicates._sides
    row_counts = []

    def sides_spy(buckets_df, shingle_sets_df, threshold_percent):
        large_df = buckets_df.filter("large")
        row_counts.extend(
            [
                large_df.count(),
                original_sides(large_df, shingle_sets_df, threshold_percent)
                .filter("is_probe")
                .count(),
            ]
        )
        return original_sides(buckets_df, shingle_sets_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_sides", sides_spy)
    rows = [
        (n, f"{generate_text(9, 140)} {generate_text(n, 60, 'bb')}") for n in range(300)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows), tile_side=16)
        .filter("kept")
        .count()
        == 300
    )
    assert row_counts[0] > 200 and row_counts[1] == 0


def test_pruning_keeps_near_duplicates_and_drops_dissimilar_pairs():
    text = generate_text(10, 400)
    mutated_signatures = compute_signatures(
        *(mutate_text(text, num_edits, num_edits) for num_edits in (0, 10, 60, 400))
    )
    assert FOUR_GRAM_SIMILARITY.survivors(
        compute_signatures(*[text] * 4), mutated_signatures
    ).tolist() == [0, 1]


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**24 * (1 - grid) ** 8
    expected = density[grid >= 0.8].sum() / density.sum()
    assert FOUR_GRAM_SIMILARITY.link_probability(24, 32) == pytest.approx(
        expected, rel=1e-3
    )
    assert (
        1 - 0.8**FOUR_GRAM_SIMILARITY.band_size
    ) ** FOUR_GRAM_SIMILARITY.bands < FOUR_GRAM_SIMILARITY.miss_probability


def test_long_shuffled_chain_forms_one_connected_component(frame):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [*zip(nodes, nodes[1:], strict=False), (900, 901), (901, 900), (950, 950)]
    components_df = connected_components(frame("node long, other long", *edges))
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 300)),
        (901, 900),
    ]
