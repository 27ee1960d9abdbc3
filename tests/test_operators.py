import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from farelake.operators.chains import walk_chains
from farelake.operators.frames import ensure_min_partitions, union_with_tag
from farelake.operators.joins import filter_any_not_in, broadcast_if_small
from farelake.operators.nesting import nest
from farelake.operators.ranking import (
    ascending,
    descending,
    first_per_key,
    number_in_blocks,
    number_rows,
    top_k,
)
from tests.support import get_physical_plan, collect_sorted_rows


def test_first_per_key_reduces_skewed_keys_before_shuffle(spark):
    df = spark.range(1000).selectExpr("if(id < 900, NULL, id % 2) AS k", "id")
    deduplicated_df = first_per_key(df, ["k"], descending("id"))
    assert collect_sorted_rows(deduplicated_df) == [(None, 899), (0, 998), (1, 999)]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_top_k_breaks_ties_using_all_sort_keys(frame):
    df = frame(
        "n int, name string", (2, None), (2, "b"), (2, "a"), (3, "z"), (None, "y")
    )
    ranked_df = top_k(df, descending("n") + ascending("name"), 3)
    assert [tuple(row) for row in ranked_df.collect()] == [
        (1, 3, "z"),
        (2, 2, "a"),
        (3, 2, "b"),
    ]


@pytest.mark.parametrize("given_blocks", [False, True])
def test_row_numbers_are_consecutive_across_blocks(frame, setting, given_blocks):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {"a": [*range(0, 500, 7), None], None: [5, 400]}
    df = frame(
        "g string, v int", *[(g, v) for g, values in groups.items() for v in values]
    )
    number_fn = (
        partial(number_in_blocks, blocks=[F.expr("v DIV 50")])
        if given_blocks
        else number_rows
    )
    numbered_df = number_fn(df.repartition(5), "n", groups=["g"], order=ascending("v"))
    expected = {
        (g, v, n) for g, values in groups.items() for n, v in enumerate(values, 1)
    }
    assert set(collect_sorted_rows(numbered_df)) == expected


@pytest.mark.parametrize("listed", [[], [1], [1, 1, 2], [1, None]])
def test_filter_any_not_in_matches_sql_without_nested_loop_join(spark, frame, listed):
    df = frame(
        "a int, b int", (1, 1), (1, 3), (1, 3), (None, 1), (None, 3), (None, None)
    )
    lookup_df = frame("k int", *[(key,) for key in listed])
    query = "SELECT * FROM {r} WHERE a NOT IN (SELECT k FROM {l}) OR b NOT IN (SELECT k FROM {l})"
    unmatched_df = filter_any_not_in(df, ["a", "b"], lookup_df, "k")
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        spark.sql(query, r=df, l=lookup_df)
    )
    assert "NestedLoop" not in get_physical_plan(unmatched_df)


def test_lookup_is_broadcast_only_when_sources_are_small(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = spark.range(10)
    small_df = spark.range(5)
    large_df = spark.range(10**9).filter("id < 5")
    assert "BroadcastHashJoin" in get_physical_plan(
        facts_df.join(broadcast_if_small(small_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        facts_df.join(broadcast_if_small(large_df), "id")
    )


def test_union_with_tag_matches_columns_by_name(frame):
    union_df = union_with_tag(
        {"x": frame("a int, b int", (1, 2)), "y": frame("b int", (3,))}, "tag"
    )
    assert collect_sorted_rows(union_df) == [("x", 1, 2), ("y", None, 3)]


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(0, 100, 1, cores))
    )
    assert (
        ensure_min_partitions(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    )


def test_nest_sorts_arrays_with_nulls_last(frame):
    df = frame(
        "k int, a int, b int",
        (None, None, 1),
        (None, 2, None),
        (None, 2, 5),
        (None, 2, 5),
    )
    ((key, items),) = nest(df, ["k"], "items").collect()
    assert (key, [tuple(item) for item in items]) == (
        None,
        [(2, 5), (2, 5), (2, None), (None, 1)],
    )


def test_nest_returns_one_row_per_group_regardless_of_size(spark):
    nested_df = nest(
        spark.range(300_000).selectExpr("id > 9 AS k", "id AS v"), ["k"], "items"
    )
    assert collect_sorted_rows(nested_df.selectExpr("k", "size(items)")) == [
        (False, 10),
        (True, 299_990),
    ]


@pytest.mark.parametrize("short_chain", [0, 8, 100])
def test_walk_chains_matches_sequential_traversal(frame, short_chain):
    rng, edges, expected = random.Random(7), [], []
    for group, size in enumerate([1, 1, 2, 3, 4, 8, 9, 16, 17, 30, 30]):
        nodes = rng.sample(range(group * 100, group * 100 + size), size)
        successor = dict(
            zip(nodes, [*nodes[1:], rng.choice([None, *nodes])], strict=True)
        )
        if group % 3 == 0:
            successor[rng.choice(nodes)] = rng.choice([None, nodes[-1], nodes[0]])
        head = nodes[0] if group != 4 else None
        edges += [(group, node, successor[node], node == head) for node in nodes]
        chain, node = [], head
        while node is not None and node not in chain:
            chain.append(node)
            node = successor[node]
        expected += [
            (node, step, step == len(chain)) for step, node in enumerate(chain, 1)
        ]

    edges_df = frame("g int, node bigint, next_node bigint, is_first boolean", *edges)
    assert collect_sorted_rows(
        walk_chains(edges_df, ["g"], short_chain), "node", "step_no", "is_last"
    ) == sorted(expected)
