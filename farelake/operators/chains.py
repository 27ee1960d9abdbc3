"""Traverse linked lists of any length, including those with cycles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import union_by_name, semi_join, anti_join
from farelake.operators.joins import broadcast_if_small
from farelake.session import materialized

# Groups with at most this many nodes are collected and traversed within a single row.
MAX_SHORT_CHAIN_LENGTH = 256


def walk_chains(
    links: DataFrame,
    group_cols: Sequence[str],
    max_short_length: int = MAX_SHORT_CHAIN_LENGTH,
) -> DataFrame:
    """Return the rows reachable from each group's first node, with `step_no` and `is_last`.

    `links` must have a unique `node`, a `next_node` in the same group or null, and `is_first` set
    on at most one node per group. Traversal stops at a null or before revisiting a node.
    Short chains need one shuffle. Long chains are never collected into a row; they need one join
    pass for each doubling of their length.
    """
    group_cols = list(group_cols)
    links = materialized(links)
    group_sizes = links.groupBy(*group_cols).count()
    large_groups = broadcast_if_small(
        materialized(group_sizes.filter(F.col("count") > max_short_length))
    )
    step_dfs = [_walk_in_row(anti_join(links, large_groups, group_cols), group_cols)]
    if not large_groups.isEmpty():
        step_dfs += _walk_by_pointer_jumping(
            semi_join(links, large_groups, group_cols), group_cols
        )
    return links.join(union_by_name(step_dfs), "node")


def _walk_in_row(links: DataFrame, group_cols: list[str]) -> DataFrame:
    def extend_chain(chain: Column, _: Column) -> Column:
        next_node = F.try_element_at("successors", F.element_at(chain, -1))
        has_ended = next_node.isNull() | F.array_contains(chain, next_node)
        return F.when(has_ended, chain).otherwise(F.concat(chain, F.array(next_node)))

    grouped = links.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("node", "next_node"))).alias(
            "successors"
        ),
        F.max(F.when(F.col("is_first"), F.col("node"))).alias("first"),
    )
    return (
        grouped.filter("first IS NOT NULL")
        .select(
            F.aggregate(F.map_keys("successors"), F.array("first"), extend_chain).alias(
                "chain"
            )
        )
        .select(
            F.size("chain").alias("length"),
            F.posexplode("chain").alias("position", "node"),
        )
        .selectExpr(
            "node", "position + 1 AS step_no", "position + 1 = length AS is_last"
        )
    )


def _walk_by_pointer_jumping(
    links: DataFrame, group_cols: list[str]
) -> Iterator[DataFrame]:
    """Traverse chains by pointer jumping, yielding the chains completed in each pass.

    Invariant: before each pass, steps 1 to `stride` are known and `jump` is `stride` nodes ahead.
    """
    nodes = links.selectExpr(
        *group_cols, "node", "next_node AS jump", "if(is_first, 1, NULL) AS step_no"
    )
    stride = 1
    while True:
        jump_targets = (
            nodes.dropna(subset=["step_no", "jump"])
            .groupBy(F.col("jump").alias("node"))
            .agg((F.min("step_no") + stride).alias("arrival"))
        )
        nodes = materialized(
            nodes.join(jump_targets, "node", "left")
            .join(
                nodes.selectExpr("node AS jump", "jump AS double_jump"), "jump", "left"
            )
            .selectExpr(
                *group_cols,
                "node",
                "double_jump AS jump",
                "coalesce(step_no, arrival) AS step_no",
            )
        )
        stride *= 2
        lengths = materialized(
            nodes.groupBy(*group_cols).agg(F.max("step_no").alias("length"))
        )
        nodes_with_length = nodes.join(broadcast_if_small(lengths), group_cols)
        has_ended = F.col("length") < stride
        completed = nodes_with_length.filter(has_ended).dropna(subset="step_no")
        yield completed.selectExpr("node", "step_no", "step_no = length AS is_last")
        if lengths.filter(~has_ended).isEmpty():
            return
        nodes = nodes_with_length.filter(~has_ended).drop("length")
