"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets collapse into one node, identified by their minimum id.
2. Nodes that match on a band share a bucket. Each is compared only with its bucket's minimum
   node, which connects most of a near-duplicate group at a cost linear in the group's size.
3. A bucket that still spans multiple components may have undiscovered edges. Nodes outside its
   largest component are compared with the rest, in bounded-size tiles that emit only new edges.

Candidate pairs are pruned by signature first, then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.frames import (
    Columns,
    to_list_array,
    broadcast_if_small,
    map_batches,
    map_chunks,
    sizes_to_offsets,
    materialize_lookup,
    select_text_columns,
)
from farelake.llm.minhash import HASH_TYPE, SimilarityConfig
from farelake.llm.text import utf8_bytes
from farelake.operators.frames import with_column_computed_once
from farelake.session import materialized, scratch_scope

LINKS = "node long, other long"


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_side: int = 128,
) -> DataFrame:
    """Assign each row of `documents` (`doc_id`, `text`) to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and
    `kept` (whether that id is the document's own). A task holds about `2 * tile_side` shingle sets
    in memory at a time.

    Texts that are null or have no words are never matched. Neither are rows with a null id, which
    are kept with a null component. Duplicate rows each get the same result. Texts are not
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_text_columns(documents)
    with scratch_scope() as keep:
        sketches = materialized(_compute_sketches(texts, config))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = materialized(
            valid_sketches.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("node")
            )
        )
        buckets = materialized(_find_candidate_buckets(nodes, config))
        sets = materialized(_compute_shingle_sets(buckets, texts, config))

        candidate_pairs = (
            buckets.filter("node != other").select("node", "other").distinct()
        )
        initial_components = connected_components(
            _verify_candidate_pairs(candidate_pairs, sets, config)
        )
        bucket_groups = materialized(
            _group_unresolved_buckets(buckets, initial_components, tile_side)
        )
        merged_components = connected_components(
            _find_edges_in_bucket_groups(bucket_groups, sets, config, tile_side)
        )

        labelled_nodes = _relabel_components(
            _relabel_components(
                nodes.withColumn("component", F.col("node")), initial_components
            ),
            merged_components,
        )
        labelled_docs = sketches.join(
            labelled_nodes.select("digest", "component"), "digest", "left"
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
        )
        return keep(
            labelled_docs.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `documents`, keeping one row with the minimum id per near-duplicate group."""
    groups = find_near_duplicate_groups(documents, config)
    duplicate_ids = materialize_lookup(groups.filter(~F.col("kept")).select("doc_id"))
    deduplicated = documents.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduplicated.to(documents.schema)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = config.shingle_sets(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [config.signature(shingles) for shingles in sets],
        }

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return map_chunks(texts, sketch_chunk, schema)


def _find_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes; `other` is the bucket's minimum."""
    band_bytes = config.band_size * HASH_TYPE.itemsize
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    band_hashes = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    members = bands.select(F.xxhash64("band", band_hashes).alias("bucket"), "node")
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("other"), F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return members.join(candidate_buckets.hint("shuffle_hash"), "bucket")


def _compute_shingle_sets(
    buckets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute signatures and full shingle sets, only for nodes that share a bucket."""

    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = config.shingle_sets(chunk["text"])
        return {
            "node": chunk["doc_id"],
            "signature": [config.signature(shingles) for shingles in sets],
            "shingles": to_list_array(
                np.concatenate(sets), sizes_to_offsets([len(s) for s in sets])
            ),
        }

    candidate_ids = materialize_lookup(
        buckets.select(F.col("node").alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    return map_chunks(
        candidate_texts,
        shingle_chunk,
        "node long, signature binary, shingles array<long>",
    )


def _signature_matrix(signatures: pa.Array, config: SimilarityConfig) -> np.ndarray:
    return utf8_bytes(signatures)[0].view(HASH_TYPE).reshape(-1, config.signature_size)


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return pairs that meet the similarity threshold, joining shingle sets only after pruning."""

    def join_both_sides(rows: DataFrame, column: str) -> DataFrame:
        right = sets.select(F.col("node").alias("other"), F.col(column).alias("right"))
        left = sets.select("node", F.col(column).alias("left"))
        return rows.join(left, "node").join(right, "other")

    def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidate_indices = config.survivors(
                _signature_matrix(batch["left"], config),
                _signature_matrix(batch["right"], config),
            )
            yield {
                column: batch[column].take(candidate_indices)
                for column in ("node", "other")
            }

    candidates = join_both_sides(
        map_batches(join_both_sides(pairs, "signature"), prune_pairs, LINKS), "shingles"
    )
    with_overlap = with_column_computed_once(
        candidates, "shared", F.size(F.array_intersect("left", "right"))
    )
    total_size = F.size("left").cast("long") + F.size("right")
    return with_overlap.filter(
        config.is_reached(F.col("shared").cast("long"), total_size)
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `component` in `rows` with the component it was merged into, if any."""
    mapping = components.select(
        F.col("node").alias("component"), F.col("component").alias("into")
    )
    joined = rows.join(broadcast_if_small(mapping), "component", "left")
    return joined.withColumn("component", F.coalesce("into", "component")).drop("into")


def _group_unresolved_buckets(
    buckets: DataFrame, components: DataFrame, tile_side: int
) -> DataFrame:
    """Assign the nodes of buckets that span multiple components to bucket groups (`crowd`).

    Buckets with the same largest component (their core) overlap heavily, so they are grouped to
    shuffle each shingle set once rather than once per band. Small buckets with a large core stay
    separate because they overlap little.
    """
    component_sizes = components.groupBy("component").agg(F.count("*").alias("weight"))
    members = _relabel_components(
        buckets.withColumn("component", F.col("node")), components
    )
    weighted_members = members.join(
        broadcast_if_small(component_sizes), "component", "left"
    ).fillna({"weight": 0})
    unresolved_buckets = (
        weighted_members.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("core"),
            (F.min("component") != F.max("component")).alias("unsettled"),
        )
        .filter("unsettled")
    )
    is_large = F.col("bucket_size") > tile_side
    is_standalone = ~is_large & (F.col("core.weight") > tile_side)
    return (
        members.join(unresolved_buckets, "bucket")
        .select(
            F.xxhash64(
                is_large, "core.component", F.when(is_standalone, F.col("bucket"))
            ).alias("crowd"),
            is_large.alias("large"),
            "node",
            "component",
            (F.col("component") == F.col("core.component")).alias("in_core"),
        )
        .distinct()
    )


def _sides(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Select each bucket group's probes and targets so every missing edge is a probe-target pair.

    Large groups are pruned using two exact bounds on a node's unique shingles, those found in no
    other node of any large group. A node over the limit cannot match anything, which rules out
    documents that only share a passage. A node over half the limit can only match a node with
    fewer, which rules out pairs of pages generated from the same template.
    """
    large_group_nodes = crowds.filter("large").select("node")
    large_group_sets = sets.join(
        large_group_nodes.hint("shuffle_hash"), "node", "left_semi"
    )
    shingle_counts = (
        large_group_sets.select(
            "node", F.size("shingles").alias("size"), F.explode("shingles")
        )
        .groupBy("col")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )

    def is_within_bound(factor: int) -> Column:
        bound = (100 - percent) * (F.col("size") - F.col("own"))
        return (
            ~F.col("large")
            | F.col("own").isNull()
            | (factor * percent * F.col("own") <= bound)
        )

    roles = F.array(
        F.when(~F.col("in_core"), True),
        F.when(F.col("in_core") | is_within_bound(2), False),
    )
    return (
        crowds.join(unique_counts, "node", "left")
        .filter(is_within_bound(1))
        .select(
            "crowd",
            "node",
            "component",
            F.explode(F.array_compact(roles)).alias("is_probe"),
        )
    )


def _find_edges_in_bucket_groups(
    crowds: DataFrame, sets: DataFrame, config: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Find edges between components by tiling each bucket group into probe and target blocks."""
    sides = materialized(_sides(crowds, sets, config.min_percent))
    is_probe = F.col("is_probe")
    grid_sizes = sides.groupBy("crowd").agg(
        F.ceil(F.count_if(is_probe) / tile_side).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_side).alias("columns"),
    )

    def assign_blocks(is_partitioned_side: Column, count_column: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), F.col(count_column)))
        return F.explode(
            F.when(is_partitioned_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    tiles = (
        sides.join(
            broadcast_if_small(grid_sizes.filter("rows > 0 AND columns > 0")), "crowd"
        )
        .hint("shuffle_hash")
        .join(sets, "node")
        .withColumn("row", assign_blocks(is_probe, "rows"))
        .withColumn("column", assign_blocks(~is_probe, "columns"))
    )
    return tiles.groupBy("crowd", "row", "column").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, config), LINKS
    )


def _find_edges_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matches in one tile, skipping already connected pairs."""
    # Sort so that a retried task emits the same edges regardless of input row order.
    tile = tile.sort_by([("node", "ascending"), ("is_probe", "ascending")])
    signatures = _signature_matrix(tile["signature"].combine_chunks(), config)
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    labels = tile["component"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    edges: dict[str, list[int]] = {"node": [], "other": []}
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (labels != labels[probe]))
        targets = targets[config.share_a_band(signatures[targets], signatures[probe])]
        probe_signatures = np.broadcast_to(signatures[probe], signatures[targets].shape)
        for target in targets[config.survivors(probe_signatures, signatures[targets])]:
            if labels[target] != labels[probe] and config.is_link(
                sets[probe], sets[target]
            ):
                edges["node"].append(labels[probe])
                edges["other"].append(labels[target])
                min_label, max_label = sorted((labels[probe], labels[target]))
                labels[labels == max_label] = min_label
    return pa.table(
        {column: pa.array(values, pa.int64()) for column, values in edges.items()}
    )
