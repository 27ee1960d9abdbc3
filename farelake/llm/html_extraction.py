"""Extract the main text of web pages using per-host wrapper induction.

Pages with the same tag structure share a shape. Only per-shape aggregates are shuffled, so the cost
of inference for a skewed host depends on its distinct shapes rather than its page count. Shapes are
aligned into one wrapper per host, which identifies the article slots of each shape.
"""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.article_slots import SlotStats, find_article_slots
from farelake.llm.frames import (
    Columns,
    broadcast_if_small,
    map_chunks,
    materialize_lookup,
    sanitize_text,
)
from farelake.llm.html_blocks import Page
from farelake.llm.url_filter import extract_host
from farelake.llm.wrappers import Pattern, from_outline, from_page, generalize
from farelake.session import materialized, scratch_scope

PARSED_PAGE_SCHEMA = (
    "page_id long, url string, host string, shape long, outline string, page_hash long, "
    "slots array<struct<chars: long, text_hash: long>>, "
    "blocks array<struct<slot: int, text: string>>"
)
WRAPPER_SCHEMA = "host string, wrapper string, shapes array<struct<shape: long, article: array<long>>>"
ALIGNMENT_SCHEMA = (
    "host string, shape long, parts long, outline string, "
    "slots array<struct<slot: long, pages: long, chars: long, "
    "text_hashes: array<long>, page_hashes: array<long>>>, "
    "members array<struct<shape: long, places: array<long>>>"
)


def infer_wrappers(pages: DataFrame, shapes_per_wrapper: int = 256) -> DataFrame:
    """Infer a wrapper for each host in `pages` (`page_id`, `url`, `html`), as `WRAPPER_SCHEMA`.

    All pages are used. Each row lists about `shapes_per_wrapper` shapes, the number aligned per
    task. A host with more spans several rows, which share one wrapper and host-wide statistics.
    """
    slots = _parse_pages(pages).select(
        "host",
        "shape",
        "page_hash",
        "outline",
        F.posexplode("slots").alias("slot", "seen"),
    )
    first_slot_outline = F.when(F.col("slot") == 0, F.col("outline")).alias("outline")
    with scratch_scope() as persist_result:
        slot_stats = slots.groupBy("host", "shape", "slot", first_slot_outline).agg(
            F.count("*").alias("pages"),
            F.sum("seen.chars").alias("chars"),
            F.array(F.min("seen.text_hash"), F.max("seen.text_hash")).alias(
                "text_hashes"
            ),
            F.array(F.min("page_hash"), F.max("page_hash")).alias("page_hashes"),
        )
        shapes = slot_stats.groupBy("host", "shape").agg(
            F.max("outline").alias("outline"),
            F.sort_array(F.collect_list(F.struct(*SlotStats._fields[1:]))).alias(
                "slots"
            ),
        )
        wrappers, slot_mappings = _align_shapes(
            materialized(shapes), shapes_per_wrapper
        )
        members = F.collect_list(F.struct("shape", "places")).alias("members")
        partitions = (
            slot_mappings.groupBy("host", "part")
            .agg(members)
            .join(broadcast_if_small(wrappers), "host")
        )
        return persist_result(
            partitions.groupBy("host", "part").applyInArrow(
                _select_article_slots, WRAPPER_SCHEMA
            )
        )


def extract_main_text(pages: DataFrame, shapes_per_wrapper: int = 256) -> DataFrame:
    """Extract the article text from each row (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `n_chars`. Character references are decoded, whitespace is
    collapsed, and article blocks are joined with single spaces in document order. For a host with
    only one page, that page serves as the wrapper.

    Null or empty pages and pages with no article produce empty text. Pages without a URL are
    grouped under one host. Every input row produces an output row, even with a null or duplicate
    ID. Pages are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    wrappers = infer_wrappers(pages, shapes_per_wrapper)
    article_slots = materialize_lookup(wrappers.select("host", F.inline("shapes")))
    article_blocks = F.filter(
        "blocks", lambda block: F.array_contains("article", block["slot"])
    )
    return (
        _parse_pages(pages)
        .join(article_slots, ["host", "shape"], "left")
        .select(
            "page_id", "url", F.array_join(article_blocks["text"], " ").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its shape, per-slot text lengths and hashes, and text blocks."""

    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        records = [
            _build_page_record(Page(markup)) for markup in chunk["text"].to_pylist()
        ]
        passthrough_cols = {name: chunk[name] for name in ("page_id", "url", "host")}
        return passthrough_cols | {
            name: [record[name] for record in records] for name in records[0]
        }

    url = F.make_valid_utf8(F.col("url").cast("string"))
    sanitized_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        extract_host(url).alias("host"),
        sanitize_text("html"),
    )
    return map_chunks(sanitized_pages, parse_chunk, PARSED_PAGE_SCHEMA)


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _build_page_record(page: Page) -> dict[str, object]:
    pattern = from_page(page)
    outline = json.dumps(pattern.outline(), separators=(",", ":"))
    slots, slot_by_block = [], {}
    for slot_idx, slot in enumerate(pattern.slots()):
        text = "".join(page.blocks[block_idx].text for block_idx in slot.members)
        slots.append((len(text), _hash_text(text)))
        slot_by_block |= dict.fromkeys(slot.members, slot_idx)
    return {
        "shape": _hash_text(outline),
        "outline": outline,
        "page_hash": _hash_text(
            max((block.text for block in page.blocks), key=len, default="")
        ),
        "slots": slots,
        "blocks": [
            (slot_by_block[block_idx], block.text)
            for block_idx, block in enumerate(page.blocks)
        ],
    }


def _align_shapes(
    shapes: DataFrame, shapes_per_partition: int
) -> tuple[DataFrame, DataFrame]:
    """Return each host's wrapper, and each shape's `part` and wrapper slot indices (`places`).

    Per-partition wrappers are aligned recursively, like shapes, until one remains per host.
    """
    partition_counts = shapes.groupBy("host").agg(
        F.ceil(F.count("*") / shapes_per_partition).alias("parts")
    )
    partitioned = shapes.join(broadcast_if_small(partition_counts), "host").withColumn(
        "part", F.pmod("shape", "parts")
    )
    schema = to_arrow_schema(StructType.fromDDL(ALIGNMENT_SCHEMA))
    aligned = materialized(
        partitioned.groupBy("host", "part").applyInArrow(
            lambda part: _align_partition(schema, part), ALIGNMENT_SCHEMA
        )
    )
    slot_mappings = aligned.select(
        "host", F.col("shape").alias("part"), F.inline("members")
    )
    final_wrappers, partial_wrappers = (
        aligned.where(condition).select(shapes.columns)
        for condition in ("parts = 1", "parts > 1")
    )
    if partial_wrappers.isEmpty():
        return final_wrappers, slot_mappings
    merged_wrappers, remappings = _align_shapes(
        partial_wrappers, max(shapes_per_partition, 2)
    )
    remappings = remappings.selectExpr("host", "shape AS part", "places AS moved")
    remapped_slots = F.transform(
        "places", lambda slot_idx: F.coalesce(F.col("moved")[slot_idx], slot_idx)
    )
    slot_mappings = slot_mappings.join(remappings, ["host", "part"], "left").withColumn(
        "places", remapped_slots
    )
    return final_wrappers.unionByName(merged_wrappers), slot_mappings.drop("moved")


def _load_pattern(shape: dict) -> Pattern:
    """Deserialize a shape or wrapper row into a pattern with statistics attached to its slots."""
    slot_stats = (SlotStats(shape["shape"], **slot) for slot in shape["slots"])
    return from_outline(json.loads(shape["outline"]), slot_stats.__next__)


def _align_partition(schema: pa.Schema, part: pa.Table) -> pa.Table:
    """Align one partition of a host's shapes, most frequent first, and aggregate stats by slot."""
    shapes = sorted(
        part.to_pylist(), key=lambda row: (-row["slots"][0]["pages"], row["shape"])
    )
    wrapper = reduce(generalize, map(_load_pattern, shapes))
    slots = []
    slot_mappings = {row["shape"]: [0] * len(row["slots"]) for row in shapes}
    for slot_idx, slot in enumerate(wrapper.slots()):
        for stats in slot.members:
            slot_mappings[stats.shape][stats.slot] = slot_idx
        _, _, page_counts, char_counts, *hashes = zip(*slot.members, strict=True)
        hash_ranges = ([min(map(min, pairs)), max(map(max, pairs))] for pairs in hashes)
        slots.append((slot_idx, sum(page_counts), sum(char_counts), *hash_ranges))
    aligned = shapes[0] | {
        "shape": shapes[0]["part"],
        "outline": json.dumps(wrapper.outline()),
        "slots": slots,
        "members": list(slot_mappings.items()),
    }
    return pa.Table.from_pylist([aligned], schema)


def _select_article_slots(part: pa.Table) -> pa.Table:
    """Select the article slots for one partition of shapes using the host-wide wrapper."""
    (row,) = part.to_pylist()
    wrapper = _load_pattern(row)
    slot_mappings = {member["shape"]: member["places"] for member in row["members"]}
    shapes = pa.array(
        [sorted(find_article_slots(wrapper, slot_mappings).items())],
        pa.list_(pa.struct({"shape": pa.int64(), "article": pa.list_(pa.int64())})),
    )
    return pa.table({"host": part["host"], "wrapper": [str(wrapper)], "shapes": shapes})
