"""Queries that run each corpus operator with standard settings on a full table in `data_dir`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.cross_entropy import cross_entropy_difference
from farelake.llm.decontamination import find_contamination
from farelake.llm.frames import is_broadcastable, materialize_lookup
from farelake.llm.html_extraction import extract_main_text
from farelake.llm.language_id import fit_prototypes, identify_language
from farelake.llm.minhash import SimilarityConfig
from farelake.llm.near_duplicates import find_near_duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.quality import fit_references, evaluate_quality
from farelake.llm.repeated_passages import remove_repeated_passages
from farelake.llm.secrets import BASE_RULES, FORMAT_RULES, find_secrets
from farelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from farelake.operators.frames import ensure_min_partitions
from farelake.session import materialized
from farelake.sources.datasets import read_table

# Static allow/block rules for the crawl, keyed by host and path prefix.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, along with the matched item."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using static rules, falling back to an abusive-host model."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_host_words(pages)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    documents = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_language(
        documents, fit_prototypes(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus; return counts and a hash of the rest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 1024-token training sequences."""
    segments = pack_documents(read_table(spark, data_dir, "documents"))
    with_checksum = segments.withColumn("ids_crc32", F.crc32("ids"))
    return with_checksum.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language references fitted on the same corpus."""
    documents = _read_documents(spark, data_dir)
    return evaluate_quality(documents, fit_references(documents))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and not toxic."""
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    target_ids = materialize_lookup(
        target_labels.select("doc_id", F.lit(True).alias("in_target")).distinct()
    )
    labelled_docs = (
        _read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(target_ids, "doc_id", "left")
    )
    # Scoring scans its input several times, so materialize a shuffle join to avoid repeating it.
    return cross_entropy_difference(
        labelled_docs if is_broadcastable(target_ids) else materialized(labelled_docs)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document, with counts and a digest of the base rule findings.

    Base rule findings cover the whole match, so an assignment spans from its name to the end of
    its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(texts, rules=rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
