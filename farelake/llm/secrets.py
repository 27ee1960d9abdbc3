"""Incremental secret scanning that scans each distinct text only once per rule.

Each file version is identified by its blob hash, the SHA-256 of its text. A ledger records the
rule versions each blob has been scanned with, along with their findings. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back on the blob hash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.macros import quoted
from farelake.llm.frames import (
    Columns,
    is_broadcastable,
    map_chunks,
    materialize_lookup,
    sanitize_text,
)
from farelake.session import (
    hadoop_path,
    literal_frame,
    materialized,
    create_scratch_dir,
    scratch_scope,
)

LEDGER_SCHEMA = (
    "blob binary, versions array<string>, "
    "findings array<struct<version: string, start: long, end: long>>"
)
SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports capture `group` of each leftmost match of `pattern` if it has at least `min_length`
    characters. With `whole_match`, the entire match is reported, such as a key and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's settings, which changes whenever the rule does."""
        # Exclude disabled options from the hash so that existing ledgers stay valid.
        settings = tuple(value for value in astuple(self) if value is not False)
        return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of each detected secret as end-exclusive code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Assignments to a secret-like name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of private keys, JWTs, service tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def update_ledger(
    df: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan column `text` for (blob, rule) pairs missing from the ledger and return their count.

    The ledger is an append-only Parquet directory. Each row is self-contained, so interrupted or
    repeated runs are safe. It stores offsets, never the secrets themselves.
    """
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = zip(
            chunk["text"].to_pylist(), chunk["versions"].to_pylist(), strict=True
        )
        findings = [
            [
                (version, *span)
                for version in versions
                for span in rules_by_version[version].spans(text)
            ]
            for text, versions in rows
        ]
        return {
            "blob": chunk["blob"],
            "versions": chunk["versions"],
            "findings": findings,
        }

    texts = df.select(_blob_hash().alias("blob"), sanitize_text())
    with scratch_scope():
        pending = materialized(
            _find_pending_scans(texts, ledger_path, list(rules_by_version))
        )
        n_pairs = pending.agg(F.sum(F.size("versions"))).first()[0] or 0
        if n_pairs:
            scanned = map_chunks(
                _join_deduplicated_texts(pending, texts), scan_chunk, LEDGER_SCHEMA
            )
            scanned.write.mode("append").parquet(ledger_path)
    return n_pairs


def find_secrets(
    df: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    output_col: str = "secrets",
) -> DataFrame:
    """Add `output_col` to `df`, listing the `kind`, `start` and `end` of each secret in `text`.

    Findings are sorted by start offset, then by the order of `rules`, and may overlap. Other
    columns, such as a path or revision, pass through unchanged; an existing `output_col` is
    replaced. Without a `ledger_path`, a new ledger is used and everything is scanned.

    Null text is treated as empty and has no secrets. Texts are scanned in full. Duplicate rows
    share the findings of a single scan, and empty input produces an empty result.
    """
    spark = df.sparkSession
    ledger_path = ledger_path or f"{create_scratch_dir(spark)}/ledger"
    update_ledger(df, ledger_path, rules)
    ranked_rules = [
        (rule.version, rank, rule.kind)
        for rank, rule in enumerate(dict.fromkeys(rules))
    ]
    rules_df = F.broadcast(
        literal_frame(spark, ranked_rules, "version string, rank int, kind string")
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rank", "kind", "end"))
    )
    findings = materialize_lookup(
        _read_ledger(spark, ledger_path)
        .select("blob", F.inline("findings"))
        .join(rules_df, "version")
        .groupBy("blob")
        .agg(sorted_findings.alias("found"))
    )
    secrets = F.transform(
        findings["found"], lambda s: F.struct(s["kind"], s["start"], s["end"])
    )
    # Add the join key as a column so that `text` is pruned before the join if it is not selected.
    keyed = df.withColumn(output_col, _blob_hash())
    joined = keyed.join(findings, keyed[quoted(output_col)] == findings["blob"], "left")
    secrets_or_empty = F.coalesce(
        secrets.cast(SECRETS_SCHEMA), F.array().cast(SECRETS_SCHEMA)
    )
    return joined.withColumn(output_col, secrets_or_empty).drop(
        findings["blob"], findings["found"]
    )


def redact_secrets(
    df: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in `text`, or each group of overlapping secrets, with `mask`.

    All rows are preserved. Null text and text without secrets are left unchanged.
    """
    # Make the name longer than every existing column name to avoid a collision.
    secrets_col = "_" * max(map(len, df.columns)) + "secrets"
    characters = F.split(sanitize_text(), "")

    def redact(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def mask_secret(acc: Column, secret: Column) -> Column:
            masked = F.concat(
                acc["text"], slice_text(acc["at"], secret["start"]), F.lit(mask)
            )
            text = F.when(secret["start"] < acc["at"], acc["text"]).otherwise(masked)
            return F.struct(
                text.alias("text"), F.greatest(acc["at"], secret["end"]).alias("at")
            )

        def append_remainder(acc: Column) -> Column:
            return F.concat(acc["text"], slice_text(acc["at"], F.size(chars)))

        initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
        return F.aggregate(secrets_col, initial, mask_secret, append_remainder)

    redacted_text = F.when(
        F.size(secrets_col) > 0, F.transform(F.array(characters), redact)[0]
    )
    scanned = find_secrets(df, ledger_path, rules, secrets_col)
    return scanned.withColumn("text", redacted_text.otherwise(F.col("text"))).drop(
        secrets_col
    )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    file_system, path = hadoop_path(spark, ledger_path)
    if not file_system.exists(path):
        return literal_frame(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _find_pending_scans(
    texts: DataFrame, ledger_path: str, rule_versions: list[str]
) -> DataFrame:
    """Return each blob that needs scanning, with the rule versions missing from the ledger."""
    scanned = (
        _read_ledger(texts.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("versions")).alias("seen"))
    )
    required_versions = F.lit(rule_versions).cast("array<string>")
    missing_versions = F.coalesce(
        F.array_except(required_versions, "seen"), required_versions
    )
    blobs = texts.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", missing_versions.alias("versions")).filter(
        F.size("versions") > 0
    )


def _join_deduplicated_texts(pending: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pending blob to one copy of its text, deduplicating map-side before the shuffle."""
    if is_broadcastable(pending):
        texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
    return texts.dropDuplicates(["blob"]).join(pending, "blob")
