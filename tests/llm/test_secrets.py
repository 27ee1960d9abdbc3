"""All credentials in this module are fake test values."""

import hashlib
import random
import re
from dataclasses import replace

from farelake.llm.queries import secret_findings
from farelake.llm.secrets import (
    BASE_RULES,
    RULES,
    find_secrets,
    redact_secrets,
    update_ledger,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HISTORY_SCHEMA = "path string, revision int, text string"


def find_baseline_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    candidates = [
        ("assign", [m.span() for m in assignments if len(m[2]) >= 8], 8),
        ("access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 16),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text)], 32),
    ]
    findings = [
        (start, rank, f"{kind}:{start}:{end}")
        for rank, (kind, spans, min_length) in enumerate(candidates)
        for start, end in spans
        if end - start >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_findings_match_regex_baseline(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "𝔘",
        "x",
        HEX,
        FAKE_ACCESS_KEY,
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        f"{generate_text(1, 200_000)} passwd='{HEX}'",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in enumerate(texts):
        spans = find_baseline_spans(text or "")
        counts = [
            sum(span.startswith(rule.kind) for span in spans) for rule in BASE_RULES
        ]
        joined_spans = ",".join(spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
            )
        )
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == expected


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    unicode_chars = "".join(
        map(chr, [0, *range(0x80, 0xD800), *range(0xE000, 0x110000)])
    )
    texts = [
        f'𝔘 Token = "{HEX}"',
        "password = 1234567",
        f"{unicode_chars}secret:12345678",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        secret_findings(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    ) == [
        (0, 1, "assign:2:43,hex:11:43"),
        (1, 0, ""),
        (2, 1, f"assign:{len(unicode_chars)}:{len(unicode_chars) + 15}"),
    ]


def test_scans_only_new_blobs_and_rule_versions(frame, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    history = [
        ("a.cfg", 1, f"key {HEX}"),
        ("a.cfg", 2, "clean"),
        ("copy.cfg", 1, f"key {HEX}"),
    ]
    assert update_ledger(frame(HISTORY_SCHEMA, *history), ledger_path) == 2 * len(RULES)
    assert update_ledger(frame(HISTORY_SCHEMA, *history), ledger_path) == 0

    versions_df = frame(
        HISTORY_SCHEMA, *history, ("b.cfg", 1, HEX[:20]), (None, None, f"key {HEX}")
    )
    assert update_ledger(versions_df, ledger_path) == len(RULES)
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{20}")]
    assert update_ledger(versions_df, ledger_path, stricter_rules) == 3

    def get_secret_locations(rules):
        findings_df = find_secrets(versions_df, ledger_path, rules)
        return collect_sorted_rows(
            findings_df.selectExpr("path", "inline(secrets)"), "path", "end"
        )

    assert get_secret_locations(RULES) == [(None, 36), ("a.cfg", 36), ("copy.cfg", 36)]
    assert get_secret_locations(stricter_rules) == [
        (None, 24),
        ("a.cfg", 24),
        ("b.cfg", 20),
        ("copy.cfg", 24),
    ]


def test_duplicate_ledger_rows_do_not_duplicate_findings(spark, frame, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    versions_df = frame(HISTORY_SCHEMA, ("a", 1, FAKE_ACCESS_KEY))
    update_ledger(versions_df, ledger_path)
    spark.read.parquet(ledger_path).write.mode("append").parquet(ledger_path)
    assert [
        tuple(s) for s in find_secrets(versions_df, ledger_path).first().secrets
    ] == [("access", 0, 16)]


def test_redaction_masks_each_secret_and_keeps_every_row(spark):
    private_key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    cases = {
        f'𝔘 token = "{HEX}" and {FAKE_ACCESS_KEY}.': '𝔘 token = "[REDACTED]" and [REDACTED].',
        f"{private_key} then ftp://me:made-up@host/": "[REDACTED] then ftp://me:[REDACTED]@host/",
        f"eyJ{'a' * 9}.eyJ{'b' * 9}.{'z' * 9} ghp_{'Z' * 36}": "[REDACTED] [REDACTED]",
        "password: short": "password: short",
        "": "",
        None: None,
    }
    docs_df = documents(spark, [(None, text) for text in cases] * 2)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "text") == collect_sorted_rows(
        documents(spark, [(None, text) for text in cases.values()] * 2), "text"
    )
    assert redact_secrets(documents(spark, [])).isEmpty()
