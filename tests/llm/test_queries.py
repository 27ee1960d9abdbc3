"""Tests for the predefined corpus queries, run against the test tables."""

import html
import re
import zlib

import pytest

from farelake.llm import duckdb_sql, frames, queries
from farelake.llm.__main__ import main
from farelake.sources.datasets import read_table
from tests.support import assert_matches_sql, get_data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["benchmark_leaks", "near_duplicates", "repeated_passages"]
)
def test_query_matches_brute_force_sql(spark, data_dir, name):
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "name", ["cross_entropy_scores", "main_texts", "secret_findings"]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, setting, monkeypatch, name
):
    query = getattr(queries, name)
    data_dir = get_data_dir("sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_sorted_rows(query(spark, data_dir)) == expected


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_verdicts_match_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    by_quality = (
        verdicts_df.join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    pass_rates = dict(by_quality.avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_high_quality_documents_have_lower_cross_entropy_difference(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = queries.cross_entropy_scores(spark, data_dir).join(labels_df, "doc_id")
    mean_scores = dict(scored_df.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]


def test_main_texts_match_article_content(spark, data_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, data_dir, "pages").collect()
    actual = dict(
        queries.main_texts(spark, data_dir).select("page_id", "text").collect()
    )
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}


def test_urls_matching_no_rule_are_blocked_only_on_abusive_hosts(spark, data_dir):
    unmatched_rows = (
        queries.url_verdicts(spark, data_dir).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in unmatched_rows)


def test_query_runs_from_cli(spark, data_dir, tmp_path):
    main(["packed_pieces", data_dir, str(tmp_path / "pieces")])
    pieces_df = spark.read.parquet(str(tmp_path / "pieces"))
    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert 0.99 * 1024 * n_sequences < n_tokens <= 1024 * n_sequences
