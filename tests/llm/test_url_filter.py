"""The URLs in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from farelake.llm.boosting import BoostingParams, fit_boosted_trees
from farelake.llm.queries import URL_RULES
from farelake.llm.url_filter import (
    fit_url_model,
    extract_host,
    classify_urls,
    label_by_host_words,
    lexical_features,
    extract_path,
)
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string"
LABEL_SCHEMA = "url string, blocked boolean"


def generate_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a digit-heavy host or a long tracking query."""
    rng = random.Random(seed)
    for _ in range(count):
        name, kind = generate_text(rng.random(), 2).replace(" ", ""), rng.randrange(4)
        host = f"{name[:3]}{rng.getrandbits(30)}" if kind == 0 else name
        query = "&".join(f"p{n}=1" for n in range(5 if kind == 1 else rng.randrange(3)))
        yield f"https://{host}.example.net/{rng.randrange(999)}?{query}", kind < 2


def test_applies_longest_matching_rule_and_falls_back_to_model(frame):
    cases = {
        "https://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#/es/": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/\n://b.org/": ("a.com", "/de/\n://b.org/", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        f"http://a.com/de/{'x' * 100_000}": (
            "a.com",
            f"/de/{'x' * 100_000}",
            "com/de/",
            "block",
        ),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    model = fit_url_model(frame(LABEL_SCHEMA, (None, True), ("http://a/", None)))
    pages_df = with_clashing_columns(
        frame(PAGE_SCHEMA, *[(None, None)] * 2, *enumerate(cases))
    )
    classified_df = classify_urls(pages_df, URL_RULES, model)
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert (
        collect_sorted_rows(classified_df.drop("risk"))
        == [(None, *cases[None])] * 2 + expected
    )
    assert classify_urls(frame(PAGE_SCHEMA), URL_RULES, model).isEmpty()


def test_model_generalizes_to_unseen_hosts_without_python_udfs(frame):
    labelled_df = with_clashing_columns(frame(LABEL_SCHEMA, *generate_urls(1, 900)))
    model = fit_url_model(
        labelled_df, max_training_urls=400, boosting=BoostingParams(trees=4)
    )
    urls, labels = zip(*generate_urls(2, 300), strict=True)
    classified_df = classify_urls(frame(PAGE_SCHEMA, *enumerate(urls)), {}, model)
    n_correct = sum(
        (row.verdict == "block") == labels[row.page_id]
        for row in classified_df.collect()
    )
    assert n_correct >= 0.98 * len(urls)
    assert not re.search(
        "Python|Pandas|Arrow|SortMergeJoin", get_physical_plan(classified_df)
    )


def test_boosting_learns_xor_feature_interaction(spark):
    grid_df = spark.range(400).selectExpr("id % 20 AS x", "id DIV 20 AS y")
    train_df = grid_df.withColumn("label", F.expr("(x < 6) != (y < 13)"))
    model = fit_boosted_trees(
        train_df, ["x", "y"], "label", BoostingParams(trees=3, depth=2)
    )
    assert train_df.where((model.probability() > 0.5) != F.col("label")).isEmpty()


def test_computes_lexical_features_for_single_url(frame):
    url = F.col("url")
    features = lexical_features(url, extract_host(url), extract_path(url))
    row = (
        frame(PAGE_SCHEMA, (1, "a://b-1.b-2./x//y?p=12&q=1z#r=3"))
        .withColumns(features)
        .first()
    )
    assert (row.host_depth, row.path_depth, row.host_hyphens) == (2, 2, 2)
    assert (row.n_parameters, row.n_numeric_parameters, row.host_digit_ratio) == (
        2,
        1,
        0.25,
    )
    assert (row.digit_ratio, row.host_entropy) == pytest.approx((6 / 31, 2.25))


def test_labelling_matches_only_whole_words_in_host(frame):
    urls = ["http://best-casino.example/", "http://roads.example/casino", None]
    assert dict(
        label_by_host_words(frame(PAGE_SCHEMA, *enumerate(urls))).collect()
    ) == dict(zip(urls, [True, False, False], strict=True))
