"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from farelake.llm.frames import broadcast_if_small
from farelake.session import materialized, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
ABUSE_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

LEXICAL_FEATURES = (
    *("url_length", "host_length", "path_length", "host_depth", "path_depth"),
    *("digit_ratio", "host_digit_ratio", "host_hyphens", "url_entropy", "host_entropy"),
    *("n_parameters", "n_numeric_parameters"),
)
# Suffix statistics are computed for the last one, two and three DNS labels of a host.
SUFFIX_LABELS = (1, 2, 3)
SUFFIX_FEATURES = tuple(
    f"suffix_{n}_{stat}" for n in SUFFIX_LABELS for stat in ("urls", "blocked")
)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the host suffix counts they use, keyed by number of DNS labels."""

    trees: BoostedTrees
    suffix_counts: Mapping[int, DataFrame]


def extract_host(url: Column) -> Column:
    """Extract the host after the first `://`, up to `/`, `?` or `#`, lowercasing ASCII letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_extract_url_part(url, "://([^/?#]*)"), upper, upper.lower())


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching rule, or null if none matches. Ties go to the longer host.

    A rule such as `example.org/news` matches that host and its subdomains, by path prefix.
    """
    matches = [F.lit(None).cast("string")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        rule_host = rule.partition("/")[0]
        host_matches = (host == rule_host) | host.endswith(f".{rule_host}")
        matches.append(
            F.when(host_matches & path.startswith(rule.removeprefix(rule_host)), rule)
        )
    return F.coalesce(*matches)


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: `blocked` if a host word is in `keywords`.

    A model trained on these labels also detects lexically similar hosts that use other words.
    """
    host_words = F.split(extract_host(F.col("url")), "[^a-z]+")
    return urls.select(
        "url", F.arrays_overlap(host_words, F.lit(list(keywords))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame,
    max_training_urls: int = 10_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a URL classifier from the `url` and boolean `blocked` columns.

    Suffix statistics cover all labelled URLs. The trees are fitted on a hash-based sample of at
    most `max_training_urls`. Rows with a null URL or label are dropped. URLs are deduplicated and
    count as blocked if any of their rows is blocked. Without labels, the model blocks nothing.
    """
    non_null = labelled.select(
        "url", F.col("blocked").cast("boolean").alias("blocked")
    ).dropna()
    deduplicated = non_null.groupBy("url").agg(F.max("blocked").alias("blocked"))
    with scratch_scope() as persist:
        urls = materialized(_with_url_parts(deduplicated))
        host_counts = urls.groupBy("host").agg(
            F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked")
        )
        suffix_counts = {
            n_labels: persist(
                host_counts.groupBy(_host_suffix(n_labels).alias("suffix")).agg(
                    F.sum("n_urls").alias("n_urls"),
                    F.sum("n_blocked").alias("n_blocked"),
                )
            )
            for n_labels in SUFFIX_LABELS
        }
        # Downsample first so that each task doesn't send `max_training_urls` rows to the limit.
        sample_key = F.xxhash64("url") / 2.0**64 + 0.5
        candidates = urls.filter(sample_key * urls.count() <= 2 * max_training_urls)
        sample = candidates.orderBy(sample_key, "url").limit(max_training_urls)
        train_df = materialized(
            _with_features(sample, suffix_counts, own_label=F.col("blocked"))
        )
        trees = fit_boosted_trees(
            train_df, LEXICAL_FEATURES + SUFFIX_FEATURES, "blocked", boosting
        )
    return UrlModel(trees, suffix_counts)


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, max_risk: float = 0.5
) -> DataFrame:
    """Classify each row (`page_id`, `url`) using `rules`, falling back to `model` if none matches.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `risk`, the predicted probability that
    the URL should be blocked. The model blocks URLs whose risk exceeds `max_risk`.

    A URL that is null or has no `://` gets an empty host and path and is classified by the model.
    Rows are classified independently on the full URL, even if their ids are null or duplicated.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    features_df = _with_features(
        _with_url_parts(pages.select("page_id", "url")), model.suffix_counts
    )
    scored = features_df.select(
        "page_id",
        "host",
        "path",
        longest_matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        model.trees.probability().alias("risk"),
    )
    is_block_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = F.when(F.col("rule").isNull(), F.col("risk") > max_risk).otherwise(
        is_block_rule
    )
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return scored.select("page_id", "host", "path", "rule", verdict, "risk")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the `LEXICAL_FEATURES` column expressions for a non-null URL."""
    query = _extract_url_part(url, "^[^?#]*[?]([^#]*)")
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count(host, "[^.]+"),
        "path_depth": _count(path, "[^/]+"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "host_hyphens": _count(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": _count(query, "[^&]+"),
        "n_numeric_parameters": _count(query, "=[0-9]+(?![^&])"),
    }


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        count = F.length(text) - F.length(F.replace(text, character))
        return acc - count * F.log2(count / F.length(text)) / F.length(text)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _host_suffix(n_labels: int) -> Column:
    return F.substring_index("host", ".", -n_labels)


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    return urls.withColumns(
        {"url": url, "host": extract_host(url), "path": extract_path(url)}
    )


def _with_features(
    urls: DataFrame,
    suffix_counts: Mapping[int, DataFrame],
    own_label: Column | None = None,
) -> DataFrame:
    """Add all feature columns. For training, pass `own_label` to get leave-one-out suffix stats."""
    own_urls, own_blocked = (0, 0) if own_label is None else (1, own_label.cast("int"))
    for n_labels, counts in suffix_counts.items():
        n_urls = F.coalesce(F.col("n_urls") - own_urls, F.lit(0))
        n_blocked = F.coalesce(F.col("n_blocked") - own_blocked, F.lit(0))
        # Bin both features, since exact leave-one-out values would leak the row's own label.
        suffix_features = {
            f"suffix_{n_labels}_urls": F.floor(F.log2(n_urls + 1)),
            f"suffix_{n_labels}_blocked": F.round(n_blocked / (n_urls + 1), 1),
        }
        joined = urls.join(
            broadcast_if_small(counts),
            _host_suffix(n_labels) == F.col("suffix"),
            "left",
        )
        urls = joined.withColumns(suffix_features).drop(*counts.columns)
    return urls.withColumns(
        lexical_features(F.col("url"), F.col("host"), F.col("path"))
    )
