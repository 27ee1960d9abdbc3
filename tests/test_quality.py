from datetime import UTC, datetime, timedelta

import pytest

from farelake.quality.checks import (
    WARN,
    AcceptedValues,
    ChecksFailed,
    NotNull,
    Relationship,
    Unique,
    raise_on_errors,
    run_checks,
)
from farelake.quality.sources import detect_schema_drift, check_freshness, repeated_keys
from tests.support import collect_sorted_rows

FAILING_VALUES = [
    (Unique("child", "v"), [1, 1]),
    (NotNull("child", "v"), [None, None]),
    (AcceptedValues("child", "v", values=(1, 2)), [3]),
    (Relationship("child", "v", parent="parent", key="k"), [2]),
]


@pytest.fixture
def models(frame):
    return {
        "child": frame("v int", (1,), (1,), (2,), (3,), (None,), (None,)),
        "parent": frame("k int", (1,), (1,), (3,), (None,)),
    }


@pytest.mark.parametrize(("check", "values"), FAILING_VALUES)
def test_each_check_returns_failing_rows(models, check, values):
    assert collect_sorted_rows(check.failing_rows(models)) == [
        (value,) for value in values
    ]


def test_shared_scan_failure_counts_match_individual_checks(models):
    results_df = run_checks(models, [check for check, _ in FAILING_VALUES])
    expected = sorted((check.name, len(values)) for check, values in FAILING_VALUES)
    assert collect_sorted_rows(results_df, "check_name", "failures") == expected


def test_row_level_checks_can_report_model_row_count(models):
    results_df = run_checks(
        models, [check for check, _ in FAILING_VALUES], count_rows=True
    )
    assert collect_sorted_rows(results_df, "model_rows") == [(None,), (6,), (6,), (6,)]


def test_only_error_severity_raises(models):
    raise_on_errors(run_checks(models, [NotNull("child", "v", WARN)]))
    with pytest.raises(ChecksFailed, match="not_null"):
        raise_on_errors(run_checks(models, [NotNull("child", "v")]))


def test_freshness_edge_cases(frame):
    now = datetime(2021, 3, 14, 7)
    max_age = timedelta(hours=6)
    load_times = {
        "at_limit": [now - max_age],
        "empty": [],
        "future": [now + timedelta(seconds=1.5)],
        "just_over": [now - max_age - timedelta(microseconds=1)],
    }
    sources = {
        name: frame("record_loaded_at timestamp_ntz", *[(ts,) for ts in timestamps])
        for name, timestamps in load_times.items()
    }
    assert collect_sorted_rows(
        check_freshness(sources, now), "source_table", "age_seconds", "check_status"
    ) == [
        ("at_limit", 21600, "pass"),
        ("empty", None, "error"),
        ("future", -1, "pass"),
        ("just_over", 21601, "error"),
    ]


def test_freshness_falls_back_to_file_modification_time(warehouse, frame):
    stored_df = warehouse.table("t").replace(frame("v int", (1,)))
    now = datetime.now(UTC).replace(tzinfo=None)
    assert 0 <= check_freshness({"t": stored_df}, now).first().age_seconds < 600


def test_duplicate_key_detection_ignores_null_keys(frame):
    df = frame(
        "k int, filename string",
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, "a"),
        (None, "a"),
    )
    assert collect_sorted_rows(repeated_keys(df, ["k"])) == [(1, 3, 2)]


def test_schema_drift_reports_undeclared_missing_and_retyped_columns(frame):
    df = frame("Same int, retyped string, `extra.one` int", (None, "", 1))
    assert collect_sorted_rows(
        detect_schema_drift(df, {"SAME": "int", "retyped": "bigint", "gone": "double"})
    ) == [
        ("extra.one", "int", None, "undeclared", 0, 1),
        ("gone", None, "double", "missing", None, None),
        ("retyped", "string", "bigint", "type_changed", 0, 1),
        ("same", "int", "int", "ok", 1, 0),
    ]
