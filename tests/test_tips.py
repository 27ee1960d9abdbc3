"""Test the tip model against a NumPy reference implementation fitted on row-level data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from farelake.plans.star import read_facts
from farelake.session import literal_frame
from farelake.tips import jobs, queries
from farelake.tips.jobs import TIP_FEATURES
from farelake.tips.linear import LinearModel
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = (
    "service_type string, vendorid bigint, pickup_datetime timestamp_ntz, payment_type bigint, "
    "pickup_borough string, trip_distance double, fare_amount double, tolls_amount double, "
    "passenger_count bigint, tip_amount double"
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return trips with nulls, an outlier, a constant column and a borough only in the test split."""
    rng, rows = np.random.default_rng(3), []
    for n in range(400):
        day, fare = n % 28 + 1, float(rng.uniform(-5, 60))
        borough = (
            "Isle"
            if n == 4
            else "Rare" if n == 0 else str(rng.choice(["East", "East", "West"]))
        )
        distance = (
            None if n % 9 == 0 else 1e6 if n == 1 else fare / 3 + float(rng.normal())
        )
        tip = 0.2 * fare + (borough == "West") + float(rng.normal())
        service = "Green" if n % 4 else "Yellow"
        payment_type = 2 if n % 11 == 10 else 1
        rows.append(
            (
                service,
                n,
                datetime(2020, 1, day),
                payment_type,
                borough,
                distance,
                fare,
                0.1,
                n % 5 or None,
                tip,
            )
        )
    return literal_frame(spark, rows, SCHEMA)


def collect_splits(facts):
    dtypes = dict.fromkeys([*TIP_FEATURES.numeric, TIP_FEATURES.label], float)
    pdf = (
        jobs.with_split(facts.select(*jobs.INPUT_COLUMNS))
        .toArrow()
        .to_pandas()
        .astype(dtypes)
    )
    return dict(iter(pdf.groupby("data_split")))


def compute_reference_errors(train_pdf, eval_pdf, penalty=0.0):
    """Fit ridge regression directly on the rows of `train_pdf` and return residuals on `eval_pdf`."""

    def build_design_matrix(pdf):
        columns = [
            pdf[name].fillna(train_pdf[name].mean()) for name in TIP_FEATURES.numeric
        ]
        for name in TIP_FEATURES.categorical:
            categories = train_pdf[name].value_counts().index
            values = pdf[name].where(pdf[name].isin(categories), categories[0])
            columns += [values == category for category in categories]
        return np.column_stack(columns).astype(float)

    x = build_design_matrix(train_pdf)
    y = train_pdf[TIP_FEATURES.label].to_numpy()
    non_constant = np.ptp(x, axis=0) > 0
    mean = x[:, non_constant].mean(0)
    std = x[:, non_constant].std(0)
    penalty_matrix = np.sqrt(penalty * len(x)) * np.eye(non_constant.sum())
    augmented_x = np.vstack([(x[:, non_constant] - mean) / std, penalty_matrix])
    weights = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(len(penalty_matrix))), 1e-9
    )[0]
    predictions = (
        y.mean()
        + (build_design_matrix(eval_pdf)[:, non_constant] - mean) / std @ weights
    )
    return eval_pdf[TIP_FEATURES.label].to_numpy() - predictions


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_fit_is_exact(report, splits):
    rows = report.collect()
    assert {row.data_split for row in rows} == {"train", "test"}
    for row in rows:
        eval_pdf = splits[row.data_split]
        errors = compute_reference_errors(splits["train"], eval_pdf)
        baseline_rmse = rmse(
            eval_pdf[TIP_FEATURES.label] - splits["train"][TIP_FEATURES.label].mean()
        )
        assert row[1:] == pytest.approx(
            (len(eval_pdf), baseline_rmse, rmse(errors), np.abs(errors).mean())
        )


def assert_search_is_exact(report, train_pdf, num_folds):
    fold = train_pdf.pickup_datetime.dt.day % num_folds
    rows = report.collect()
    for row in rows:
        fold_errors = [
            compute_reference_errors(
                train_pdf[fold != n], train_pdf[fold == n], row.penalty
            )
            for n in range(num_folds)
        ]
        assert (row.row_count, row.cv_rmse) == pytest.approx(
            (len(train_pdf), np.mean([*map(rmse, fold_errors)]))
        )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.cv_rmse)
    ]


def test_fit_matches_least_squares_reference(warehouse, facts):
    assert_fit_is_exact(jobs.train(warehouse, facts), collect_splits(facts))


@pytest.mark.parametrize("folds", [2, 3])
def test_single_pass_cross_validation_matches_refitting(warehouse, facts, folds):
    report = jobs.tune_model(warehouse, facts, [0.0, 0.1, 10.0], folds)
    assert_search_is_exact(report, collect_splits(facts)["train"], folds)
    assert LinearModel.from_frame(warehouse.read(jobs.MODEL)).weights


def test_saved_model_scores_all_trips_without_python_udfs(warehouse, facts):
    assert "Python" not in get_physical_plan(jobs.train(warehouse, facts))
    splits = collect_splits(facts)
    trips_pdf = pd.concat(splits.values()).sort_values("vendorid")
    expected = trips_pdf[TIP_FEATURES.label] - compute_reference_errors(
        splits["train"], trips_pdf
    )
    predictions = collect_sorted_rows(
        jobs.score(warehouse, facts), "vendorid", "predicted_tip"
    )
    assert [tip for _, tip in predictions] == pytest.approx(expected.tolist())


def test_constant_or_missing_feature_standardizes_to_zero(warehouse, facts):
    features_df = jobs.prepare_features(warehouse, facts)
    assert features_df.where(
        "z_tolls_amount != 0 OR vendorid % 9 = 0 AND z_trip_distance != 0"
    ).isEmpty()
    rare_boroughs_df = features_df.where("vendorid IN (0, 4)")
    assert collect_sorted_rows(
        rare_boroughs_df, "vendorid", "pickup_borough_index"
    ) == [(0, 3), (4, 2)]


def test_empty_training_set_yields_null_metrics_and_predictions(warehouse, facts):
    holdout_df = facts.where("day(pickup_datetime) = 5 AND payment_type = 1")
    assert collect_sorted_rows(jobs.train(warehouse, holdout_df)) == [
        ("test", holdout_df.count(), None, None, None)
    ]
    assert (
        jobs.score(warehouse, holdout_df).where("predicted_tip IS NOT NULL").isEmpty()
    )
    assert collect_sorted_rows(jobs.tune_model(warehouse, holdout_df, [1.0, 0.5])) == [
        (0.5, 0, None, True),
        (1.0, 0, None, False),
    ]


def test_tip_queries_match_reference_implementation(spark, data_dir):
    splits = collect_splits(read_facts(spark, data_dir))
    assert_fit_is_exact(queries.tip_model_fit(spark, data_dir), splits)
    assert_search_is_exact(
        queries.tip_model_tuning(spark, data_dir), splits["train"], jobs.FOLDS
    )

    scores = queries.tip_model_scores(spark, data_dir).toArrow().to_pandas()
    train_scores = scores[scores.data_split == "train"]
    assert scores.predicted_tip.count() == sum(map(len, splits.values()))
    assert rmse(
        train_scores.tip_amount.astype(float) - train_scores.predicted_tip
    ) == pytest.approx(rmse(compute_reference_errors(splits["train"], splits["train"])))
