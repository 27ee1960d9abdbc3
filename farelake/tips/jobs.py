"""Training, tuning and scoring jobs for the tip model, run on the trip facts.

Tips are recorded only for card payments, so the model is trained on those trips and can then
estimate cash tips. Every fifth day of the month is held out for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import literal_frame
from farelake.tables.warehouse import Warehouse
from farelake.tips.linear import LinearModel, select_best_penalty, cross_validate
from farelake.tips.moments import Features, compute_group_moments
from farelake.tips.preprocessing import Preprocessing

TIP_FEATURES = Features(
    numeric=("trip_distance", "fare_amount", "tolls_amount", "passenger_count"),
    categorical=("pickup_borough", "service_type"),
    label="tip_amount",
)
TRIP_KEY = ("service_type", "vendorid", "pickup_datetime")
INPUT_COLUMNS = (
    *TRIP_KEY,
    "payment_type",
    "pickup_borough",
    *TIP_FEATURES.numeric,
    TIP_FEATURES.label,
)

CARD_PAYMENT = 1
TEST_DAY_INTERVAL = 5
PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)
FOLDS = 3

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
PREPROCESSING = "tip_preprocessing"
MODEL = "tip_model"
SCORES = "tip_scores"


def with_split(facts: DataFrame) -> DataFrame:
    """Add a `data_split` column that marks each trip as train, test or unlabelled."""
    is_labelled = (
        (F.col("payment_type") == CARD_PAYMENT)
        & F.col(TIP_FEATURES.label).isNotNull()
        & F.col("pickup_datetime").isNotNull()
    )
    is_test_day = F.dayofmonth("pickup_datetime") % TEST_DAY_INTERVAL == 0
    split = F.when(is_labelled, F.when(is_test_day, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )
    return facts.withColumn("data_split", split)


def prepare_features(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Standardize and index the features of labelled trips, and save the fitted statistics."""
    labelled_df = _filter_splits(facts, TRAIN, TEST)
    preprocessing = Preprocessing.fit(
        compute_group_moments(labelled_df, TIP_FEATURES), TIP_FEATURES
    )
    warehouse.table(PREPROCESSING).replace(preprocessing.to_frame(warehouse.spark))
    return labelled_df.select(
        *TRIP_KEY, F.col(TIP_FEATURES.label).cast("double"), *preprocessing.columns()
    )


def train(warehouse: Warehouse, facts: DataFrame, penalty: float = 0.0) -> DataFrame:
    """Fit and save the model. Return error metrics per split, including a mean-tip baseline."""
    groups = compute_group_moments(_filter_splits(facts, TRAIN), TIP_FEATURES)
    model = LinearModel.fit(groups, TIP_FEATURES, penalty)
    warehouse.table(MODEL).replace(model.to_frame(warehouse.spark))

    row_count = sum(group.count for group in groups)
    mean_tip = (
        float(sum(g.count * g.means[-1] for g in groups) / row_count)
        if groups
        else None
    )
    tip = F.col(TIP_FEATURES.label).cast("double")
    error = tip - model.prediction()
    return (
        _filter_splits(facts, TRAIN, TEST)
        .groupBy("data_split")
        .agg(
            F.count("*").alias("row_count"),
            F.sqrt(F.avg((tip - F.lit(mean_tip)) ** 2)).alias("baseline_rmse"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def tune_model(
    warehouse: Warehouse,
    facts: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate the penalties on the training split, then fit and save the best model.

    Trips are assigned to folds by day of month. Returns one row per penalty.
    """
    groups = compute_group_moments(
        _filter_splits(facts, TRAIN),
        TIP_FEATURES,
        F.dayofmonth("pickup_datetime") % num_folds,
    )
    errors = cross_validate(groups, TIP_FEATURES, penalties, num_folds)
    best_penalty = select_best_penalty(errors)
    warehouse.table(MODEL).replace(
        LinearModel.fit(groups, TIP_FEATURES, best_penalty).to_frame(warehouse.spark)
    )

    row_count = sum(group.count for group in groups)
    rows = [
        (penalty, row_count, error, penalty == best_penalty)
        for penalty, error in errors.items()
    ]
    schema = "penalty double, row_count bigint, cv_rmse double, is_best boolean"
    return literal_frame(warehouse.spark, rows, schema)


def score(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Score every trip with the saved model, then save and return the predictions."""
    prediction = (
        LinearModel.from_frame(warehouse.read(MODEL))
        .prediction()
        .alias("predicted_tip")
    )
    scored_df = with_split(facts).select(
        *TRIP_KEY, "payment_type", TIP_FEATURES.label, "data_split", prediction
    )
    return warehouse.table(SCORES).replace(scored_df)


def _filter_splits(facts: DataFrame, *splits: str) -> DataFrame:
    return with_split(facts).filter(F.col("data_split").isin(*splits))
