"""Queries that run the tip model jobs on a data directory, writing to a scratch namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.star import read_facts
from farelake.session import materialized
from farelake.tables.warehouse import Warehouse
from farelake.tips import jobs


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card-paid trips with their features imputed, standardized and indexed."""
    return jobs.prepare_features(
        Warehouse.scratch(spark), _stage_model_inputs(spark, data_dir)
    )


def tip_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return its error metrics for the training and holdout days."""
    return jobs.train(Warehouse.scratch(spark), _stage_model_inputs(spark, data_dir))


def tip_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then predict the tip for every trip."""
    warehouse = Warehouse.scratch(spark)
    facts_df = _stage_model_inputs(spark, data_dir)
    jobs.train(warehouse, facts_df)
    return jobs.score(warehouse, facts_df)


def tip_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error per regularization penalty, flagging the best one."""
    return jobs.tune_model(Warehouse.scratch(spark), read_facts(spark, data_dir))


def _stage_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize only the model's input fact columns, for jobs that scan them twice."""
    return materialized(read_facts(spark, data_dir).select(*jobs.INPUT_COLUMNS))
