"""Shared training utilities: holdout split, categorical encoding, and model and metric persistence.

A training job stores its model under the job's name, and scoring jobs load it from there.
"""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.keys import surrogate_key
from fleetlake.session import run_concurrently
from fleetlake.sources.scratch import new_run_folder
from fleetlake.sources.tables import Table, Versions, is_stored

logger = logging.getLogger(__name__)

FEATURES_PER_TERM = 32
MAX_FEATURES = 1 << 24


def is_holdout() -> Column:
    """Flag about 3/16 of plates as holdout. The split is hash-based, so it is deterministic across runs."""
    return (surrogate_key("placa") < "3").alias("holdout")


def category_term(name: str, value: Column | str) -> Column:
    """Format a categorical value as a term such as ``uf=SP``. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), value)


def build_term_encoder(train_df: DataFrame, output: str = "features") -> HashingTF:
    """Build a feature-hashing encoder for the ``terms`` array column, so no vocabulary needs to be stored.

    The feature dimension is much larger than the number of distinct training terms, so collisions are rare.
    """
    num_terms = train_df.select(F.explode("terms")).distinct().count()
    num_features = min(1 << (FEATURES_PER_TERM * num_terms).bit_length(), MAX_FEATURES)
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol=output
    )


def with_convergence(
    metrics: DataFrame, iterations: int, max_iterations: int
) -> DataFrame:
    """Add the ``iterations`` count and ``converged``, which is true if training stopped before ``max_iterations``."""
    return metrics.withColumns(
        {
            "iterations": F.lit(iterations),
            "converged": F.lit(iterations < max_iterations),
        }
    )


def report_metrics(
    metrics: DataFrame, model_dir: str | None, name: str
) -> dict[str, Any]:
    """Store and log a model's single row of evaluation metrics."""
    metric_values = (
        Table(metrics.sparkSession, model_dir, f"{name}_metrics")
        .replace(metrics)
        .first()
        .asDict()
    )
    logger.info("%s: %s", name, metric_values)
    return metric_values


def publish(
    model: PipelineModel, metrics: DataFrame, model_dir: str | None, name: str
) -> None:
    """Store a fitted MLlib model as a new version under ``name``, and report its metrics and convergence."""
    spark = metrics.sparkSession
    final_stage = model.stages[-1]
    metrics = with_convergence(
        metrics, final_stage.summary.totalIterations, final_stage.getMaxIter()
    )
    run_concurrently(
        spark,
        lambda: Versions(spark, model_dir, name).publish(model.save),
        lambda: report_metrics(metrics, model_dir, name),
    )


def get_or_train_model(
    training_job: Callable,
    spark: SparkSession,
    bronze_dir: str,
    model_dir: str | None,
    **job_kwargs: Any,
) -> Table:
    """Return a handle to the model stored by ``training_job``, running the job first if none exists."""
    model_dir = model_dir or new_run_folder(spark)
    if not is_stored(spark, model_dir, training_job.__name__):
        training_job(spark, bronze_dir, model_dir, **job_kwargs)
    return Table(spark, model_dir, training_job.__name__)


def load_pipeline(model_store: Versions) -> PipelineModel | None:
    """Load the current version of an MLlib model, or return None if none was stored for lack of training data."""
    return (
        PipelineModel.load(*model_store.live_folders()) if model_store.exists else None
    )
