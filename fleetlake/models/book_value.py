"""Estimate a vehicle's book value from its description."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.measures import money_or_zero, safe_divide
from fleetlake.models.training import (
    is_holdout,
    load_pipeline,
    publish,
    category_term,
    build_term_encoder,
    get_or_train_model,
)
from fleetlake.sources.extracts import Contracts
from fleetlake.sources.scratch import materialize

_FIELDS = ("known_brand", "raw_modelo", "ano_fabricacao", "linha_veiculo", "valor_fipe")


def _known_value() -> Column:
    return F.when(F.col("valor_fipe") > 0, F.col("valor_fipe")).alias("known_value")


def vehicle_terms() -> Column:
    """Build the ``terms`` feature column. Letters and digits are split, so ``QW150`` and ``QW-150`` tokenize alike."""
    model_tokens = F.regexp_extract_all(
        F.upper(F.concat_ws("", "raw_modelo")), F.lit("[A-Z]+|[0-9]+"), 0
    )
    categories = (
        category_term(name, F.col(name).cast("string"))
        for name in ("known_brand", "linha_veiculo", "ano_fabricacao")
    )
    return F.array_union(model_tokens, F.array(*categories)).alias("terms")


def fit_book_value(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``log(known_value)``, since model, trim and age affect price multiplicatively.

    Every term gets a coefficient, regardless of its frequency.
    """
    encoder = build_term_encoder(train_df)
    regression = LinearRegression(
        solver="l-bfgs", regParam=1e-3, tol=1e-4, maxIter=300, predictionCol="log_value"
    )
    labeled_df = encoder.transform(train_df).withColumn("label", F.log("known_value"))
    return PipelineModel([encoder, regression.fit(labeled_df)])


def predict_book_values(
    vehicles_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Replace the ``terms`` column with ``predicted_value``, which is null if ``model`` is None."""
    passthrough_df = vehicles_df.drop("terms")
    if model is None:
        return passthrough_df.withColumn("predicted_value", F.lit(None).cast("double"))
    # Clamp the log prediction to a range that covers every amount the money type can represent.
    predicted_value = F.exp(F.greatest(F.least("log_value", F.lit(67.0)), F.lit(-21.0)))
    return model.transform(vehicles_df).select(
        *passthrough_df.columns, predicted_value.alias("predicted_value")
    )


def fipe_value_imputation(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate every vehicle's book value, for imputing values missing from the portfolio mart.

    Vehicles marked ``holdout`` are excluded from training, and their median relative error is stored with the model.
    """
    vehicles_df = materialize(
        Contracts.read(spark, bronze_dir)
        .current(*_FIELDS)
        .select("placa", _known_value(), is_holdout(), vehicle_terms())
    )
    train_df = vehicles_df.where("known_value IS NOT NULL AND NOT holdout")
    if train_df.isEmpty():
        return predict_book_values(vehicles_df, None)
    model = fit_book_value(train_df)
    predictions_df = predict_book_values(vehicles_df, model)
    rel_error = safe_divide(
        F.abs(F.col("predicted_value") - F.col("known_value")), "known_value"
    )
    metrics_df = predictions_df.where("holdout").agg(
        F.count(rel_error).alias("holdout_rows"),
        F.percentile_approx(rel_error, 0.5).alias("median_relative_error"),
    )
    publish(model, metrics_df, model_dir, "fipe_value_imputation")
    return predictions_df


def portfolio_value_gaps(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the shortfall in active portfolio totals caused by missing book values, by state and vehicle line."""
    model = load_pipeline(
        get_or_train_model(fipe_value_imputation, spark, bronze_dir, model_dir)
    )
    active_df = (
        Contracts.read(spark, bronze_dir)
        .current("uf", "status_contrato", *_FIELDS)
        .where(rules.is_active())
        .select("uf", "linha_veiculo", _known_value(), vehicle_terms())
    )
    return (
        predict_book_values(active_df, model)
        .groupBy("uf", "linha_veiculo")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(F.isnull("known_value")).alias("unvalued"),
            money_or_zero(F.sum("known_value")).alias("known_total"),
            F.round(
                F.sum(F.nvl2("known_value", F.lit(0.0), "predicted_value")), 2
            ).alias("estimated_gap"),
        )
    )
