"""Churn model that scores contracts by their risk of cancellation within a year."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions import rules
from fleetlake.functions.measures import safe_divide, total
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

HORIZON = timedelta(days=365)
# Maximum plausible value of each age feature, in years. Larger values come from placeholders such as 1900 or year 0.
AGE_LIMITS = {"member_age": 100, "vehicle_age": 60, "contract_age": 50}


def get_active_contract_features(
    contracts: Contracts, cutoff: datetime, *extra_cols: str
) -> DataFrame:
    """Return features and ``extra_cols`` for contracts active at ``cutoff``, using only data loaded before it."""
    cutoff_date = F.lit(cutoff.date())
    age_features = {
        "member_age": F.datediff(cutoff_date, "dt_nascimento") / 365.25,
        "vehicle_age": float(cutoff.year) - F.col("ano_fabricacao"),
        "contract_age": F.datediff(cutoff_date, "data_contrato") / 365.25,
    }
    age_features = {
        name: F.when(age.between(-1, AGE_LIMITS[name]), age)
        for name, age in age_features.items()
    }
    categories = {
        name: F.col(name)
        for name in ("uf", "linha_veiculo", "status_contrato", "was_cancelled")
    }
    categories |= {
        f"{name}_unknown": age.isNull() for name, age in age_features.items()
    }
    was_cancelled = F.bool_or(
        Contracts.field("status_contrato").eqNullSafe(V.CANCELLED)
    )
    source_cols = (
        "uf",
        "linha_veiculo",
        "status_contrato",
        "dt_nascimento",
        "ano_fabricacao",
        "data_contrato",
    )
    return (
        contracts.loaded(before=cutoff)
        .current(*extra_cols, *source_cols, was_cancelled=was_cancelled)
        .where(rules.is_active())
        .select(
            "placa",
            *extra_cols,
            F.array(
                *(
                    category_term(name, value.cast("string"))
                    for name, value in categories.items()
                )
            ).alias("terms"),
            *(
                F.coalesce(age, F.lit(0.0)).alias(name)
                for name, age in age_features.items()
            ),
        )
    )


def fit_cancellations(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``cancelled`` on the features from :func:`get_active_contract_features`."""
    stages = [
        build_term_encoder(train_df, output="categories"),
        VectorAssembler(inputCols=["categories", *AGE_LIMITS], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.02, tol=1e-4, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("cancelled").cast("double"))
    )


def predict_risks(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace the features from :func:`get_active_contract_features` with ``risk``, which is null without a model."""
    passthrough_df = features_df.drop("terms", *AGE_LIMITS)
    if model is None:
        return passthrough_df.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(features_df).select(
        *passthrough_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_curve(
    predictions: DataFrame, label: Column, score_col: str
) -> DataFrame:
    """Compute the area under the ROC curve from a histogram of the scores."""
    histogram = predictions.groupBy(F.round(score_col, 4).alias("score")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("score")) - F.col("negatives") / 2
    )
    return histogram.withColumn("wins", negatives_below * F.col("positives")).agg(
        (total("positives") + total("negatives")).alias("holdout_rows"),
        safe_divide(
            safe_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives")
        ).alias("area_under_roc"),
    )


def cancellation_risk(
    spark: SparkSession,
    bronze_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Score contracts active at ``cutoff`` by their risk of cancellation in the following year.

    This is a backtest: ``cancelled`` is the observed outcome. Contracts marked ``holdout`` are excluded from
    training, and the holdout ROC AUC is stored with the model.
    """
    contracts = Contracts.read(spark, bronze_dir)
    horizon_statuses = contracts.loaded(since=cutoff, before=cutoff + HORIZON).select(
        "placa", "status_contrato"
    )
    cancellations = (
        horizon_statuses.where(rules.is_cancelled())
        .select("placa", F.lit(True).alias("cancelled"))
        .distinct()
    )
    labelled_df = materialize(
        get_active_contract_features(contracts, cutoff)
        .join(cancellations, "placa", "left")
        .fillna({"cancelled": False})
        .select("*", is_holdout())
    )
    train_df = labelled_df.where("NOT holdout")
    if train_df.isEmpty():
        return predict_risks(labelled_df, None)
    model = fit_cancellations(train_df)
    predictions = predict_risks(labelled_df, model)
    metrics = area_under_curve(predictions.where("holdout"), F.col("cancelled"), "risk")
    publish(model, metrics, model_dir, "cancellation_risk")
    return predictions


def retention_worklist(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score currently active contracts, including the member's contact details and the vehicle value.

    If no model is stored, one is trained on the last full year of loads.
    """
    contracts = Contracts.read(spark, bronze_dir)
    last_day = spark.range(1).select(contracts.last_day()).first()[0] or date.today()
    as_of = datetime.combine(last_day + timedelta(days=1), time(), UTC)
    model = load_pipeline(
        get_or_train_model(
            cancellation_risk, spark, bronze_dir, model_dir, cutoff=as_of - HORIZON
        )
    )
    return predict_risks(
        get_active_contract_features(contracts, as_of, "cpf", "telefone", "valor_fipe"),
        model,
    )
