"""Vehicle brand classification from model text.

Each text is split into overlapping character 4-grams, which are robust to typos, prefixes and missing
spaces. Each n-gram votes for its most frequent brand. Votes are weighted by the n-gram's support and
precision, so a model name outweighs generic text such as ``1.6 AUT``.

The classifier is a table with one row per n-gram, so it is not limited by a single machine's memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions.text import token
from fleetlake.models.training import is_holdout, report_metrics, get_or_train_model
from fleetlake.operators.joins import lookup_join
from fleetlake.silver.dimensions import build_vehicles_by_plate
from fleetlake.sources.extracts import BrandKeywords, Contracts
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table

NGRAM_LENGTH = 4
# Vote weight is the n-gram's precision raised to this power: 0.9 gives about 0.5, and 0.5 gives almost 0.
VOTE_SHARPNESS = 6


def _char_ngrams() -> Column:
    """Explode ``model_token`` into n-grams, plus an empty one so unseen texts default to the most common brand."""
    ngrams = F.regexp_extract_all("model_token", F.lit(f"(?=(.{{{NGRAM_LENGTH}}}))"), 1)
    return F.explode(F.array_union(ngrams, F.lit([""]))).alias("fragment")


def _top_brand(score_col: str) -> Column:
    return F.max(F.struct(score_col, "brand"))["brand"]


def fit_brand_votes(train_df: DataFrame) -> DataFrame:
    """Compute each n-gram's top ``brand`` and ``vote`` weight from ``model_token`` and ``known_brand``."""
    smoothed_precision = F.max("count") / (F.sum("count") + 1)
    return (
        train_df.groupBy("model_token", F.col("known_brand").alias("brand"))
        .count()
        .select(_char_ngrams(), "brand", "count")
        .groupBy("fragment", "brand")
        .agg(F.sum("count").alias("count"))
        .groupBy("fragment")
        # Cast to decimal so vote totals do not depend on summation order.
        .agg(
            _top_brand("count").alias("brand"),
            F.pow(smoothed_precision, VOTE_SHARPNESS)
            .cast("decimal(8,7)")
            .alias("vote"),
        )
    )


def predict_brands(vehicles: DataFrame, ngram_votes: DataFrame) -> DataFrame:
    """Return the ``predicted_brand`` and its total ``votes`` for each distinct ``model_token``."""
    model_tokens = (
        vehicles.select("model_token")
        .distinct()
        .withColumn("text_id", F.md5("model_token"))
    )
    predictions = (
        lookup_join(
            model_tokens.select("text_id", _char_ngrams()),
            ngram_votes,
            "fragment",
            "inner",
        )
        .groupBy("text_id", "brand")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("text_id")
        .agg(
            _top_brand("votes").alias("predicted_brand"),
            F.max("votes").cast("double").alias("votes"),
        )
    )
    return model_tokens.join(predictions, "text_id").drop("text_id")


def brand_classifier(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on model texts with a known brand, and predict a brand for every vehicle with a model text.

    Vehicles marked ``holdout`` are excluded from training, and the holdout accuracy is stored with the model.
    """
    vehicles = materialize(
        Contracts.read(spark, bronze_dir)
        .current("known_brand", "model_token")
        .select("*", is_holdout())
    ).where(F.isnotnull("model_token"))
    ngram_votes = fit_brand_votes(
        vehicles.where("known_brand IS NOT NULL AND NOT holdout")
    )
    brands_by_token = materialize(
        predict_brands(
            vehicles, Table(spark, model_dir, "brand_classifier").replace(ngram_votes)
        )
    )
    predictions = lookup_join(vehicles, brands_by_token, "model_token").drop(
        "model_token", "votes"
    )
    is_correct = F.col("known_brand").eqNullSafe(F.col("predicted_brand")).cast("int")
    metrics = predictions.where("known_brand IS NOT NULL AND holdout").agg(
        F.count("*").alias("holdout_rows"), F.avg(is_correct).alias("accuracy")
    )
    report_metrics(metrics, model_dir, "brand_classifier")
    return predictions


def brand_suggestions(
    spark: SparkSession,
    bronze_dir: str,
    model_dir: str | None = None,
    min_votes: float = 1.0,
) -> DataFrame:
    """Suggest brands scoring at least ``min_votes`` for vehicles with no stated brand and no keyword match.

    Each n-gram's vote weight is below 1, so by default at least two must agree.
    """
    ngram_votes = get_or_train_model(
        brand_classifier, spark, bronze_dir, model_dir
    ).read()
    unbranded_vehicles = materialize(
        build_vehicles_by_plate(
            Contracts.read(spark, bronze_dir), BrandKeywords.read(spark, bronze_dir)
        )
        .where(F.col("marca") == V.OTHER_BRAND)
        .select("placa", "modelo", token("modelo").alias("model_token"))
    )
    confident_predictions = predict_brands(unbranded_vehicles, ngram_votes).where(
        F.col("votes") >= min_votes
    )
    return lookup_join(
        unbranded_vehicles, confident_predictions, "model_token", "inner"
    ).drop("model_token")
