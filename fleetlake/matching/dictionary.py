"""Brand dictionary maintenance reports: current matches, conflicting entries and missing keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import safe_divide, total
from fleetlake.functions.text import is_non_empty, token, words
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.keywords import with_keyword_hits
from fleetlake.sources.extracts import BrandKeywords, Contracts


def _count_model_tokens(contracts: Contracts) -> DataFrame:
    """Count the total rows and the rows with no stated brand for each distinct model token."""
    return (
        contracts.rows.where(F.isnotnull("modelo"))
        .groupBy("modelo", "marca")
        .count()
        .groupBy(token("modelo").alias("model_token"))
        .agg(
            total("count").alias("row_count"),
            total("count", where=Contracts.field("stated_brand").isNull()).alias(
                "unbranded_rows"
            ),
        )
    )


def model_keyword_matches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the best dictionary match and the number of matching keywords and brands for each model token.

    A token with several ``brands`` is ambiguous, and one with none is a coverage gap. ``row_count`` is the
    number of rows affected.
    """
    models_df = _count_model_tokens(Contracts.read(spark, bronze_dir))
    best_match = F.get("hits", 0)
    return with_keyword_hits(
        models_df, "model_token", BrandKeywords.read(spark, bronze_dir).dictionary()
    ).select(
        "model_token",
        "row_count",
        F.size(F.array_distinct("hits.keyword")).cast("long").alias("keywords"),
        F.size(F.array_distinct("hits.label")).cast("long").alias("brands"),
        best_match["keyword"].alias("best_keyword"),
        best_match["label"].alias("best_brand"),
    )


def keyword_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find keyword pairs where one contains the other but they map to different brands.

    ``affected_rows`` counts the contract rows that match both keywords. ``deciding_rows`` counts the subset
    whose brand is inferred from the dictionary.
    """
    dictionary_df = BrandKeywords.read(spark, bronze_dir).dictionary()
    conflicts_df = (
        with_keyword_hits(dictionary_df, "keyword", dictionary_df)
        .select(
            F.inline("hits").alias("inner_keyword", "inner_brand"), "keyword", "label"
        )
        .withColumnsRenamed({"keyword": "outer_keyword", "label": "outer_brand"})
        .where(
            "inner_brand != outer_brand AND (inner_keyword != outer_keyword OR inner_brand < outer_brand)"
        )
    )
    impact_df = (
        with_keyword_hits(
            _count_model_tokens(Contracts.read(spark, bronze_dir)),
            "model_token",
            dictionary_df,
        )
        .select(
            F.explode(F.array_distinct("hits.keyword")).alias("outer_keyword"),
            "row_count",
            "unbranded_rows",
        )
        .groupBy("outer_keyword")
        .agg(
            F.sum("row_count").alias("affected_rows"),
            F.sum("unbranded_rows").alias("deciding_rows"),
        )
    )
    count_cols = ["affected_rows", "deciding_rows"]
    return (
        lookup_join(conflicts_df, impact_df, "outer_keyword")
        .fillna(0, count_cols)
        .select(*conflicts_df.columns, *count_cols)
    )


def keyword_precision(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Measure each keyword's precision against stated brands to find keywords that match inside unrelated words.

    Among the vehicles for which a keyword is the best match, ``checked`` counts those with a stated brand to
    compare against (treating hyphens as spaces), and ``decided`` counts those whose brand is inferred from it.
    """
    models_df = (
        Contracts.read(spark, bronze_dir)
        .current("model_token", "stated_brand")
        .groupBy("model_token", F.translate("stated_brand", "-", " ").alias("stated"))
        .count()
    )
    return (
        with_keyword_hits(
            models_df, "model_token", BrandKeywords.read(spark, bronze_dir).dictionary()
        )
        .select(
            "stated", "count", F.inline(F.slice("hits", 1, 1)).alias("keyword", "brand")
        )
        .groupBy("keyword", "brand")
        .agg(
            total("count", where=F.isnull("stated")).alias("decided"),
            total("count", where=is_non_empty("stated")).alias("checked"),
            total(
                "count",
                where=is_non_empty("stated") & (F.col("stated") == F.col("brand")),
            ).alias("agreeing"),
        )
        .withColumn("agreement", safe_divide("agreeing", "checked"))
    )


def keyword_suggestions(
    spark: SparkSession,
    bronze_dir: str,
    min_support: int = 5,
    min_agreement_percent: int = 90,
) -> DataFrame:
    """Suggest new keywords: words in model names that reliably predict one brand and have no dictionary match.

    ``unknown_vehicles`` is the number of vehicles without a known brand that each suggestion would cover.
    """
    branded_count = F.when(F.isnotnull("known_brand"), F.col("count"))
    candidates_df = (
        Contracts.read(spark, bronze_dir)
        .current("raw_modelo", "known_brand")
        .select(
            F.explode(words("raw_modelo", min_length=3)).alias("word"), "known_brand"
        )
        .groupBy("word", "known_brand")
        .count()
        .groupBy("word")
        .agg(
            F.max(F.struct(branded_count, "known_brand"))["known_brand"].alias("brand"),
            total(branded_count).alias("support"),
            F.max(branded_count).alias("agreeing"),
            total("count", where=F.isnull("known_brand")).alias("unknown_vehicles"),
        )
        .where(F.col("support") >= min_support)
        .where(F.col("agreeing") * 100 >= F.col("support") * min_agreement_percent)
    )
    dictionary_df = (
        BrandKeywords.read(spark, bronze_dir)
        .dictionary()
        .where(is_non_empty("keyword"))
    )
    return (
        with_keyword_hits(candidates_df, "word", dictionary_df)
        .where(F.size("hits") == 0)
        .drop("hits")
    )
