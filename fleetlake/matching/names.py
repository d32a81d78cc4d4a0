"""Fuzzy name matching for misspelled installers in the log and duplicate member registrations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import total
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.edit_distance import (
    find_similar_pairs,
    find_similar_pairs_within,
)
from fleetlake.operators.joins import lookup_join, tiled_join
from fleetlake.operators.reshape import union_all
from fleetlake.silver.dimensions import build_members
from fleetlake.sources.extracts import Contracts, FleetLog, Installers
from fleetlake.sources.scratch import materialize

PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def installer_name_suggestions(
    spark: SparkSession, bronze_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return logged installer names missing from the installer list, each with the closest listed name.

    Orders with an unlisted name have no price and are missing from the partner mart. ``candidates`` counts all
    listed names within an edit distance of ``max_distance``.
    """
    log_counts_df = (
        FleetLog.read(spark, bronze_dir)
        .rows.groupBy(FleetLog.source_of("nome_instalador"))
        .count()
    )
    name_dfs = [
        log_counts_df.select(FleetLog.field("nome_instalador").alias("text"), "count"),
        Installers.read(spark, bronze_dir)
        .select("nome_instalador")
        .toDF("text")
        .withColumn("listing", F.lit(True)),
    ]
    names_df = materialize(
        union_all(name_dfs)
        .groupBy(F.lit(0).alias("block"), "text")
        .agg(
            total("count").alias("row_count"),
            (F.count("listing") > 0).alias("is_listed"),
        )
    ).where(is_non_empty("text"))
    unlisted_df = names_df.where("NOT is_listed")
    best_matches_df = (
        find_similar_pairs(unlisted_df, names_df.where("is_listed"), max_distance)
        .groupBy(F.col("left").alias("text"))
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct("distance", "right")).alias("nearest"),
        )
    )
    return unlisted_df.join(best_matches_df, "text", "left").select(
        F.col("text").alias("logged_name"),
        "row_count",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("nearest.right").alias("suggestion"),
        "nearest.distance",
    )


def duplicate_member_candidates(
    spark: SparkSession, bronze_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find likely duplicate members: different tax IDs, the same birth date and city, and similar names.

    Returns one row per pair, with the edit ``distance`` between the names. Members who are missing any of these
    fields or have the placeholder birth date are excluded.
    """
    members_df = materialize(
        build_members(Contracts.read(spark, bronze_dir)).select(
            "cpf",
            F.struct("dt_nascimento", "uf", "cidade").alias("block"),
            F.upper("nome_associado").alias("text"),
        )
    ).where(
        is_non_empty("cpf")
        & is_non_empty("text")
        & is_non_empty("block.uf")
        & is_non_empty("block.cidade")
        & (F.col("block.dt_nascimento") != PLACEHOLDER_BIRTH_DATE.isoformat())
    )
    shared_blocks_df = members_df.groupBy("block").count().where("count > 1")
    names_df = (
        lookup_join(members_df, shared_blocks_df, "block", "left_semi")
        .select("block", "text")
        .distinct()
    )
    pairs_df = find_similar_pairs_within(names_df, max_distance)
    for side in ("left", "right"):
        cpf_lookup_df = members_df.select(
            F.struct("block", "text").alias("name"), F.col("cpf").alias(f"{side}_cpf")
        )
        keyed_pairs_df = materialize(
            pairs_df.withColumn("name", F.struct("block", F.col(side).alias("text")))
        )
        pairs_df = tiled_join(keyed_pairs_df, cpf_lookup_df, "name")
    return pairs_df.where(
        (F.col("left") != F.col("right")) | (F.col("left_cpf") < F.col("right_cpf"))
    ).select(
        F.least("left_cpf", "right_cpf").alias("cpf_a"),
        F.greatest("left_cpf", "right_cpf").alias("cpf_b"),
        "distance",
    )
