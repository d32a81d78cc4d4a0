"""Drill-down views for the marts: installation details, subtotals and fleet brand mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.measures import safe_divide
from fleetlake.gold.marts import (
    PORTFOLIO_KEYS,
    build_portfolio_rows,
    portfolio_additive_measures,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.silver.facts import expand_copies
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import STEP_DATES
from fleetlake.sources.tables import Table


def installation_360(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish a denormalized table of installations with member, tracker and days spent in each stage.

    It has one row per fact row, for drilling down from an aggregate. Negative durations are kept because they
    reveal incorrect dates.
    """
    star = StarSchema(spark, bronze_dir, silver_dir)
    members = star.members.select(
        "id_associado", "nome_associado", F.col("uf").alias("member_uf")
    )
    display_cols = (
        "id_instalacao",
        "status_contrato",
        "status_instalacao",
        "uf_entrega",
        "valor_instalacao",
    )
    facts = star.facts(
        *display_cols,
        "id_associado",
        "id_veiculo",
        "id_dispositivo",
        "data_contrato",
        *STEP_DATES,
    )
    joined = lookup_join(facts, members, "id_associado", spread_by="id_veiculo")
    joined = lookup_join(joined, star.devices, "id_dispositivo", spread_by="id_veiculo")
    denormalized = expand_copies(joined).select(
        *display_cols,
        "nome_associado",
        "member_uf",
        "imei",
        "empresa",
        F.datediff("data_envio", "data_contrato").alias("days_to_ship"),
        F.datediff("data_entrega", "data_envio").alias("days_in_transit"),
        F.datediff("data_instalacao", "data_entrega").alias("days_to_install"),
        F.datediff("data_instalacao", "data_contrato").alias("days_total"),
    )
    return Table(spark, gold_dir, "installation_360").replace(denormalized)


def portfolio_rollup(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate the portfolio measures with all subtotals over month, state and vehicle line.

    ``level`` is the grouping id bitmask: 4 if month is rolled up, 2 for state and 1 for vehicle line.

    Distinct contract counts are not additive, because a plate listed under two lines appears in two cells.
    However, nearly all contracts appear in a single cell and can be pre-aggregated there. Only the
    rest keep their ids for a distinct count in the cube, which expands its input eightfold.
    """
    additive_measures = portfolio_additive_measures()
    sum_exprs = [F.sum(name).alias(name) for name in additive_measures]
    in_multiple_cells = F.count("*").over(Window.partitionBy("id_instalacao")) > 1
    return (
        build_portfolio_rows(StarSchema(spark, bronze_dir, silver_dir))
        .groupBy(*PORTFOLIO_KEYS, "id_instalacao")
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
        .withColumn("shared_id", F.when(in_multiple_cells, F.col("id_instalacao")))
        .groupBy(*PORTFOLIO_KEYS, "shared_id")
        .agg(
            (F.count("id_instalacao") - F.count("shared_id")).alias("unshared"),
            *sum_exprs,
        )
        .cube(*PORTFOLIO_KEYS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            (F.sum("unshared") + F.count_distinct("shared_id")).alias(
                "total_contratos"
            ),
            *sum_exprs,
        )
        .select("level", *PORTFOLIO_KEYS, "total_contratos", *additive_measures)
    )


def fleet_brand_mix(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Aggregate vehicles by line and brand, with total book value and each brand's share.

    Each plate is counted once, regardless of contract status. Share and rank are computed per vehicle line.
    """
    rank_window = Window.partitionBy("linha_veiculo").orderBy(F.desc("vehicles"))
    line_total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        StarSchema(spark, bronze_dir, silver_dir)
        .vehicles_by_plate.groupBy("linha_veiculo", "marca")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_distinct("modelo").alias("models"),
            F.sum("valor_fipe").alias("fipe_total"),
        )
        .withColumns(
            {
                "line_share": safe_divide(
                    "vehicles", F.sum("vehicles").over(line_total_window)
                ),
                "line_rank": F.rank().over(rank_window).cast("long"),
            }
        )
    )
