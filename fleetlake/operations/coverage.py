"""Coverage reports for active vehicles with no working tracker or no local installer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.measures import money_or_zero
from fleetlake.functions.text import is_non_empty
from fleetlake.sources.extracts import LOAD_TIME, Contracts, FleetLog, Installers


def unprotected_portfolio(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Aggregate the count and value of active contracts without a working tracker, by state, vehicle line and reason.

    ``reason`` is the order's status, which determines who needs to act: ``no_log``, ``removed``,
    ``awaiting_install``, ``in_transit``, ``not_sent`` or ``other``.
    """
    contracts = Contracts.read(spark, bronze_dir).current(
        "uf", "linha_veiculo", "valor_fipe", "status_contrato"
    )
    shipments = FleetLog.read(spark, bronze_dir).current(
        "status_envio", "status_instalacao", LOAD_TIME
    )
    reason = (
        F.when(F.isnull(LOAD_TIME), "no_log")
        .when(rules.is_removed(), "removed")
        .when(rules.has_arrived(), "awaiting_install")
        .when(rules.is_sent(), "in_transit")
        .when(rules.is_unsent(), "not_sent")
        .otherwise("other")
    )
    return (
        contracts.where(rules.is_active())
        .join(shipments, "placa", "left")
        .where(~rules.is_protected())
        .groupBy("uf", "linha_veiculo", reason.alias("reason"))
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(F.isnull("valor_fipe")).alias("unvalued"),
            F.sum("valor_fipe").alias("fipe_at_risk"),
        )
    )


def fleet_owner_exposure(
    spark: SparkSession, bronze_dir: str, min_vehicles: int = 2
) -> DataFrame:
    """Return total and unprotected vehicle value for each member with at least ``min_vehicles`` active vehicles.

    The portfolio mart values only one vehicle per owner, so it hides the largest individual exposures.
    """
    shipments = FleetLog.read(spark, bronze_dir).current("status_instalacao")
    return (
        Contracts.read(spark, bronze_dir)
        .current("cpf", "linha_veiculo", "valor_fipe", "status_contrato")
        .where(rules.is_active() & is_non_empty("cpf"))
        .join(shipments, "placa", "left")
        .groupBy("cpf")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(rules.is_heavy()).alias("heavy_vehicles"),
            F.count_if(~rules.is_protected()).alias("unprotected_vehicles"),
            money_or_zero(F.sum("valor_fipe")).alias("fipe_total"),
            money_or_zero(
                F.sum(F.when(~rules.is_protected(), F.col("valor_fipe")))
            ).alias("fipe_at_risk"),
        )
        .where(F.col("vehicles") >= min_vehicles)
    )


def installer_coverage_gaps(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find cities with active vehicles but no installer, or with heavy vehicles but no heavy-vehicle installer.

    Used to target installer recruitment. Each installer is counted only in the city of its latest listing.
    """
    demand = (
        Contracts.read(spark, bronze_dir)
        .current("uf", "cidade", "linha_veiculo", "status_contrato")
        .where(rules.is_active() & is_non_empty("uf") & is_non_empty("cidade"))
        .groupBy("uf", "cidade")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(rules.is_heavy()).alias("heavy_vehicles"),
        )
    )
    supply = (
        Installers.read(spark, bronze_dir)
        .current("uf", "cidade_base", "atende_pesados")
        .groupBy("uf", F.col("cidade_base").alias("cidade"))
        .agg(
            F.count("*").alias("installers"),
            F.count_if("atende_pesados").alias("heavy_installers"),
        )
    )
    gap_type = F.when(F.col("installers") == 0, "no_installer").when(
        (F.col("heavy_vehicles") > 0) & (F.col("heavy_installers") == 0),
        "no_heavy_installer",
    )
    return (
        demand.join(supply, ["uf", "cidade"], "left")
        .fillna(0, ["installers", "heavy_installers"])
        .select(
            "uf",
            "cidade",
            gap_type.alias("gap"),
            "vehicles",
            "heavy_vehicles",
            "installers",
            "heavy_installers",
        )
        .where(F.isnotnull("gap"))
    )
