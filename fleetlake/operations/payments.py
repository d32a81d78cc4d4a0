"""Installer payouts and reconciliation of logged, current and historical prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.dates import format_month, utc_day
from fleetlake.functions.measures import subtract_money, money_or_zero
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.timelines import as_of_join
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import (
    LOAD_TIME,
    PRICES,
    Contracts,
    FleetLog,
    Installers,
)
from fleetlake.sources.tables import Table


def partner_monthly_payouts(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish each installer's monthly payouts at current list prices, with a running total.

    Installations are payable even if the tracker was later removed.
    """
    payouts = (
        StarSchema(spark, bronze_dir, silver_dir)
        .facts_by_plate.where(rules.is_installed() | rules.is_removed())
        .dropna(subset=["id_instalador", "data_instalacao"])
        .groupBy("id_instalador", format_month("data_instalacao").alias("month"))
        .agg(
            F.count("*").alias("installations"),
            F.count_if(F.isnull("valor_instalacao")).alias("unpriced"),
            money_or_zero(F.sum("valor_instalacao")).alias("amount"),
        )
        .withColumn(
            "amount_to_date",
            F.sum("amount").over(Window.partitionBy("id_instalador").orderBy("month")),
        )
    )
    return Table(spark, gold_dir, "partner_monthly_payouts").replace(payouts)


def _load_installations(
    spark: SparkSession, bronze_dir: str, *extra_cols: str
) -> DataFrame:
    """Load installed trackers that have an installer name, left-joined to contracts for the vehicle line."""
    return (
        FleetLog.read(spark, bronze_dir)
        .current("nome_instalador", "status_instalacao", *extra_cols)
        .where(rules.is_installed() & is_non_empty("nome_instalador"))
        .join(
            Contracts.read(spark, bronze_dir).current("linha_veiculo"), "placa", "left"
        )
    )


def logged_price_variance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compare logged prices with list prices for each installer.

    The fact table uses list prices, so a positive ``difference`` is a logged amount that no mart reflects.
    Totals include only installations that have both prices.
    """
    installers = Installers.read(spark, bronze_dir).current(*PRICES)
    logged_price = F.col("logged_price")
    list_price = F.col("list_price")
    has_both_prices = logged_price.isNotNull() & list_price.isNotNull()
    return (
        lookup_join(
            _load_installations(spark, bronze_dir, "logged_price"),
            installers,
            "nome_instalador",
            "inner",
        )
        .withColumn("list_price", rules.list_price())
        .groupBy("nome_instalador")
        .agg(
            F.count("*").alias("installations"),
            F.count_if(has_both_prices).alias("compared"),
            F.count_if(logged_price > list_price).alias("above_list"),
            F.count_if(logged_price < list_price).alias("below_list"),
            F.sum(F.when(has_both_prices, logged_price)).alias("logged_total"),
            F.sum(F.when(has_both_prices, list_price)).alias("list_total"),
        )
        .withColumn("difference", subtract_money("logged_total", "list_total"))
    )


def installation_price_as_of(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each installed tracker's list price as of its installation date, alongside the current price.

    The fact table reprices past installations whenever a price list changes, and this report shows the impact.
    ``listed_at`` is the load time of the effective listing; it is null if the installer was first listed later.
    """
    installers = Installers.read(spark, bronze_dir).having("nome_instalador")
    listing_keys = {
        "nome_instalador": Installers.field("nome_instalador"),
        "listed_on": utc_day(LOAD_TIME),
    }
    price_history = installers.latest_by(listing_keys, LOAD_TIME, *PRICES)
    installations = _load_installations(spark, bronze_dir, "data_instalacao").where(
        F.isnotnull("data_instalacao")
    )
    installation_cols = ("placa", "nome_instalador", "data_instalacao")
    priced_installations = as_of_join(
        installations, price_history, "nome_instalador", "data_instalacao", "listed_on"
    ).select(
        *installation_cols,
        "linha_veiculo",
        F.col(LOAD_TIME).alias("listed_at"),
        rules.list_price().alias("price_then")
    )
    return lookup_join(
        priced_installations,
        installers.current(*PRICES),
        "nome_instalador",
        spread_by="placa",
    ).select(
        *installation_cols,
        "listed_at",
        "price_then",
        rules.list_price().alias("price_now")
    )
