"""Reconciliation checks: contracts against the fleet log, the fact table against the marts, and date ordering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import utc_day
from fleetlake.functions.measures import subtract_money, total
from fleetlake.functions.text import is_non_empty
from fleetlake.gold.marts import (
    OPERATIONS,
    PARTNERS,
    operations_filters,
    get_partner_facts,
    partner_filters,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import unpivot_values
from fleetlake.silver.facts import AMOUNT, COPIES, with_copy_count
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import LOAD_TIME, STEP_DATES, Contracts, FleetLog


def contract_log_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List plates that are missing from the contracts or the log, or whose spellings or owners cause join fan-out.

    Each plate gets the first ``finding`` that applies: ``no_contract``, ``no_log``, ``several_spellings`` or
    ``several_owners``.
    """
    contracts = (
        Contracts.read(spark, bronze_dir)
        .having("placa")
        .select("placa", "raw_placa", "cpf")
    )
    log = FleetLog.read(spark, bronze_dir).having("placa").select("placa", "raw_placa")

    def has_subject(subject: str) -> Column:
        return F.col("subject") == subject

    finding = (
        F.when(F.col("contract_rows") == 0, "no_contract")
        .when(F.col("log_rows") == 0, "no_log")
        .when(
            F.greatest("contract_spellings", "log_spellings") > 1, "several_spellings"
        )
        .when(F.col("owners") > 1, "several_owners")
    )
    count_exprs = {
        "contract_rows": total("count", where=has_subject("contract")),
        "log_rows": total("count", where=has_subject("log")),
        "contract_spellings": F.count_if(has_subject("contract")),
        "log_spellings": F.count_if(has_subject("log")),
        "owners": F.count_if(has_subject("owner") & is_non_empty("value")),
    }
    return (
        contracts.select(
            "placa",
            unpivot_values(
                "subject", "value", {"contract": "raw_placa", "owner": "cpf"}
            ),
        )
        .unionByName(
            log.select(
                "placa",
                F.lit("log").alias("subject"),
                F.col("raw_placa").alias("value"),
            )
        )
        .groupBy("placa", "subject", "value")
        .count()
        .groupBy("placa")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select("placa", finding.alias("finding"), *count_exprs)
        .where(F.isnotnull("finding"))
    )


def _inclusion_status(filters: dict[str, Column]) -> Column:
    """Return the exclusion reason for the first filter a fact row fails, or ``included`` if it passes all."""
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in filters.items()
    )
    return F.coalesce(*failures, F.lit("included"))


def mart_coverage_reconciliation(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Summarize the fact rows and amounts that each filtered mart excludes, by reason.

    Every fact row has one ``disposition`` per mart, so each mart's totals reconcile to the full fact table.
    """
    dispositions = {
        PARTNERS: _inclusion_status(partner_filters()),
        OPERATIONS: _inclusion_status(operations_filters()),
    }
    filter_columns = (
        "id_instalador",
        "status_contrato",
        "status_envio",
        "status_instalacao",
        "uf_entrega",
    )
    return (
        with_copy_count(
            StarSchema(spark, bronze_dir, silver_dir).facts(
                "id_instalacao", AMOUNT, *filter_columns
            )
        )
        .select(
            "id_instalacao",
            AMOUNT,
            COPIES,
            unpivot_values("mart", "disposition", dispositions),
        )
        .groupBy("mart", "disposition")
        .agg(
            total(COPIES).alias("fact_rows"),
            F.count_distinct("id_instalacao").alias("contracts"),
            F.sum(AMOUNT).alias("amount"),
        )
    )


def partner_payout_overcount(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """List the installers whose payout the partner mart overstates, with a lower bound on the overcount.

    An order fans out to one fact row per plate spelling, owner and same-name installer, and the mart repeats the
    sum for every installer with that name. ``owed_at_most`` counts each order once, at its highest price. Rows
    with a null order id cannot be deduplicated, so all of them are counted.
    """
    star = StarSchema(spark, bronze_dir, silver_dir)
    installer_totals = (
        get_partner_facts(star, "valor_instalacao")
        .groupBy("id_instalador", "id_instalacao")
        .agg(
            total(COPIES).alias("rows"),
            F.sum(AMOUNT).alias("summed"),
            F.max("valor_instalacao").alias("once"),
        )
        .groupBy("id_instalador")
        .agg(
            F.count("id_instalacao").alias("orders"),
            F.sum("rows").alias("fact_rows"),
            F.sum("summed").alias("summed"),
            F.sum(F.nvl2("id_instalacao", "once", "summed")).alias("owed_at_most"),
        )
    )
    return (
        lookup_join(star.installers, installer_totals, "id_instalador", "inner")
        .groupBy("nome_instalador", "orders", "fact_rows", "owed_at_most")
        .agg(F.count("*").alias("listings"), F.sum("summed").alias("reported"))
        .withColumn("overcount", subtract_money("reported", "owed_at_most"))
        .where("overcount > 0")
    )


def lifecycle_date_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List the vehicles whose dates are out of order or after their ingestion date, and by how many days.

    Returns one row per plate and violated ``rule``. These dates are included in the mean lead times and distort them.
    """
    days_out_of_order = {
        "sent_before_contract": F.datediff("data_contrato", "data_envio"),
        "delivered_before_sent": F.datediff("data_envio", "data_entrega"),
        "installed_before_delivered": F.datediff("data_entrega", "data_instalacao"),
        "future_date": F.datediff(F.greatest(*STEP_DATES), utc_day(LOAD_TIME)),
    }
    shipments = FleetLog.read(spark, bronze_dir).current(*STEP_DATES, LOAD_TIME)
    return (
        shipments.join(
            Contracts.read(spark, bronze_dir).current("data_contrato"), "placa", "left"
        )
        .select("placa", unpivot_values("rule", "days", days_out_of_order))
        .where("days > 0")
    )
