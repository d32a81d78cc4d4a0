"""The three gold marts: portfolio profile, operation status and partner ranking.

The ``build_`` functions only define a mart's query. The ``agg_`` jobs overwrite the stored mart and return it in
display order. They read the silver tables stored in ``silver_dir``, and derive any missing ones from the raw rows.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions import rules
from fleetlake.functions.dates import format_month
from fleetlake.functions.keys import key_to_bytes
from fleetlake.functions.measures import multiply_money, rounded_weighted_mean, total
from fleetlake.operators.joins import lookup_join
from fleetlake.silver.facts import AMOUNT, COPIES, FACT, with_copy_count
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import ORDER_STATUSES, STEP_DATES
from fleetlake.sources.tables import Table, is_stored, read_table

PORTFOLIO = "agg_portfolio_profile"
OPERATIONS = "agg_operation_status"
PARTNERS = "agg_partner_ranking"

PORTFOLIO_KEYS = ("mes_referencia", "uf", "linha_veiculo")


def sort_for_display(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart in dashboard order: latest month first for the portfolio, otherwise most installations first."""
    if name == PORTFOLIO:
        return mart.orderBy(
            F.desc("mes_referencia"), "uf", F.desc("contratos_ativos"), "linha_veiculo"
        )
    # The first column is a tie-breaker, so rows with the same count can be spread over several partitions.
    return mart.orderBy(F.desc("qtd_instalados"), mart.columns[0])


def build_portfolio_rows(star: StarSchema) -> DataFrame:
    """Enrich each fact with its contract month, member state, and vehicle line and value.

    Each fact counts once per vehicle dimension row for its plate. Those rows are pre-aggregated and the product
    is carried as ``weight``, avoiding a quadratic join fan-out on frequently resold plates. The ids are binary.
    """
    ids = {
        name: key_to_bytes(name).alias(name)
        for name in ("id_instalacao", "id_veiculo", "id_associado")
    }
    facts = star.facts(
        *ids, "data_contrato", "status_contrato", count_owners=False
    ).withColumns(ids)
    owner_count = (
        F.sum("listings").over(Window.partitionBy("id_veiculo"))
        if COPIES in facts.columns
        else F.lit(1)
    )
    vehicle_totals = star.vehicles.groupBy(ids["id_veiculo"], "linha_veiculo").agg(
        F.count("*").alias("listings"), F.sum("valor_fipe").alias("valor_fipe")
    )
    enriched = lookup_join(
        with_copy_count(facts),
        vehicle_totals.withColumn("owners", owner_count),
        "id_veiculo",
        spread_by="id_associado",
    )
    enriched = enriched.withColumn(
        COPIES, F.col(COPIES) * F.coalesce("owners", F.lit(1))
    )
    members = star.members.select(ids["id_associado"], "uf")
    return lookup_join(
        enriched, members, "id_associado", spread_by="id_veiculo"
    ).withColumns(
        {
            "mes_referencia": format_month("data_contrato"),
            "weight": F.col(COPIES) * F.coalesce("listings", F.lit(1)),
            "valor_fipe": multiply_money("valor_fipe", COPIES),
        }
    )


def portfolio_additive_measures() -> dict[str, Column]:
    """Return the measures over :func:`build_portfolio_rows` that are additive across groups."""
    return {
        "contratos_ativos": total("weight", where=rules.is_active()),
        "contratos_cancelados": total("weight", where=rules.is_cancelled()),
        "valor_total_fipe_protegido": F.sum("valor_fipe"),
    }


def build_portfolio(star: StarSchema) -> DataFrame:
    """Aggregate contracts and protected value by contract month, member state and vehicle line."""
    additive_measures = (
        measure.alias(name) for name, measure in portfolio_additive_measures().items()
    )
    contract_count = F.count_distinct("id_instalacao").alias("total_contratos")
    return (
        build_portfolio_rows(star)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(contract_count, *additive_measures)
    )


def operations_filters() -> dict[str, Column]:
    """Return the filters a fact must pass to be in the operations mart, keyed by exclusion reason."""
    return {
        "not_active": rules.in_good_standing(),
        "no_state": F.isnotnull("uf_entrega"),
    }


def get_operational_facts(star: StarSchema) -> DataFrame:
    """Return the facts for contracts in good standing with a known delivery state, including ``copies``."""
    facts = star.facts("uf_entrega", "status_contrato", *ORDER_STATUSES)
    return with_copy_count(facts).where(reduce(and_, operations_filters().values()))


def operations_count_conditions() -> dict[str, Column]:
    """Return the condition for each count column of the operations mart."""
    return {
        "qtd_em_transito": rules.in_transit(),
        "qtd_estoque_parado": rules.is_idle_stock(),
        "qtd_instalados": rules.is_installed(),
        "qtd_risco_termo": rules.lacks_consent(),
        "total_veiculos": F.lit(True),
    }


def build_operations(star: StarSchema) -> DataFrame:
    """Count trackers by status and delivery state, for contracts in good standing."""
    counts = (
        total(COPIES, where=condition).alias(name)
        for name, condition in operations_count_conditions().items()
    )
    return get_operational_facts(star).groupBy("uf_entrega").agg(*counts)


def partner_filters() -> dict[str, Column]:
    """Return the filters a fact must pass to be in the partner mart, keyed by exclusion reason."""
    return {
        V.UNLINKED_PARTNER: F.isnotnull("id_instalador"),
        "null_status": F.isnotnull("status_envio") & F.isnotnull("status_instalacao"),
        "not_sent": ~rules.is_unsent(),
        "already_equipped": F.col("status_instalacao") != V.ALREADY_EQUIPPED,
    }


def get_partner_facts(star: StarSchema, *extra_columns: str) -> DataFrame:
    """Return the facts that count as work for a known installer, with ``copies``, ``amount`` and any extra columns."""
    facts = star.facts(
        "id_instalador",
        "id_instalacao",
        "status_envio",
        "status_instalacao",
        AMOUNT,
        *extra_columns,
    )
    return with_copy_count(facts).where(reduce(and_, partner_filters().values()))


def partner_measures() -> list[Column]:
    """Return the volume, backlog, payout and lead time measures.

    The input must be :func:`get_partner_facts` with the contract status and step date columns.
    """
    return [
        F.count_distinct("id_instalacao").alias("total_ordens_servico"),
        total(COPIES, where=rules.is_installed()).alias("qtd_instalados"),
        total(COPIES, where=rules.is_idle_stock() & rules.is_active()).alias(
            "qtd_pendentes"
        ),
        total(COPIES, where=rules.is_removed()).alias("qtd_removidos"),
        F.sum(AMOUNT).alias("valor_total_repassado"),
        total(COPIES, where=rules.in_transit()).alias("qtd_em_transito"),
        total(COPIES, where=rules.has_arrived()).alias("qtd_entregues"),
        rounded_weighted_mean(
            F.datediff("data_entrega", "data_envio"), COPIES, 1
        ).alias("media_dias_transporte"),
        rounded_weighted_mean(
            F.datediff("data_instalacao", "data_entrega"), COPIES, 1
        ).alias("media_dias_instalacao"),
    ]


def build_partners(star: StarSchema) -> DataFrame:
    """Aggregate volume, backlog, payouts and lead times per installer.

    Facts are aggregated by installer id before the dimension join, so even the largest chain contributes
    only one row. Installers with the same name share an id, and each shows their combined totals.
    """
    installer_metrics = (
        get_partner_facts(star, "status_contrato", *STEP_DATES)
        .groupBy("id_instalador")
        .agg(*partner_measures())
    )
    partners = star.installers.select(
        "id_instalador", "nome_instalador", "cidade_base", "uf", "empresa_credenciada"
    )
    return partners.join(installer_metrics, "id_instalador").drop("id_instalador")


def agg_portfolio_profile(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish the portfolio mart: contracts and protected value by month, state and line.

    ``total_contratos`` counts distinct contracts. The active and cancelled counts and the protected value are
    aggregated over fact rows. The value includes every contract status.
    """
    mart = build_portfolio(StarSchema(spark, bronze_dir, silver_dir))
    return sort_for_display(PORTFOLIO, Table(spark, gold_dir, PORTFOLIO).replace(mart))


def agg_operation_status(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish the operations mart: trackers in transit, idle, installed and without consent, per state.

    Only contracts in good standing are included. ``qtd_estoque_parado`` is the actionable metric: trackers
    delivered to the installer but not yet installed.
    """
    mart = build_operations(StarSchema(spark, bronze_dir, silver_dir))
    return sort_for_display(
        OPERATIONS, Table(spark, gold_dir, OPERATIONS).replace(mart)
    )


def agg_partner_ranking(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish the partner mart: orders, installations, backlog, payouts and lead times per installer.

    Unshipped orders and vehicles that already had a tracker are excluded, as they require no installer work.
    The lead times are mean days from shipment to delivery and from delivery to installation.
    """
    mart = build_partners(StarSchema(spark, bronze_dir, silver_dir))
    return sort_for_display(PARTNERS, Table(spark, gold_dir, PARTNERS).replace(mart))


def unlinked_partner_orders(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Report orders and payouts for installers in the stored fact table but missing from the stored dimension.

    The partner mart excludes these orphaned facts. Returns one row per installer id with the mart's measures, at
    the prices stored in the fact table, plus a grand total with a null id. Empty if no installer is missing.
    """
    installers = read_table(spark, silver_dir, "dim_installers").select("id_instalador")
    if not is_stored(spark, silver_dir, FACT):
        raise FileNotFoundError(f"{FACT} has not been stored at {silver_dir}")
    facts = get_partner_facts(
        StarSchema(spark, None, silver_dir), "status_contrato", *STEP_DATES
    )
    orphan_rollup = lookup_join(facts, installers, "id_instalador", "left_anti").rollup(
        "id_instalador"
    )
    return orphan_rollup.agg(
        F.lit(V.UNLINKED_PARTNER).alias("nome_instalador"), *partner_measures()
    )
