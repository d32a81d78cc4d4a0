"""Dashboard views: partner ranking, bottleneck heatmap, funnel and cost audit.

Each view reads from the most refined layer provided: the mart in ``gold_dir``, falling back to the star
schema in ``silver_dir`` and then the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.measures import safe_divide, total
from fleetlake.gold.marts import (
    OPERATIONS,
    PARTNERS,
    build_operations,
    build_partners,
    get_operational_facts,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ranking import with_ranks
from fleetlake.silver.facts import COPIES
from fleetlake.silver.star import StarSchema
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import read_or_build

_PARTNER_KEYS = ("nome_instalador", "cidade_base", "uf")


def load_partner_measures(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None,
    gold_dir: str | None,
    *measures: str
) -> DataFrame:
    """Load the given partner mart measures, computing them at most once even if a view reads them repeatedly."""

    def build_measures() -> DataFrame:
        return materialize(
            build_partners(StarSchema(spark, bronze_dir, silver_dir)).select(
                *_PARTNER_KEYS, *measures
            )
        )

    return read_or_build(spark, gold_dir, PARTNERS, build_measures).select(
        *_PARTNER_KEYS, *measures
    )


def partner_efficiency_ranking(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Rank installers nationally and within their state: most installations first, then smallest backlog.

    Ties share a rank. ``completion_rate`` is the number of installed orders divided by installed plus pending
    orders.
    """
    installed = F.col("qtd_instalados")
    pending = F.col("qtd_pendentes")
    partners = load_partner_measures(
        spark, bronze_dir, silver_dir, gold_dir, "qtd_instalados", "qtd_pendentes"
    )
    partner_rates = partners.withColumn(
        "completion_rate", safe_divide(installed, installed + pending)
    )
    return with_ranks(
        partner_rates,
        [-installed, pending],
        {"national_rank": [], "state_rank": ["uf"]},
    )


def partner_cost_audit(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Compare each installer's average ticket with the state average and compute its share of total payouts.

    The ticket is the payout per order. A ticket far above the state average warrants a price list review.
    """
    orders_col = "total_ordens_servico"
    payout_col = "valor_total_repassado"
    partners = load_partner_measures(
        spark, bronze_dir, silver_dir, gold_dir, orders_col, payout_col
    ).withColumns(
        # Wrap the state in a struct to make the join key null-safe.
        {"average_ticket": safe_divide(payout_col, orders_col), "state": F.struct("uf")}
    )
    state_averages = (
        partners.where(F.isnotnull("average_ticket"))
        .groupBy("state")
        .agg(safe_divide(F.sum(payout_col), F.sum(orders_col)).alias("state_ticket"))
    )
    payout_share = safe_divide(
        payout_col, partners.agg(F.sum(payout_col)).scalar()
    ).alias("payout_share")
    return lookup_join(partners, state_averages, "state").select(
        *_PARTNER_KEYS,
        orders_col,
        payout_col,
        "average_ticket",
        "state_ticket",
        payout_share
    )


def state_bottleneck_heatmap(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Report the counts and rates of in-transit and idle trackers per state.

    Rates are relative to the state's vehicle count. ``idle_share`` and ``idle_rank`` compare idle stock
    across states.
    """
    mart = read_or_build(
        spark,
        gold_dir,
        OPERATIONS,
        lambda: build_operations(StarSchema(spark, bronze_dir, silver_dir)),
    )
    idle_col = "qtd_estoque_parado"
    # The mart has one row per state, so an unpartitioned window is safe.
    rank_window = Window.orderBy(F.desc(idle_col))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return mart.select(
        "uf_entrega",
        "total_veiculos",
        "qtd_em_transito",
        idle_col,
        safe_divide("qtd_em_transito", "total_veiculos").alias("transit_rate"),
        safe_divide(idle_col, "total_veiculos").alias("idle_rate"),
        safe_divide(idle_col, F.sum(idle_col).over(total_window)).alias("idle_share"),
        F.rank().over(rank_window).cast("long").alias("idle_rank"),
    )


def operational_funnel(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Count the vehicles per state that reached each funnel stage, from contract to installation.

    A vehicle counts toward every stage up to its furthest. ``conversion`` is the conversion rate from the
    previous stage, so its lowest value marks a state's largest drop-off.
    """
    stage_counts = F.array(
        *(
            total(COPIES, where=rules.funnel_stage_index() >= step)
            for step in range(len(rules.FUNNEL_STAGES))
        )
    )
    return (
        get_operational_facts(StarSchema(spark, bronze_dir, silver_dir))
        .groupBy("uf_entrega")
        .agg(stage_counts.alias("reached"))
        .select("*", F.posexplode("reached").alias("step", "vehicles"))
        .select(
            "uf_entrega",
            "step",
            F.get(F.lit(list(rules.FUNNEL_STAGES)), "step").alias("stage"),
            "vehicles",
            safe_divide("vehicles", F.get("reached", F.col("step") - 1)).alias(
                "conversion"
            ),
        )
    )
