"""Restatement of the published portfolio mart, by monthly partition."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import subtract_money, money_or_zero
from fleetlake.gold.marts import PORTFOLIO, PORTFOLIO_KEYS, build_portfolio
from fleetlake.session import run_concurrently
from fleetlake.silver.star import StarSchema
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import KeyedTable

_MONTH_COLUMN = "mes_referencia"


def diff_portfolios(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and changed groups, with the delta (new minus old) of each measure."""

    def pack_structs(mart: DataFrame, alias: str) -> DataFrame:
        measures = F.struct(*mart.drop(*PORTFOLIO_KEYS).columns)
        return mart.select(
            F.struct(*PORTFOLIO_KEYS).alias("group"), measures.alias(alias)
        )

    def count_delta(measure: str) -> Column:
        return F.coalesce(f"new.{measure}", F.lit(0)) - F.coalesce(
            f"old.{measure}", F.lit(0)
        )

    fipe_totals = (
        money_or_zero(f"{side}.valor_total_fipe_protegido") for side in ("new", "old")
    )
    return (
        pack_structs(old, "old")
        .join(pack_structs(new, "new"), "group", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "group.*",
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .otherwise("changed")
            .alias("change"),
            count_delta("total_contratos").alias("total_delta"),
            count_delta("contratos_ativos").alias("active_delta"),
            count_delta("contratos_cancelados").alias("cancelled_delta"),
            subtract_money(*fipe_totals).alias("fipe_delta"),
        )
    )


def restate(table: KeyedTable, mart: DataFrame) -> DataFrame:
    """Update a portfolio table keyed by month to match ``mart``, and return the differences.

    Only changed months are rewritten. A month with no remaining rows is deleted in the same commit.
    """
    differences = diff_portfolios(table.read(), mart)
    changed_months = differences.select(
        F.col(_MONTH_COLUMN).alias("restated")
    ).distinct()
    updates = mart.join(
        changed_months, F.col(_MONTH_COLUMN).eqNullSafe(F.col("restated")), "left_semi"
    )
    table.upsert(updates, retire=changed_months.toDF(_MONTH_COLUMN))
    return differences


def portfolio_late_restatement(
    spark: SparkSession,
    bronze_dir: str,
    gold_dir: str | None = None,
    cutoff: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Restate the published portfolio to include new and late-arriving rows, and return the differences.

    If the mart has not been published yet, it is first written as of ``cutoff``.
    """
    table = KeyedTable(
        spark, gold_dir, PORTFOLIO, [_MONTH_COLUMN], partition_by=[_MONTH_COLUMN]
    )

    def publish_if_missing() -> None:
        if not table.exists:
            table.replace(build_portfolio(StarSchema(spark, bronze_dir, before=cutoff)))

    mart, _ = run_concurrently(
        spark,
        lambda: materialize(build_portfolio(StarSchema(spark, bronze_dir))),
        publish_if_missing,
    )
    return restate(table, mart)
