"""Rank installations by anomaly score for the cost audit.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each signal assigns an
installation to a band (histogram bin) within a context of comparable installations, such as days in transit
within a state. A band's surprise is ``log(count of the context's most frequent band / count of this band)``.
The score is the sum of these values, so it can be broken down by signal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.measures import safe_divide
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ranking import with_ranks
from fleetlake.sources.extracts import STEP_DATES, Contracts, FleetLog, Installers
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table


def _amount_band(amount: Column, log_base: float) -> Column:
    """Bin amounts into bands that each span a factor of ``log_base``. Non-positive amounts get their own band."""
    return F.when(amount <= 0, "none").otherwise(
        F.round(F.log(log_base, amount)).cast("int").cast("string")
    )


def _days_band(end_col: str, start_col: str) -> Column:
    """Bin the days between two dates into bands that double in width. Out-of-order dates get their own band."""
    return _amount_band(F.datediff(end_col, start_col) + 1, 2.0)


def _build_signals() -> Column:
    """Build an installation's array of (``signal``, ``context``, ``band``) cells. Missing inputs give a null band."""
    vehicle_line = F.col("linha_veiculo")
    global_context = F.lit("")
    signals = {
        "price_against_list": (
            global_context,
            _amount_band(safe_divide("logged_price", "list_price"), 1.25),
        ),
        "price_for_line": (vehicle_line, _amount_band(F.col("logged_price"), 1.5)),
        "days_in_transit": (F.col("uf"), _days_band("data_entrega", "data_envio")),
        "days_to_install": (
            global_context,
            _days_band("data_instalacao", "data_entrega"),
        ),
        "installer_in_other_state": (global_context, F.col("uf") != F.col("uf_base")),
        "value_for_line": (vehicle_line, _amount_band(F.col("valor_fipe"), 3.0)),
        "heavy_vehicle_not_served": (
            global_context,
            rules.is_heavy() & ~F.col("atende_pesados"),
        ),
    }
    cells = (
        F.struct(
            F.lit(name).alias("signal"),
            context.alias("context"),
            band.cast("string").alias("band"),
        )
        for name, (context, band) in signals.items()
    )
    return F.array(*cells)


def score_anomalies(installations_df: DataFrame, profile_table: Table) -> DataFrame:
    """Save the histogram of ``cells`` to ``profile_table`` and compute each plate's ``score`` and ``main_signal``."""
    cells_df = installations_df.select("placa", F.explode("cells").alias("cell")).where(
        F.isnotnull("cell.band")
    )
    max_count = F.max("count").over(Window.partitionBy("cell.signal", "cell.context"))
    surprise = F.log(max_count / F.col("count")).cast("decimal(4,2)")
    profile_df = profile_table.replace(
        cells_df.groupBy("cell").count().withColumn("surprise", surprise)
    )
    return (
        lookup_join(cells_df, profile_df, "cell", "inner")
        .where("surprise > 0")
        .groupBy("placa")
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            F.max(F.struct("surprise", "cell.signal"))["signal"].alias("main_signal"),
        )
    )


def installation_anomaly_scores(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every completed installation for price, timing, location and vehicle anomalies.

    Rank 1 is the most anomalous. ``main_signal`` is the largest contributor to the score, and the first thing
    an auditor should check.
    """
    contracts_df = Contracts.read(spark, bronze_dir).current(
        "linha_veiculo", "valor_fipe"
    )
    installers_df = Installers.read(spark, bronze_dir).current(
        "uf", "atende_pesados", "preco_padrao", "preco_pesados"
    )
    completed_df = (
        FleetLog.read(spark, bronze_dir)
        .current(
            "nome_instalador", "uf", "logged_price", *STEP_DATES, "status_instalacao"
        )
        .where(rules.is_installed() | rules.is_removed())
        .join(contracts_df, "placa", "left")
    )
    installations_df = materialize(
        lookup_join(
            completed_df,
            installers_df.withColumnRenamed("uf", "uf_base"),
            "nome_instalador",
            spread_by="placa",
        )
        .withColumn("list_price", rules.list_price())
        .withColumn("cells", _build_signals())
        .select(
            "placa",
            "nome_instalador",
            "uf",
            "linha_veiculo",
            "logged_price",
            "list_price",
            "cells",
        )
    )
    scores_df = score_anomalies(
        installations_df, Table(spark, model_dir, "installation_profile")
    )
    scored_installations_df = (
        installations_df.drop("cells")
        .join(scores_df, "placa", "left")
        .fillna({"score": 0.0})
    )
    return with_ranks(scored_installations_df, [-F.col("score")], {"anomaly_rank": []})
