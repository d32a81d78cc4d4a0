"""Approximate distinct counts, quantiles and frequent keys, using a fixed-size sketch per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.dates import format_month, utc_day
from fleetlake.functions.text import empty_as_null
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import unpivot_values, union_all
from fleetlake.sources.extracts import LOAD_TIME, Contracts, Extract, FleetLog
from fleetlake.sources.tables import Table

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_PRECISION = 14
# The rank error of an approximate quantile is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
REACH_LEVELS = ("state_month", "state", "month", "all")

# The warehouse's deduplication and join keys.
JOIN_KEYS = {
    Contracts: ("cpf", "placa"),
    FleetLog: ("placa", "imei", "nome_instalador"),
}


def reach_sketches(fleet_log: FleetLog) -> DataFrame:
    """Count log rows and build HyperLogLog sketches of plates and trackers per state and month."""
    return (
        fleet_log.select("uf", "placa", "imei", LOAD_TIME)
        .groupBy("uf", format_month(utc_day(LOAD_TIME)).alias("month"))
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg(empty_as_null("placa"), HLL_PRECISION).alias("plates"),
            F.hll_sketch_agg(empty_as_null("imei"), HLL_PRECISION).alias("devices"),
        )
    )


def reach_totals(sketches_df: DataFrame) -> DataFrame:
    """Merge :func:`reach_sketches` output into estimates at every cube level. The input may span several loads."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("plates", "devices")
    )
    level = F.get(F.lit(list(REACH_LEVELS)), F.grouping_id().cast("int")).alias("level")
    return (
        sketches_df.cube("uf", "month")
        .agg(level, F.sum("log_rows").alias("log_rows"), *estimates)
        .select("level", "uf", "month", "log_rows", "plates", "devices")
    )


def approx_fleet_reach(
    spark: SparkSession, bronze_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct vehicles and trackers handled per state and month, with totals.

    The sketches are persisted so that other rollups can be computed later without rescanning the log.
    """
    sketches_df = reach_sketches(FleetLog.read(spark, bronze_dir))
    return reach_totals(
        Table(spark, gold_dir, "fleet_reach_sketches").replace(sketches_df)
    )


def approx_fipe_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimate the quantiles of the active vehicles' book values per state and line.

    The sketch uses floating point, so a second pass maps each estimate back to its
    original decimal amount.
    """
    values_df = (
        Contracts.read(spark, bronze_dir)
        .current("uf", "linha_veiculo", "valor_fipe", "status_contrato")
        .where(rules.is_active() & (F.col("valor_fipe") > 0))
        .select("valor_fipe", F.struct("uf", "linha_veiculo").alias("group"))
    )
    fipe_double = F.col("valor_fipe").cast("double")
    estimates = F.percentile_approx(
        fipe_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles_df = values_df.groupBy("group").agg(estimates.alias("marks"))
    quantile_amounts = (
        F.min(F.when(fipe_double == F.col("marks")[index], F.col("valor_fipe"))).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    )
    return (
        lookup_join(values_df, quantiles_df, "group", "inner")
        .groupBy("group")
        .agg(F.count("*").alias("vehicles"), *quantile_amounts)
        .select("group.*", "vehicles", *QUANTILES)
    )


def frequent_keys(extract: Extract, fields: tuple[str, ...], one_in: int) -> DataFrame:
    """Return the values of the given fields, including null, that occur in at least ``1 / one_in`` of the rows.

    A Misra-Gries summary yields at most ``2 * one_in`` candidates per field, with no false negatives.
    Only those candidates are counted, which avoids shuffling the full key set.
    """
    columns = [extract.source_of(name) for name in fields]
    keys_df = extract.select(*fields).toDF(*columns)
    candidates_df = (
        keys_df.freqItems(columns, support=0.5 / one_in)
        .select(
            unpivot_values(
                "column_name", "values", {name: f"{name}_freqItems" for name in columns}
            )
        )
        .select("column_name", F.explode("values").alias("key_value"))
    )
    key = F.struct("column_name", "key_value")
    return (
        keys_df.unpivot([], columns, "column_name", "key_value")
        .join(
            F.broadcast(candidates_df.select(key.alias("candidate"))),
            key == F.col("candidate"),
            "left_semi",
        )
        .groupBy(F.lit(extract.name).alias("source_table"), "column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("table_rows", extract.rows.agg(F.count("*")).scalar())
        .where(F.col("estimated_rows") * one_in >= F.col("table_rows"))
    )


def approx_hot_keys(
    spark: SparkSession, bronze_dir: str, one_in: int = 100
) -> DataFrame:
    """Detect placeholder and skewed keys that account for at least ``1 / one_in`` of their table's rows.

    Deduplicating on such a key collapses many rows into one. Nulls and empty strings are treated as
    regular keys.
    """
    return union_all(
        frequent_keys(src.read(spark, bronze_dir), fields, one_in)
        for src, fields in JOIN_KEYS.items()
    )
