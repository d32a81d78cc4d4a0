"""Key audits: rows dropped by deduplication, duplicate primary keys and orphaned foreign keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import total
from fleetlake.functions.text import is_non_empty, map_values
from fleetlake.operators.reshape import unpivot_values, union_all, with_empty_groups
from fleetlake.silver.dimensions import DIMENSION_IDS
from fleetlake.silver.facts import COPIES, FACT, with_copy_count
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import LOAD_TIME, Contracts, Extract, FleetLog
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table

_FACT_ID = "id_instalacao"
# Maps each primary key column to its table.
_TABLE_BY_PRIMARY_KEY = {key: table for table, key in DIMENSION_IDS.items()} | {
    _FACT_ID: FACT
}


def _keyed_versions(
    extract: Extract, rules: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return one row per distinct raw row and applicable rule, with its deduplication key and ``copies`` count."""
    keys = {
        rule: F.when(condition, F.struct(extract.field(key).alias("value")))
        for rule, (key, condition) in rules.items()
    }
    return (
        extract.rows.groupBy(*extract.schema.names)
        .agg(F.count("*").alias("copies"))
        .select(LOAD_TIME, "copies", unpivot_values("rule", "key", keys))
        .where(F.isnotnull("key"))
    )


def dedup_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize what each keep-latest deduplication rule drops, and how many groups tie on load time.

    Returns one row per rule. ``repeated_rows`` are harmless exact duplicates. In ``ambiguous_groups``, distinct rows
    share the latest load time, so the result depends on the tie-breaker. All ``null_key_rows`` collapse into one.
    """
    all_rows = F.lit(True)
    contract_rules = {
        "members": ("cpf", all_rows),
        "vehicles": ("raw_cpf", F.isnotnull("placa")),
        "contracts": ("raw_placa", all_rows),
    }
    log_rules = {
        "shipments": ("raw_placa", all_rows),
        "devices": ("imei", is_non_empty("imei_aparelho")),
    }
    key_stats_df = (
        _keyed_versions(Contracts.read(spark, bronze_dir), contract_rules)
        .unionByName(_keyed_versions(FleetLog.read(spark, bronze_dir), log_rules))
        .groupBy("rule", F.col("key.value").alias("key"), LOAD_TIME)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .groupBy("rule", "key")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("versions"),
            F.max_by("versions", LOAD_TIME).alias("last_versions"),
        )
    )
    return (
        with_empty_groups(key_stats_df, "rule", [*contract_rules, *log_rules])
        .groupBy("rule")
        .agg(
            total("rows").alias("input_rows"),
            F.count("rows").alias("kept_rows"),
            total("rows", where=F.isnull("key")).alias("null_key_rows"),
            total(F.col("rows") - F.col("versions")).alias("repeated_rows"),
            F.count_if(F.col("last_versions") > 1).alias("ambiguous_groups"),
            F.coalesce(F.max("rows"), F.lit(0)).alias("largest_group"),
        )
    )


def _id_counts(star: StarSchema) -> DataFrame:
    """Count how often each ``value`` of each ID column occurs as a ``primary`` key and as a ``foreign`` key."""
    dimensions = zip(
        DIMENSION_IDS.values(),
        (star.installers, star.members, star.vehicles, star.devices),
    )
    dimension_ids_df = union_all(
        df.unpivot([], [key], "column_name", "value") for key, df in dimensions
    )
    fact_ids_df = with_copy_count(star.facts(*_TABLE_BY_PRIMARY_KEY)).unpivot(
        COPIES, list(_TABLE_BY_PRIMARY_KEY), "column_name", "value"
    )
    ids_df = dimension_ids_df.withColumns(
        {COPIES: F.lit(1), "is_primary": F.lit(True)}
    ).unionByName(
        fact_ids_df.withColumn("is_primary", F.col("column_name") == _FACT_ID)
    )
    is_primary = F.col("is_primary")
    return (
        with_empty_groups(ids_df, "column_name", _TABLE_BY_PRIMARY_KEY)
        .groupBy("column_name", "value")
        .agg(
            total(COPIES, where=is_primary).alias("primary"),
            total(COPIES, where=~is_primary).alias("foreign"),
        )
    )


def star_integrity_audit(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    audit_dir: str | None = None,
) -> DataFrame:
    """Check the star schema for duplicate primary keys and orphaned foreign keys.

    All nine checks are derived from a single count of IDs across all tables, avoiding joins. Violating values
    are written to an audit table.
    """
    group_cols = ("table_name", "column_name", "kind")
    is_primary = F.col("kind") == "primary"
    is_violation = F.when(is_primary, F.col("primary") > 1).otherwise(
        F.col("primary") == 0
    )
    counts_df = materialize(
        _id_counts(StarSchema(spark, bronze_dir, silver_dir))
        .select(
            "*",
            unpivot_values(
                "kind", "rows", {"primary": "primary", "foreign": "foreign"}
            ),
        )
        .where(is_primary | (F.col("column_name") != _FACT_ID))
        .withColumn(
            "table_name",
            F.when(
                is_primary, map_values("column_name", _TABLE_BY_PRIMARY_KEY)
            ).otherwise(FACT),
        )
        .groupBy(*group_cols, F.when(is_violation, F.col("value")).alias("bad_value"))
        .agg(
            F.sum("rows").alias("rows"),
            total("rows", where=F.isnull("value")).alias("null_rows"),
        )
    )
    has_bad_value = F.isnotnull("bad_value")
    Table(spark, audit_dir, "star_integrity_violations").replace(
        counts_df.where(has_bad_value).drop("null_rows")
    )
    return counts_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        F.count("bad_value").alias("bad_values"),
        total("rows", where=has_bad_value).alias("bad_rows"),
    )
