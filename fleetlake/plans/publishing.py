"""Scheduler entry points for processing deliveries through all layers and publishing the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.bronze.deliveries import run_bronze_loads
from fleetlake.functions.measures import total
from fleetlake.gold import marts
from fleetlake.operators.reshape import union_all
from fleetlake.plans.catalog import register_table
from fleetlake.plans.exports import export_tables
from fleetlake.plans.refresh import (
    MARTS,
    SILVER_TABLES,
    if_stored,
    store_gold,
    store_silver,
    warehouse_full_refresh,
)
from fleetlake.silver.dimensions import PROCESSED_AT, dim_members
from fleetlake.silver.facts import FACT, fct_installations
from fleetlake.sources.extracts import RAW_TABLES
from fleetlake.sources.tables import read_table

_LAYERS = dict.fromkeys(SILVER_TABLES, "silver") | dict.fromkeys(MARTS, "gold")


def publish_warehouse(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    export_dir: str,
    silver_database: str = "silver",
    gold_database: str = "gold",
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh the warehouse, or a single ``table``, and publish each table as a catalog view and a CSV export.

    Afterwards ``<database>.<table>`` and ``<export_dir>/<table>/`` expose only the new version. Neither is
    updated until all tables are built, so a failed build leaves the previous versions published. With ``strict``,
    an unparseable date fails the run before anything is replaced. Returns each table's view, folder and row count.
    """
    layer_dirs = {"silver": silver_dir, "gold": gold_dir}
    databases = {"silver": silver_database, "gold": gold_database}
    if table:
        _refresh_table(spark, table, bronze_dir, silver_dir, gold_dir, strict)
    else:
        warehouse_full_refresh(spark, bronze_dir, silver_dir, gold_dir, strict)
    layer_by_table = {table: _LAYERS[table]} if table else _LAYERS
    stored_dfs = {
        name: read_table(spark, layer_dirs[layer], name).drop(PROCESSED_AT)
        for name, layer in layer_by_table.items()
    }
    export_tables(spark, stored_dfs, export_dir)
    for name, layer in layer_by_table.items():
        register_table(spark, layer_dirs[layer], databases[layer], name)
    return union_all(
        stored_dfs[name]
        .agg(
            *map(
                F.lit,
                (name, layer, f"{databases[layer]}.{name}", f"{export_dir}/{name}"),
            ),
            F.count("*"),
        )
        .toDF("table_name", "layer", "view", "folder", "row_count")
        for name, layer in layer_by_table.items()
    )


def _refresh_table(
    spark: SparkSession,
    name: str,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    strict: bool,
) -> None:
    date_checked_jobs = {"dim_members": dim_members, FACT: fct_installations}
    gold_jobs = dict(
        zip(
            MARTS,
            (
                marts.agg_portfolio_profile,
                marts.agg_operation_status,
                marts.agg_partner_ranking,
            ),
        )
    )
    if name in date_checked_jobs:
        date_checked_jobs[name](spark, bronze_dir, silver_dir, strict)
    elif name in gold_jobs:
        gold_jobs[name](spark, bronze_dir, silver_dir, gold_dir)
    elif name in SILVER_TABLES:
        store_silver(spark, bronze_dir, silver_dir, (name,))
    else:
        raise ValueError(
            f"{name} is none of the warehouse's tables: {', '.join(_LAYERS)}"
        )


def count_row_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two table snapshots and return one row of before, after, added and removed counts, including duplicates.

    Only a 128-bit hash of each row is shuffled. Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    snapshots = {"old": before_df, "new": after_df}
    hash_inputs = (*after_df.columns, *map(F.isnull, after_df.columns))
    hash_cols = {
        half: F.xxhash64(F.lit(half), *hash_inputs).alias(half)
        for half in ("high", "low")
    }
    hashed_dfs = (
        df.select(*hash_cols.values(), F.lit(1).alias(name))
        for name, df in snapshots.items()
    )
    counts_df = (
        union_all(hashed_dfs)
        .groupBy(*hash_cols)
        .agg(F.count("old").alias("old"), F.count("new").alias("new"))
    )
    delta = F.col("new") - F.col("old")
    return counts_df.agg(
        total("old"),
        total("new"),
        total(delta, where=delta > 0),
        total(-delta, where=delta < 0),
    )


def warehouse_apply_deliveries(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
) -> DataFrame:
    """Append the landed deliveries to bronze, refresh silver and gold, and count row changes per table.

    Malformed lines are quarantined. Silver and gold are fully rebuilt, since a new keyword or price can affect any
    existing row. Missing tables are built first to provide a baseline snapshot. An updated row counts as one
    removed and one added. An interrupted run can be restarted, and then reports only the remaining changes.
    """

    def take_snapshot() -> dict[str, DataFrame]:
        # Bronze is append-only, so comparing row counts is enough.
        bronze_dfs = {
            extract_cls.name: extract_cls.read(spark, bronze_dir).rows.select(F.lit(0))
            for extract_cls in RAW_TABLES
        }
        silver_dfs = store_silver(spark, bronze_dir, silver_dir, reuse=if_stored)
        return (
            bronze_dfs
            | silver_dfs
            | store_gold(spark, bronze_dir, silver_dir, gold_dir, if_stored)
        )

    before_dfs = take_snapshot()
    run_bronze_loads(spark, landing_dir, bronze_dir)
    warehouse_full_refresh(spark, bronze_dir, silver_dir, gold_dir)
    return union_all(
        count_row_changes(before_dfs[name], after_df)
        .select(F.lit(name), F.lit(_LAYERS.get(name, "bronze")), "*")
        .toDF(
            "table_name",
            "layer",
            "rows_before",
            "rows_after",
            "rows_added",
            "rows_removed",
        )
        for name, after_df in take_snapshot().items()
    )
