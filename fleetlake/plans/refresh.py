"""Full refresh jobs: the dimensions, then the fact table, then the marts.

Independent tables are written concurrently. Each stage reads the stored output of the
previous stage, so the stages can also be scheduled as separate runs.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import total
from fleetlake.functions.parsing import MONEY_TYPE
from fleetlake.gold.marts import (
    OPERATIONS,
    PARTNERS,
    PORTFOLIO,
    build_operations,
    build_partners,
    build_portfolio,
)
from fleetlake.operators.reshape import union_all
from fleetlake.plans.catalog import register_layer
from fleetlake.quality.dates import strict_date_gate
from fleetlake.session import run_concurrently
from fleetlake.silver import dimensions
from fleetlake.silver.facts import (
    FACT,
    build_installations,
    dimension_versions,
    dimensions_newer_than_fact,
    report_fact_dates,
)
from fleetlake.silver.star import StarSchema
from fleetlake.sources.extracts import (
    RAW_TABLES,
    Contracts,
    Extract,
    FleetLog,
    Installers,
)
from fleetlake.sources.files import fingerprint
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.scratch import new_run_folder
from fleetlake.sources.tables import Table, read_table

logger = logging.getLogger(__name__)

DIMENSIONS = tuple(dimensions.DIMENSION_IDS)
SILVER_TABLES = (*DIMENSIONS, FACT)
MARTS = (PORTFOLIO, OPERATIONS, PARTNERS)
MART_INPUTS = ("dim_installers", "dim_members", "dim_vehicles", FACT)

ReusePredicate = Callable[[Table], bool]


def never(table: Table) -> bool:
    """Always rebuild the table."""
    return False


def if_stored(table: Table) -> bool:
    """Reuse the table if it exists."""
    return table.exists


def store_silver(
    spark: SparkSession,
    bronze_dir: str | None,
    silver_dir: str | None,
    table_names: tuple[str, ...] = SILVER_TABLES,
    reuse: ReusePredicate = never,
    strict: bool = False,
    **metadata: str,
) -> dict[str, DataFrame]:
    """Rebuild the named silver tables, skipping those that match ``reuse``, and read them all from storage.

    The raw schemas, and with ``strict`` the dates, are validated before any table is written.
    """
    silver_dir = silver_dir or new_run_folder(spark)
    tables = {name: Table(spark, silver_dir, name) for name in SILVER_TABLES}
    if stale_tables := {name for name in table_names if not reuse(tables[name])}:
        if bronze_dir is None:
            raise FileNotFoundError(
                f"A bronze location is needed to build {', '.join(sorted(stale_tables))}"
            )
        # Checkpoint the source files so that later incremental merges into these dimensions can skip them.
        incremental_sources = {
            name: IncrementalSource(
                spark,
                extract_cls,
                bronze_dir,
                Table(spark, silver_dir, f"{name}_intake"),
                origin=None,
            )
            for name, extract_cls in (
                ("dim_members", Contracts),
                ("dim_devices", FleetLog),
            )
            if name in stale_tables
        }
        contracts, fleet_log, installers, keywords = (
            extract_cls.read(spark, bronze_dir) for extract_cls in RAW_TABLES
        )
        if strict:
            strict_date_gate(spark, bronze_dir, silver_dir, strict=True)
        builders = {
            "dim_installers": partial(dimensions.build_installers, installers),
            "dim_members": partial(dimensions.build_members, contracts, mergeable=True),
            "dim_vehicles": partial(dimensions.build_vehicles, contracts, keywords),
            "dim_devices": partial(dimensions.build_devices, fleet_log, mergeable=True),
        }

        def store_dimension(name: str) -> None:
            dimensions.store_dimension(tables[name], builders[name](), **metadata)
            if name in incremental_sources:
                incremental_sources[name].commit(tables[name].origin)

        tasks = [
            partial(store_dimension, name)
            for name in DIMENSIONS
            if name in stale_tables
        ]
        if "dim_members" in stale_tables:
            tasks.append(partial(dimensions.report_birth_dates, contracts, silver_dir))
        if FACT in stale_tables:
            tasks.append(partial(report_fact_dates, contracts, fleet_log, silver_dir))
        run_concurrently(spark, *tasks)
        if FACT in stale_tables:
            vehicles_df = tables["dim_vehicles"].read()
            installers_df = tables["dim_installers"].read()
            fact_df = build_installations(
                contracts, fleet_log, vehicles_df, installers_df
            )
            tables[FACT].replace(
                fact_df, made_from=dimension_versions(spark, silver_dir), **metadata
            )
    return {
        name: read_table(spark, silver_dir, name).drop(dimensions.PROCESSED_AT)
        for name in table_names
    }


def store_gold(
    spark: SparkSession,
    bronze_dir: str | None,
    silver_dir: str | None,
    gold_dir: str | None,
    reuse: ReusePredicate = never,
    **metadata: str,
) -> dict[str, DataFrame]:
    """Rebuild the marts, skipping those that match ``reuse``, and read them all from storage.

    Marts read only stored silver tables, so missing ones are built first. Logs a warning if the fact table is older
    than an upstream dimension, since the marts drop orders whose installer is no longer in the dimension.
    """
    silver_dir = silver_dir or new_run_folder(spark)
    store_silver(spark, bronze_dir, silver_dir, MART_INPUTS, if_stored)
    if newer_dims := dimensions_newer_than_fact(spark, silver_dir):
        logger.warning(
            "%s/%s is older than %s; see unlinked_partner_orders",
            silver_dir,
            FACT,
            " and ".join(newer_dims),
        )
    star = StarSchema(spark, bronze_dir, silver_dir)
    builders = {
        PORTFOLIO: build_portfolio,
        OPERATIONS: build_operations,
        PARTNERS: build_partners,
    }

    def store_mart(name: str) -> DataFrame:
        table = Table(spark, gold_dir, name)
        return (
            read_table(spark, gold_dir, name)
            if reuse(table)
            else table.replace(builders[name](star), **metadata)
        )

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(store_mart, name) for name in builders)),
        )
    )


def store_current_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Materialize the latest raw row per plate and installer alongside the raw tables, and return row counts.

    This deduplication is the most expensive step of most worklists and reports. After this job they all read
    the materialized rows instead, until the raw files change.
    """

    def store_and_count(extract_cls: type[Extract]) -> DataFrame:
        latest_df = extract_cls.store_current(spark, bronze_dir)
        return latest_df.agg(
            F.lit(extract_cls.name).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(store_and_count, extract_cls)
                for extract_cls in (Contracts, FleetLog, Installers)
            ),
        )
    )


def run_silver_dimensions(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the four dimensions, and return the row, distinct ID and null ID counts for each."""
    dimension_dfs = store_silver(
        spark, bronze_dir, silver_dir, DIMENSIONS, strict=strict
    )
    return union_all(
        dimension_dfs[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_ids"),
            F.count_if(F.isnull(key)).alias("null_ids"),
        )
        for name, key in dimensions.DIMENSION_IDS.items()
    )


def run_gold_marts(
    spark: SparkSession,
    bronze_dir: str | None = None,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Rebuild the three marts from the stored silver tables, and return the control totals for each.

    ``bronze_dir`` is required only to build missing silver tables. Logs a warning if the fact table
    is older than an upstream dimension.
    """
    mart_dfs = store_gold(spark, bronze_dir, silver_dir, gold_dir)
    control_totals = {
        PORTFOLIO: (total("total_contratos"), F.sum("valor_total_fipe_protegido")),
        OPERATIONS: (total("total_veiculos"), F.lit(None).cast(MONEY_TYPE)),
        PARTNERS: (total("total_ordens_servico"), F.sum("valor_total_repassado")),
    }
    return union_all(
        mart_dfs[name]
        .agg(F.lit(name), F.count("*"), *totals)
        .toDF("table_name", "row_count", "volume", "amount")
        for name, totals in control_totals.items()
    )


def warehouse_full_refresh(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
    strict: bool = False,
    force: bool = False,
    silver_database: str | None = None,
    gold_database: str | None = None,
) -> DataFrame:
    """Rebuild the whole warehouse in dependency order, and return each table's row count.

    Every table is committed with a fingerprint of the raw files. A restarted run skips tables whose
    fingerprint already matches, while any change to the raw files triggers a full rebuild.
    Use ``force`` to rebuild regardless, e.g. after a code change. If a layer's database is given, its
    views are updated to the new versions once all tables are built.
    """
    if silver_dir and gold_dir and silver_dir.rstrip("/") == gold_dir.rstrip("/"):
        raise ValueError("The silver and gold layers need separate locations")
    silver_dir = silver_dir or new_run_folder(spark)
    gold_dir = gold_dir or new_run_folder(spark)
    source_fingerprint = fingerprint(
        spark, *(extract_cls.locate(spark, bronze_dir) for extract_cls in RAW_TABLES)
    )

    def is_up_to_date(table: Table) -> bool:
        return not force and table.notes.get("source") == source_fingerprint

    silver_dfs = store_silver(
        spark,
        bronze_dir,
        silver_dir,
        reuse=is_up_to_date,
        strict=strict,
        source=source_fingerprint,
    )
    gold_dfs = store_gold(
        spark,
        bronze_dir,
        silver_dir,
        gold_dir,
        is_up_to_date,
        source=source_fingerprint,
    )
    for layer_dir, database in (
        (silver_dir, silver_database),
        (gold_dir, gold_database),
    ):
        if database:
            register_layer(spark, layer_dir, database)
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for layer, tables in (("silver", silver_dfs), ("gold", gold_dfs))
        for name, df in tables.items()
    )
