"""Incremental merge of new loads into the per-plate fact table, without rereading earlier raw rows.

The fact table does not retain all of its inputs: an order can arrive before its contract or its installer's
record, and loads can arrive out of order. The latest raw row for each plate and installer is therefore kept
in state tables alongside it.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.changes import with_change_type
from fleetlake.operators.joins import lookup_join
from fleetlake.session import run_concurrently
from fleetlake.silver.facts import (
    PLATE_FACT,
    build_installations_by_plate,
    store_installations_by_plate,
)
from fleetlake.sources.current_rows import LatestRowsTable
from fleetlake.sources.extracts import Contracts, Extract, FleetLog, Installers
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.scratch import materialize, new_run_folder
from fleetlake.sources.tables import KeyedTable, Table


def merge_loads(fact_table: KeyedTable, silver_dir: str, *loads: Extract) -> None:
    """Merge new contract, log and installer rows, and upsert the fact rows that change as a result.

    Only plates in the new rows and plates whose order references a newly listed installer are recomputed. The fact
    table is updated in a single commit, after the state tables. A merge interrupted in between is safe to rerun.
    """
    contracts, orders, installers = state_tables = [
        LatestRowsTable(fact_table.spark, silver_dir, type(load)) for load in loads
    ]
    contract_keys, order_keys, installer_keys = run_concurrently(
        fact_table.spark,
        *(partial(t.merge, load) for t, load in zip(state_tables, loads)),
    )
    affected_plates = contract_keys.union(order_keys)
    if not installer_keys.isEmpty():
        order_installers = (
            orders.read().select("placa", "nome_instalador").toDF("placa", "key")
        )
        affected_plates = affected_plates.union(
            lookup_join(order_installers, installer_keys, "key", "left_semi").select(
                "placa"
            )
        )
    affected_plates = materialize(affected_plates.toDF("placa").distinct())
    recomputed = build_installations_by_plate(
        contracts.read(affected_plates), orders.read(affected_plates), installers.read()
    )
    updates = materialize(recomputed.subtract(fact_table.matching(affected_plates)))
    if not updates.isEmpty():
        fact_table.upsert(updates)


def fct_incremental_merge(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    cutoff: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge new raw files into the stored per-plate fact table, updating only the affected plates.

    If the table does not exist, it is initialized from the loads before ``cutoff``. After that, loads may arrive
    out of order, more than once, or in a separate directory. Returns the fact rows, each tagged with its
    ``change`` since the last full build.
    """
    silver_dir = silver_dir or new_run_folder(spark)
    origin = Table(spark, silver_dir, PLATE_FACT).origin
    sources = [
        IncrementalSource(
            spark,
            extract_cls,
            bronze_dir,
            Table(spark, silver_dir, f"{extract_cls.name}_latest_intake"),
            origin,
        )
        for extract_cls in (Contracts, FleetLog, Installers)
    ]
    if not origin:
        store_installations_by_plate(
            silver_dir, *(source.all.loaded(before=cutoff) for source in sources)
        )
    fact_table = KeyedTable(spark, silver_dir, PLATE_FACT, ["placa"])
    merge_loads(
        fact_table,
        silver_dir,
        *(source.new.loaded(since=None if origin else cutoff) for source in sources),
    )
    run_concurrently(
        spark, *(partial(source.commit, fact_table.origin) for source in sources)
    )
    return with_change_type(fact_table.read(), fact_table.read_initial(), "placa")
