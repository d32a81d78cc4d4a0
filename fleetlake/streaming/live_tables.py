"""Tables maintained incrementally from the log: current shipments, the operations board and weekly activity.

Each is a streaming aggregation in update mode. Rows are partially aggregated within each input partition,
Spark's state store holds the running result, and only the groups updated by a batch are written to the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.gold.marts import operations_count_conditions
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import union_all
from fleetlake.sources.extracts import (
    LOAD_TIME,
    ORDER_STATUSES,
    STEP_DATES,
    Contracts,
    FleetLog,
    Installers,
)
from fleetlake.sources.scratch import cached, new_run_folder
from fleetlake.sources.tables import KeyedTable, Table
from fleetlake.streaming.runner import run_stream


def stream_current_shipments(
    spark: SparkSession,
    bronze_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each vehicle's current tracker order. A stale row can only update ``first_seen``."""
    state_dir = state_dir or new_run_folder(spark)
    table = KeyedTable(spark, state_dir, "current_shipments", ["placa"])
    fields = ("imei", "nome_instalador", *ORDER_STATUSES, *STEP_DATES, LOAD_TIME)
    shipments = (
        FleetLog.stream(spark, bronze_dir, files_per_batch)
        .current(*fields, first_seen=F.min(LOAD_TIME))
        .withColumnRenamed(LOAD_TIME, "updated_at")
    )
    checkpoint_dir = f"{state_dir}/_checkpoints/{table.name}"
    run_stream(
        shipments,
        lambda batch, _: table.upsert(batch),
        checkpoint_dir,
        interval,
        "update",
    )
    return table.read()


def stream_state_activity_windows(
    spark: SparkSession,
    bronze_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count log rows per state (UF) in sliding seven-day windows, one starting at every UTC midnight.

    Every row counts in seven windows, including duplicates. A late row updates its windows regardless of their age.
    """
    state_dir = state_dir or new_run_folder(spark)
    table = KeyedTable(
        spark, state_dir, "state_activity_windows", ["window_start", "uf"]
    )
    metrics = {
        "sent_rows": rules.is_sent(),
        "installed_rows": rules.is_installed(),
        "removed_rows": rules.is_removed(),
    }
    windows = (
        FleetLog.stream(spark, bronze_dir, files_per_batch)
        .select("uf", "status_envio", "status_instalacao", LOAD_TIME)
        .groupBy(F.window(LOAD_TIME, "7 days", "1 day"), "uf")
        .agg(
            F.count("*").alias("log_rows"),
            *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
        )
        .selectExpr(
            "window.start AS window_start",
            "uf",
            "window.end AS window_end",
            "log_rows",
            *metrics,
        )
    )
    checkpoint_dir = f"{state_dir}/_checkpoints/{table.name}"
    run_stream(
        windows,
        lambda batch, _: table.upsert(batch),
        checkpoint_dir,
        interval,
        "update",
    )
    return table.read()


def update_board_counts(
    board: Table, positions: KeyedTable, updates: DataFrame, batch_id: int
) -> None:
    """Update the board's counts by subtracting each updated vehicle's stored position and adding its new one.

    The board is committed first, along with the batch ID. A retried batch finds its ID already
    committed and only reruns the positions upsert, which is idempotent.
    """
    conditions = operations_count_conditions()

    def compute_deltas(vehicles: DataFrame, sign: int) -> DataFrame:
        delta_cols = (
            F.when(condition, sign).otherwise(0).alias(name)
            for name, condition in conditions.items()
        )
        return vehicles.where(F.isnotnull("uf_entrega")).select(
            "uf_entrega", *delta_cols
        )

    if board.notes.get("batch") != batch_id:
        count_dfs = [compute_deltas(updates, 1)]
        if positions.exists:
            count_dfs += [compute_deltas(positions.matching(updates), -1), board.read()]
        totals = (
            union_all(count_dfs)
            .groupBy("uf_entrega")
            .agg(*(F.sum(name).alias(name) for name in conditions))
        )
        board.replace(totals.where("total_veiculos > 0"), batch=batch_id)
    positions.upsert(updates)


def stream_operation_status(
    spark: SparkSession,
    bronze_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the operations board per state (UF), counting each vehicle once, in its latest state.

    Contracts and installers are read when the job starts. A vehicle with no contract in good standing
    or no known state is excluded from the board, and its position is stored with a null ``uf_entrega``.
    """
    state_dir = state_dir or new_run_folder(spark)
    board = Table(spark, state_dir, "operation_board")
    positions = KeyedTable(spark, state_dir, "operation_board_positions", ["placa"])
    contracts = (
        Contracts.read(spark, bronze_dir)
        .current("status_contrato")
        .where(rules.in_good_standing())
    )
    installers = (
        Installers.read(spark, bronze_dir)
        .current("uf")
        .withColumnRenamed("uf", "uf_base")
    )
    delivery_uf = F.when(rules.in_good_standing(), F.coalesce("uf_base", "uf")).alias(
        "uf_entrega"
    )

    def refresh_board(shipments: DataFrame, batch_id: int) -> None:
        with_contracts = shipments.join(contracts, "placa", "left")
        enriched = lookup_join(
            with_contracts, installers, "nome_instalador", spread_by="placa"
        )
        with cached(enriched.select("placa", delivery_uf, *ORDER_STATUSES)) as updates:
            update_board_counts(board, positions, updates, batch_id)

    stream = FleetLog.stream(spark, bronze_dir, files_per_batch).current(
        "nome_instalador", "uf", *ORDER_STATUSES
    )
    with cached(contracts), cached(installers):
        run_stream(
            stream,
            refresh_board,
            f"{state_dir}/_checkpoints/{board.name}",
            interval,
            "update",
        )
    return board.read()
