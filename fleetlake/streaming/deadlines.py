"""Streaming SLA monitoring for tracker dispatch and installation.

Deadlines are evaluated against a high watermark, the log's maximum load time so far, which is committed with
each batch. A late row can change any earlier outcome, so the event history is retained. It is stored in a
table rather than in per-key state, where a hot plate's history would have to fit in memory. A batch reads
history only for its own plates and back to its own oldest row; the stored outcomes summarise everything
earlier. Outcomes for other plates are re-evaluated only when the watermark advances.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.dates import add_hours
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import unpivot_values, union_all
from fleetlake.operators.timelines import as_of_join, state_runs
from fleetlake.session import run_concurrently
from fleetlake.sources.extracts import LOAD_TIME, Contracts, FleetLog
from fleetlake.sources.ledger import Ledger
from fleetlake.sources.lookups import key_pushdown_filter
from fleetlake.sources.scratch import cached, new_run_folder
from fleetlake.sources.tables import KeyedTable
from fleetlake.streaming.runner import run_stream

DISPATCH_SLA_HOURS = 720
INSTALLATION_SLA_HOURS = 360


def _load_time_range(df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum load time in epoch microseconds, or ``(None, None)`` if ``df`` is empty."""
    return tuple(
        df.agg(F.unix_micros(F.min(LOAD_TIME)), F.unix_micros(F.max(LOAD_TIME))).first()
    )


def _next_watermark(table: KeyedTable, max_load_time: int | None) -> int | None:
    """Return the later of the stored watermark and the batch's maximum load time, or None if the log is empty."""
    return max(
        (
            time
            for time in (table.notes.get("clock"), max_load_time)
            if time is not None
        ),
        default=None,
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _dispatch_deadline() -> Column:
    return add_hours("opened_at", DISPATCH_SLA_HOURS)


def _evaluate_dispatch_outcomes(events: DataFrame, as_of: Column) -> DataFrame:
    """Compute the dispatch SLA outcome of each contract in ``events``."""
    contracts = (
        events.where("kind = 'contract'")
        .groupBy("placa", "cpf")
        .agg(F.min(LOAD_TIME).alias("opened_at"))
    )
    dispatches = events.where("kind = 'dispatch'").select("placa", LOAD_TIME)
    deadline = _dispatch_deadline()
    within_sla = F.col(LOAD_TIME) <= deadline
    return as_of_join(
        contracts,
        dispatches,
        "placa",
        "opened_at",
        LOAD_TIME,
        forward=True,
        sized_by=events,
    ).select(
        "placa",
        "cpf",
        "opened_at",
        F.when(within_sla, F.col(LOAD_TIME)).alias("dispatched_at"),
        F.when(within_sla, "dispatched")
        .when(deadline < as_of, "missed")
        .otherwise("open")
        .alias("outcome"),
    )


def _related_prior_events(
    events: DataFrame, outcomes: KeyedTable, history: DataFrame, watermark: int | None
) -> DataFrame:
    """Return the prior events that must be re-evaluated together with the new ones.

    These are the events behind the stored outcomes of the batch's plates and of overdue contracts, plus
    previously seen dispatches that could fall within a new contract's SLA window.
    """
    plates = events.select("placa").distinct()
    plate_filter = key_pushdown_filter("placa", plates)
    has_advanced = F.lit(watermark != outcomes.notes["clock"])
    overdue = outcomes.read().where(
        has_advanced
        & (F.col("outcome") == "open")
        & (_dispatch_deadline() < _micros_to_timestamp(watermark))
    )
    affected = lookup_join(
        outcomes.read(plate_filter), plates, "placa", "left_semi"
    ).unionByName(overdue)
    event_cols = unpivot_values(
        "kind", LOAD_TIME, {"contract": "opened_at", "dispatch": "dispatched_at"}
    )
    min_opened_at, max_opened_at = map(
        _micros_to_timestamp, _load_time_range(events.where("kind = 'contract'"))
    )
    in_sla_window = F.col(LOAD_TIME).between(
        min_opened_at, add_hours(max_opened_at, DISPATCH_SLA_HOURS)
    )
    dispatches = history.where(
        plate_filter & in_sla_window & (F.col("kind") == "dispatch")
    )
    return affected.select("placa", "cpf", event_cols).unionByName(
        lookup_join(dispatches, plates, "placa", "left_semi")
    )


def update_outcomes(
    outcomes: KeyedTable, history: Ledger, batch: DataFrame, number: int
) -> None:
    """Recompute contract outcomes for the plates in a batch and for open contracts that are now overdue.

    An event's ``kind`` is ``contract``, ``dispatch``, or ``tick`` for a log row that only advances the watermark.
    """
    (_, max_load_time), events = run_concurrently(
        outcomes.spark,
        lambda: _load_time_range(batch.where("kind != 'contract'")),
        lambda: history.append_batch(batch.where("kind != 'tick'"), number, "placa"),
    )
    watermark = _next_watermark(outcomes, max_load_time)
    as_of = _micros_to_timestamp(watermark)
    if not outcomes.exists:
        outcomes.replace(_evaluate_dispatch_outcomes(events, as_of), clock=watermark)
        return
    with cached(
        _related_prior_events(events, outcomes, history.read(), watermark)
    ) as prior_events:
        outcomes.upsert(
            _evaluate_dispatch_outcomes(events.unionByName(prior_events), as_of),
            clock=watermark,
        )


def stream_contract_first_dispatch(
    spark: SparkSession,
    bronze_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream contracts and the log to check whether each new contract's tracker is dispatched within 30 days.

    The outcome is ``dispatched``, ``missed``, or ``open`` if still pending before the deadline.
    """
    state_dir = state_dir or new_run_folder(spark)
    contracts = Contracts.stream(spark, bronze_dir, files_per_batch).having(
        "placa", "cpf"
    )
    log = FleetLog.stream(spark, bronze_dir, files_per_batch).select(
        "placa", "status_envio", LOAD_TIME
    )
    kind = F.when(rules.is_sent() & is_non_empty("placa"), "dispatch").otherwise("tick")
    events = union_all(
        [
            contracts.select("placa", "cpf", LOAD_TIME).withColumn(
                "kind", F.lit("contract")
            ),
            log.select("placa", LOAD_TIME, kind.alias("kind")),
        ]
    )
    outcomes = KeyedTable(spark, state_dir, "first_dispatch_outcomes", ["placa", "cpf"])
    history = Ledger(spark, state_dir, "first_dispatch_history", events.schema)
    checkpoint_dir = f"{state_dir}/_checkpoints/{outcomes.name}"
    run_stream(
        events, partial(update_outcomes, outcomes, history), checkpoint_dir, interval
    )
    return outcomes.read()


def _waiting_states(log: DataFrame) -> DataFrame:
    """Compute the ``waiting`` flag per plate and load time from raw log rows that have a ``plate`` key column."""
    group_keys = {"placa": F.col("plate"), LOAD_TIME: F.col(LOAD_TIME)}
    return (
        FleetLog(log)
        .latest_by(group_keys, "nome_instalador", "status_envio", "status_instalacao")
        .select(
            "placa",
            LOAD_TIME,
            "nome_instalador",
            rules.is_idle_stock().eqNullSafe(True).alias("waiting"),
        )
    )


def _waiting_periods(states: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Return each contiguous period in which a plate's tracker was delivered but not installed."""
    return (
        state_runs(states, "placa", LOAD_TIME, ["waiting"], sized_by)
        .where(F.col("first.waiting"))
        .select(
            "placa",
            F.col(f"first.{LOAD_TIME}").alias("waiting_since"),
            add_hours(f"first.{LOAD_TIME}", INSTALLATION_SLA_HOURS).alias("due_at"),
            F.col(f"next.{LOAD_TIME}").alias("resolved_at"),
            "first.nome_instalador",
        )
    )


def update_waits(
    waits: KeyedTable, history: Ledger, batch: DataFrame, number: int
) -> None:
    """Recompute the waiting periods affected by a batch, and flag open ones that are now overdue.

    Each plate is replayed from its earliest new row, seeded with the start of any period open at that time.
    Its stored periods from that point on are replaced, so a late row can also retract an alert.
    """
    batch = history.append_batch(batch, number, "plate")
    min_load_time, max_load_time = _load_time_range(batch)
    watermark = _next_watermark(waits, max_load_time)
    is_stalled = F.col("due_at") < F.coalesce(
        "resolved_at", _micros_to_timestamp(watermark)
    )
    recent = history.read().where(
        is_non_empty("plate")
        & (F.col(LOAD_TIME) >= _micros_to_timestamp(min_load_time))
    )
    if waits.exists:
        recent = recent.where(key_pushdown_filter("plate", batch.select("plate")))
    sizing_df = recent.select(F.col("plate").alias("placa"), LOAD_TIME)
    if not waits.exists:
        waits.replace(
            _waiting_periods(_waiting_states(recent), sizing_df).withColumn(
                "stalled", is_stalled
            ),
            clock=watermark,
        )
        return
    replay_starts = batch.groupBy(F.col("plate").alias("placa")).agg(
        F.min(LOAD_TIME).alias("replay_from")
    )
    stored = waits.read(key_pushdown_filter("placa", batch.select("plate")))
    affected = lookup_join(stored, replay_starts, "placa", "inner").where(
        "resolved_at IS NULL OR resolved_at >= replay_from"
    )
    initial_states = affected.where("waiting_since < replay_from").select(
        "placa",
        F.col("waiting_since").alias(LOAD_TIME),
        "nome_instalador",
        F.lit(True).alias("waiting"),
    )
    replayed = lookup_join(
        recent, replay_starts.withColumnRenamed("placa", "plate"), "plate", "inner"
    )
    states = _waiting_states(
        replayed.where(F.col(LOAD_TIME) >= F.col("replay_from"))
    ).unionByName(initial_states)
    is_newly_overdue = (
        F.lit(watermark != waits.notes["clock"]) & is_stalled & ~F.col("stalled")
    )
    newly_overdue = lookup_join(
        waits.read().where(is_newly_overdue), replay_starts, "placa", "left_anti"
    )
    updates = union_all(
        [_waiting_periods(states, sizing_df), newly_overdue]
    ).withColumn("stalled", is_stalled)
    waits.upsert(updates, retire=affected, clock=watermark)


def stream_stalled_deliveries(
    spark: SparkSession,
    bronze_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when a delivered tracker waits more than 15 days for installation, and record when the wait ends.

    The stored table contains every waiting period; those marked ``stalled`` are the alerts.
    """
    state_dir = state_dir or new_run_folder(spark)
    waits = KeyedTable(spark, state_dir, "delivery_waits", ["placa", "waiting_since"])
    log = FleetLog.stream(spark, bronze_dir, files_per_batch).rows.withColumn(
        "plate", FleetLog.field("placa")
    )
    history = Ledger(spark, state_dir, "delivery_waits_history", log.schema)
    run_stream(
        log,
        partial(update_waits, waits, history),
        f"{state_dir}/_checkpoints/{waits.name}",
        interval,
    )
    return waits.read().where("stalled").drop("stalled")
