"""Change history of contracts, prices, tracker orders and tracker assignments, rebuilt from the raw loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import MICROS_PER_HOUR
from fleetlake.functions.measures import safe_divide
from fleetlake.operators.timelines import state_runs
from fleetlake.sources.extracts import (
    LOAD_TIME,
    Contracts,
    Extract,
    FleetLog,
    Installers,
)
from fleetlake.sources.tables import Table


def get_state_runs(
    extract: Extract, key: str, state_columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the :func:`state_runs` for each key by load time, using only the key's latest row in each load."""
    keyed = extract.having(key)
    latest_per_load = keyed.latest_by(
        {name: keyed.field(name) for name in (key, LOAD_TIME)},
        *state_columns,
        *extra_columns,
    )
    return state_runs(
        latest_per_load,
        key,
        LOAD_TIME,
        state_columns,
        sized_by=keyed.select(key, LOAD_TIME),
    )


def build_version_history(extract: Extract, state_columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of ``state_columns``, with numbered versions for each plate or installer."""
    return get_state_runs(extract, extract.key, state_columns).select(
        extract.key,
        F.col("run").alias("version"),
        *(f"first.{name}" for name in state_columns),
        F.col(f"first.{LOAD_TIME}").alias("valid_from"),
        F.col(f"next.{LOAD_TIME}").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )


def contract_status_history(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each vehicle's owner and contract status.

    The dimensions keep only the latest state. Here, reverting to an earlier state creates a new version, and
    ``valid_to`` is exclusive.
    """
    versions = build_version_history(
        Contracts.read(spark, bronze_dir), ["cpf", "status_contrato"]
    )
    return Table(spark, silver_dir, "contract_status_history").replace(versions)


def installer_price_history(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each installer's price list, for auditing past invoices.

    The log identifies installers only by name, so a row for another installer with the same name starts a new
    version. Use ``cidade_base`` to distinguish this from a price change.
    """
    versions = build_version_history(
        Installers.read(spark, bronze_dir),
        ["cidade_base", "preco_padrao", "preco_pesados"],
    )
    return Table(spark, silver_dir, "installer_price_history").replace(versions)


def tracker_assignment_history(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write each tracker's sequence of vehicle assignments, with first-seen and last-seen timestamps.

    Trackers are reused, so this supports point-in-time lookups of a tracker's vehicle. Returning to an earlier
    plate counts as a new assignment.
    """
    log = FleetLog.read(spark, bronze_dir).having("placa")
    assignments = get_state_runs(log, "imei", ["placa"], "status_instalacao").select(
        "imei",
        F.col("run").alias("sequence"),
        "first.placa",
        F.col(f"first.{LOAD_TIME}").alias("first_seen"),
        F.col(f"last.{LOAD_TIME}").alias("last_seen"),
        F.col("last.status_instalacao").alias("last_status"),
        F.col("next.placa").alias("next_placa"),
    )
    return Table(spark, silver_dir, "tracker_assignment_history").replace(assignments)


def shipment_status_transitions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count order state transitions and their mean dwell time, including skipped and backward steps.

    A state is a pair of shipping and installation status. ``mean_hours`` is measured from the first row of the old
    state to the first row of the new one.
    """
    dwell_micros = F.unix_micros(f"next.{LOAD_TIME}") - F.unix_micros(
        f"first.{LOAD_TIME}"
    )
    return (
        get_state_runs(
            FleetLog.read(spark, bronze_dir),
            "placa",
            ["status_envio", "status_instalacao"],
        )
        .where(F.isnotnull("next"))
        .groupBy(
            F.col("first.status_envio").alias("from_envio"),
            F.col("first.status_instalacao").alias("from_instalacao"),
            F.col("next.status_envio").alias("to_envio"),
            F.col("next.status_instalacao").alias("to_instalacao"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("placa").alias("plates"),
            # Sum as decimal: a few million durations in microseconds would overflow a long.
            (
                safe_divide(F.sum(dwell_micros.cast("decimal(20,0)")), F.count("*"))
                / MICROS_PER_HOUR
            ).alias("mean_hours"),
        )
    )
