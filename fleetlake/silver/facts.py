"""The installation fact table: each contract with its tracker order, installer and installation price.

It is built at two grains. ``fct_installations`` feeds the marts and has one row per combination of raw plate
spelling, owner and same-name installer. ``fct_installations_by_plate`` has exactly one row per plate.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions import rules
from fleetlake.functions.keys import key_to_bytes, surrogate_key
from fleetlake.functions.measures import multiply_money
from fleetlake.operators.joins import lookup_join, multiplying_join, repeat_rows
from fleetlake.operators.reshape import unpivot_values
from fleetlake.quality.dates import (
    CONTRACT_DATE,
    LOG_DATES,
    find_unreadable_dates,
    report_unreadable_dates,
    strict_date_gate,
)
from fleetlake.session import run_concurrently
from fleetlake.silver.dimensions import build_installers, build_vehicles_by_owner
from fleetlake.sources.current_rows import LatestRowsTable
from fleetlake.sources.extracts import (
    LOAD_TIME,
    ORDER_STATUSES,
    PRICES,
    STEP_DATES,
    Contracts,
    FleetLog,
    Installers,
)
from fleetlake.sources.tables import Table, read_or_build

FACT = "fct_installations"
PLATE_FACT = "fct_installations_by_plate"
# The number of fact rows that a weighted row represents, and the sum of their prices.
COPIES = "copies"
AMOUNT = "amount"

_PROGRESS_COLUMNS = (*STEP_DATES, *ORDER_STATUSES)
_LOCATION_COLUMNS = ("cidade_entrega", "uf_entrega")
_ORDER_FIELDS = ("imei", "nome_instalador", *_PROGRESS_COLUMNS, "cidade", "uf")
_CONTRACT_FIELDS = ("cpf", "data_contrato", "status_contrato")
_MEASURES = (
    "data_contrato",
    "status_contrato",
    "valor_instalacao",
    *_PROGRESS_COLUMNS,
    *_LOCATION_COLUMNS,
)

FACT_COLUMNS = (
    "id_instalacao",
    "id_associado",
    "id_veiculo",
    "id_dispositivo",
    "id_instalador",
    *_MEASURES,
    LOAD_TIME,
)
PLATE_FACT_COLUMNS = (
    "placa",
    "id_associado",
    "id_dispositivo",
    "id_instalador",
    "linha_veiculo",
    *_MEASURES,
)


def build_weighted_installations(
    contracts: Contracts,
    log: FleetLog,
    vehicles: DataFrame,
    installers: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Return the requested fact columns, which may include ``amount``, with a ``copies`` weight per row.

    A contract fans out to one fact row per matching vehicle dimension row and same-name installer. Both
    dimensions are pre-aggregated before the join, to the grain that the requested columns need. This avoids
    row explosion in mart inputs from plates with many owners or installer chains with many branches.
    """

    def null_unless_required(value: Column, *dependent_columns: str) -> Column:
        return F.when(F.lit(any(name in columns for name in dependent_columns)), value)

    # Installers are unique by name and city, so each sum is a single price when grouping by city.
    city_grain_columns = ("cidade_entrega", "valor_instalacao")
    installer_groups = installers.groupBy(
        "nome_instalador",
        "id_instalador",
        null_unless_required(F.col("cidade_base"), *city_grain_columns).alias(
            "cidade_base"
        ),
        null_unless_required(F.col("uf"), "uf_entrega").alias("uf_base"),
    ).agg(
        F.count("*").alias("namesakes"),
        *(F.sum(price).alias(price) for price in PRICES)
    )

    # Derive surrogate keys after the joins, since plates and tax numbers are much smaller to shuffle.
    latest_contracts = contracts.latest_by(
        "raw_placa", "placa", *_CONTRACT_FIELDS, LOAD_TIME
    )
    with_orders = latest_contracts.join(
        _latest_orders_by_raw_plate(log, columns),
        _vehicle_join_key("placa") == _vehicle_join_key("logged_plate"),
        "left",
    )
    with_owners = _with_owner_counts(
        with_orders,
        vehicles,
        is_heavy=null_unless_required(rules.is_heavy(), "valor_instalacao", AMOUNT),
    )
    derived_columns = {
        "id_veiculo": surrogate_key("placa"),
        "id_associado": surrogate_key("cpf"),
        "id_instalacao": surrogate_key("placa", surrogate_key("cpf")),
        AMOUNT: multiply_money("valor_instalacao", "owners"),
        COPIES: F.col("owners") * F.col("namesakes"),
    }
    join_fn = (
        multiplying_join
        if any(name in columns for name in city_grain_columns)
        else lookup_join
    )
    with_installers = join_fn(
        with_owners, installer_groups, "nome_instalador", spread_by="placa"
    )
    return (
        _enrich_orders(with_installers)
        .fillna({"namesakes": 1})
        .withColumns(derived_columns)
        .select(*columns, COPIES)
    )


def _vehicle_join_key(plate_column: str) -> Column:
    """Return the join key shared by contracts, orders and vehicles, so that both joins reuse one shuffle."""
    return key_to_bytes(surrogate_key(plate_column))


def _with_owner_counts(
    contracts: DataFrame, vehicles: DataFrame, is_heavy: Column
) -> DataFrame:
    """Return one row per contract and vehicle class (heavy or other) of its plate, with an ``owners`` count.

    A plate missing from the vehicle dimension counts once, as not heavy.
    """
    by_vehicle = vehicles.groupBy(key_to_bytes("id_veiculo").alias("vehicle"))
    owner_counts = by_vehicle.agg(
        F.count("*").alias("listed"), F.count_if(is_heavy).alias("heavy")
    )
    class_counts = {
        V.HEAVY: "heavy",
        "other": F.coalesce(F.col("listed") - F.col("heavy"), F.lit(1)),
    }
    joined = contracts.join(
        owner_counts, _vehicle_join_key("placa") == F.col("vehicle"), "left"
    )
    return joined.select(
        *contracts.columns, unpivot_values("linha_veiculo", "owners", class_counts)
    ).where("owners > 0")


def _latest_orders_by_raw_plate(log: FleetLog, columns: Sequence[str]) -> DataFrame:
    """Return the latest order per raw plate. Progress and location fields are read only if ``columns`` needs them."""
    needs_details = any(
        name in columns for name in (*_PROGRESS_COLUMNS, *_LOCATION_COLUMNS)
    )
    fields = _ORDER_FIELDS if needs_details else ("imei", "nome_instalador")
    null_placeholders = (
        F.lit(None).alias(name) for name in _ORDER_FIELDS if name not in fields
    )
    latest = log.latest_by("raw_placa", "placa", *fields)
    return latest.select(
        F.col("placa").alias("logged_plate"), *fields, *null_placeholders
    )


def build_installations(
    contracts: Contracts, log: FleetLog, vehicles: DataFrame, installers: DataFrame
) -> DataFrame:
    """Build the fact table in its stored form, with weighted rows expanded to one row per copy."""
    return expand_copies(
        build_weighted_installations(contracts, log, vehicles, installers)
    )


def with_copy_count(facts: DataFrame) -> DataFrame:
    """Add a ``copies`` weight of 1 unless the facts are already weighted."""
    return (
        facts
        if COPIES in facts.columns
        else facts.withColumn(COPIES, F.lit(1).cast("long"))
    )


def expand_copies(facts: DataFrame) -> DataFrame:
    """Expand weighted facts to one row per copy. Return unweighted facts unchanged."""
    return (
        repeat_rows(facts, COPIES, spread_by="id_veiculo")
        if COPIES in facts.columns
        else facts
    )


def build_installations_by_plate(
    contracts: Contracts, log: FleetLog, installers: Installers
) -> DataFrame:
    """Build one fact row per plate from its latest contract, its latest order and that order's installer."""
    latest_contracts = contracts.current(*_CONTRACT_FIELDS, "linha_veiculo").withColumn(
        "id_associado", surrogate_key("cpf")
    )
    with_orders = latest_contracts.join(log.current(*_ORDER_FIELDS), "placa", "left")
    latest_installers = installers.current("cidade_base", "uf", *PRICES)
    installer_lookup = latest_installers.withColumn(
        "id_instalador", surrogate_key("nome_instalador")
    ).withColumnRenamed("uf", "uf_base")
    with_installers = lookup_join(
        with_orders, installer_lookup, "nome_instalador", spread_by="placa"
    )
    return _enrich_orders(with_installers).select(*PLATE_FACT_COLUMNS)


def _enrich_orders(orders: DataFrame) -> DataFrame:
    """Derive the device key, price, delivery location and missing dates for orders joined to their installer.

    The price comes from the installer's price list, never from the log. If a tracker needed no shipping,
    its shipping and delivery dates default to the installation date. If it was preinstalled, its
    installation date defaults to the contract date.
    """
    handover_date = F.when(
        F.col("status_envio") == V.NO_SHIPPING, F.col("data_instalacao")
    )
    return orders.withColumns(
        {
            "id_dispositivo": surrogate_key("imei"),
            "valor_instalacao": rules.list_price(),
            "data_envio": F.coalesce("data_envio", handover_date),
            "data_entrega": F.coalesce("data_entrega", handover_date),
            "data_instalacao": F.coalesce(
                "data_instalacao",
                F.when(rules.has_preinstalled_tracker(), F.col("data_contrato")),
            ),
            "cidade_entrega": F.coalesce("cidade_base", "cidade"),
            "uf_entrega": F.coalesce("uf_base", "uf"),
        }
    )


def report_fact_dates(
    contracts: Contracts, log: FleetLog, silver_dir: str | None
) -> DataFrame:
    """Report unparseable contract and logistics dates, which are read as null when building the fact table."""
    findings = find_unreadable_dates(contracts, [CONTRACT_DATE]).unionByName(
        find_unreadable_dates(log, LOG_DATES)
    )
    return report_unreadable_dates(
        findings,
        Table(findings.sparkSession, silver_dir, "fct_installations_unreadable_dates"),
    )


def dimension_versions(
    spark: SparkSession, silver_dir: str | None
) -> dict[str, str | None]:
    """Return the current versions of the upstream dimensions. The fact table stores them as lineage metadata."""
    return {
        name: Table(spark, silver_dir, name).version
        for name in ("dim_installers", "dim_vehicles")
    }


def dimensions_newer_than_fact(spark: SparkSession, silver_dir: str) -> list[str]:
    """Return the upstream dimensions that have been overwritten since the stored fact table was built."""
    recorded_versions = Table(spark, silver_dir, FACT).notes.get("made_from", {})
    return [
        name
        for name, version in dimension_versions(spark, silver_dir).items()
        if version != recorded_versions.get(name)
    ]


def fct_installations(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the installation fact table, the stage between the dimensions and the marts.

    Reads the vehicle and installer dimensions from ``silver_dir``, building any missing one from the
    raw tables. With ``strict``, an unparseable date fails the job before the fact table is written.
    """
    if strict:
        strict_date_gate(spark, bronze_dir, silver_dir, strict=True)
    contracts = Contracts.read(spark, bronze_dir)
    log = FleetLog.read(spark, bronze_dir)

    def store_facts() -> DataFrame:
        vehicles = read_or_build(
            spark,
            silver_dir,
            "dim_vehicles",
            lambda: build_vehicles_by_owner(contracts),
        )
        installers = read_or_build(
            spark,
            silver_dir,
            "dim_installers",
            lambda: build_installers(Installers.read(spark, bronze_dir)),
        )
        installations = build_installations(contracts, log, vehicles, installers)
        return Table(spark, silver_dir, FACT).replace(
            installations, made_from=dimension_versions(spark, silver_dir)
        )

    facts, _ = run_concurrently(
        spark, store_facts, lambda: report_fact_dates(contracts, log, silver_dir)
    )
    return facts


def store_installations_by_plate(
    silver_dir: str | None, *extracts: Contracts | FleetLog | Installers
) -> DataFrame:
    """Store the latest raw rows as the baseline for later merges, then overwrite the per-plate fact table."""
    spark = extracts[0].rows.sparkSession
    writes = (
        partial(LatestRowsTable(spark, silver_dir, type(extract)).replace, extract)
        for extract in extracts
    )
    return Table(spark, silver_dir, PLATE_FACT).replace(
        build_installations_by_plate(*run_concurrently(spark, *writes))
    )


def fct_installations_by_plate(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Rebuild the installation fact table with exactly one row per plate."""
    return store_installations_by_plate(
        silver_dir,
        *(cls.read(spark, bronze_dir) for cls in (Contracts, FleetLog, Installers))
    )
