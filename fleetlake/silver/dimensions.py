"""Dimension tables for installers, members, vehicles and trackers.

The ``build_`` functions only define transformations. The ``dim_`` jobs read the raw tables, overwrite the
stored dimension and return its rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions.keys import surrogate_key
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.keywords import with_keyword_hits
from fleetlake.operators.latest import first_by
from fleetlake.quality.dates import (
    BIRTH_DATE,
    find_unreadable_dates,
    report_unreadable_dates,
)
from fleetlake.session import run_concurrently
from fleetlake.sources.extracts import (
    LOAD_TIME,
    BrandKeywords,
    Contracts,
    FleetLog,
    Installers,
)
from fleetlake.sources.tables import Table, drop_hidden_columns

PROCESSED_AT = "processed_at"
# Struct of the raw ordering columns used to pick the latest row per key. Merges compare incoming rows against it.
SOURCE_ROW = "_source_row"

# The surrogate key of each dimension, used as a foreign key in the fact table.
DIMENSION_IDS = {
    "dim_installers": "id_instalador",
    "dim_members": "id_associado",
    "dim_vehicles": "id_veiculo",
    "dim_devices": "id_dispositivo",
}

MEMBER_DETAILS = ("dt_nascimento", "telefone", "email", "uf", "cidade")
_VEHICLE_DETAILS = ("modelo", "ano_fabricacao", "valor_fipe", "linha_veiculo")
_VEHICLE_FIELDS = ("chassi", "stated_brand", "model_token", *_VEHICLE_DETAILS)


def build_installers(installers: Installers) -> DataFrame:
    """Deduplicate installers by name and city, keeping the latest row of the raw name that sorts first.

    The log identifies installers only by name, so the surrogate key omits the city and same-name installers share it.
    """
    keyed = installers.rows.where(F.isnotnull("instalador")).withColumns(
        {
            "_name": Installers.field("nome_instalador"),
            "_city": Installers.field("cidade_base"),
        }
    )
    deduplicated = first_by(
        keyed,
        ["_name", "_city"],
        [F.asc("instalador"), *map(F.desc, Installers.order())],
    )
    cleaned = Installers(deduplicated).select(*Installers.fields)
    return cleaned.select(surrogate_key("nome_instalador").alias("id_instalador"), "*")


def _source_row(
    order_columns: list[str], mergeable: bool
) -> tuple[list[str], list[Column]]:
    """Return the raw ordering field names and their ``SOURCE_ROW`` struct, or two empty lists if not ``mergeable``."""
    fields = {f"raw_{name}": F.col(f"raw_{name}").alias(name) for name in order_columns}
    return (
        (list(fields), [F.struct(*fields.values()).alias(SOURCE_ROW)])
        if mergeable
        else ([], [])
    )


def build_members(contracts: Contracts, mergeable: bool = False) -> DataFrame:
    """Return the latest member record for each tax number. Include ``SOURCE_ROW`` if ``mergeable``."""
    raw_fields, source_columns = _source_row(
        Contracts.order(*MEMBER_DETAILS), mergeable
    )
    return contracts.latest_by(
        "cpf", "nome_associado", *MEMBER_DETAILS, *raw_fields
    ).select(
        surrogate_key("cpf").alias("id_associado"),
        "nome_associado",
        "cpf",
        *MEMBER_DETAILS,
        *source_columns,
    )


def build_vehicles_by_owner(contracts: Contracts) -> DataFrame:
    """Build the vehicle dimension without resolving brands, which the fact table and marts do not need.

    Keeps the latest vehicle for each raw tax number, so a fleet owner has only one row, while a
    plate that changed owners has several.
    """
    latest = contracts.where(F.isnotnull("placa")).latest_by(
        "raw_cpf", "placa", *_VEHICLE_FIELDS
    )
    return latest.withColumn("id_veiculo", surrogate_key("placa"))


def build_vehicles(contracts: Contracts, keywords: BrandKeywords) -> DataFrame:
    """Return the latest vehicle for each owner, with its brand resolved."""
    return _resolve_brands(build_vehicles_by_owner(contracts), keywords)


def build_vehicles_by_plate(contracts: Contracts, keywords: BrandKeywords) -> DataFrame:
    """Return the latest record for each plate, with its brand resolved."""
    vehicles = contracts.current(*_VEHICLE_FIELDS).withColumn(
        "id_veiculo", surrogate_key("placa")
    )
    return _resolve_brands(vehicles, keywords)


def _resolve_brands(vehicles: DataFrame, keywords: BrandKeywords) -> DataFrame:
    """Fill in missing brands by keyword matching. Vehicles with a stated brand keep it and skip the lookup."""
    match_input = vehicles.withColumn(
        "model_token", F.when(F.isnull("stated_brand"), F.col("model_token"))
    )
    brand = F.coalesce("stated_brand", F.get("hits", 0)["label"], F.lit(V.OTHER_BRAND))
    return with_keyword_hits(match_input, "model_token", keywords.dictionary()).select(
        "id_veiculo", "placa", "chassi", brand.alias("marca"), *_VEHICLE_DETAILS
    )


def build_devices(log: FleetLog, mergeable: bool = False) -> DataFrame:
    """Return the latest vendor and first ingestion time for each IMEI. Include ``SOURCE_ROW`` if ``mergeable``."""
    raw_fields, source_columns = _source_row(FleetLog.order("empresa"), mergeable)
    return (
        log.where(is_non_empty("imei_aparelho"))
        .latest_by(
            "imei", "empresa", *raw_fields, data_primeira_aparicao=F.min(LOAD_TIME)
        )
        .select(
            surrogate_key("imei").alias("id_dispositivo"),
            "imei",
            "empresa",
            "data_primeira_aparicao",
            *source_columns,
        )
    )


def store_dimension(table: Table, rows: DataFrame, **notes: str) -> DataFrame:
    """Overwrite a dimension with the same ``processed_at`` on every row. Return the rows without that column."""
    return drop_hidden_columns(
        table.replace(rows.withColumn(PROCESSED_AT, F.current_timestamp()), **notes)
    ).drop(PROCESSED_AT)


def report_birth_dates(
    contracts: Contracts, silver_dir: str | None, strict: bool = False
) -> DataFrame:
    """Report unparseable birth dates, which become null in the member dimension. With ``strict``, fail on any."""
    report_table = Table(
        contracts.rows.sparkSession, silver_dir, "dim_members_unreadable_dates"
    )
    return report_unreadable_dates(
        find_unreadable_dates(contracts, [BIRTH_DATE]), report_table, strict
    )


def dim_installers(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Rebuild the installer dimension: names, locations, contacts and the price list."""
    installers = build_installers(Installers.read(spark, bronze_dir))
    return store_dimension(Table(spark, silver_dir, "dim_installers"), installers)


def dim_members(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the member dimension: the latest personal data for each tax number.

    With ``strict``, an unparseable birth date fails the job before the dimension is overwritten.
    """
    contracts = Contracts.read(spark, bronze_dir)
    store = partial(
        store_dimension,
        Table(spark, silver_dir, "dim_members"),
        build_members(contracts, mergeable=True),
    )
    report_dates = partial(report_birth_dates, contracts, silver_dir, strict)
    if strict:
        report_dates()
        return store()
    return run_concurrently(spark, store, report_dates)[0]


def dim_vehicles(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle dimension, filling unknown brands from the keyword dictionary."""
    vehicles = build_vehicles(
        Contracts.read(spark, bronze_dir), BrandKeywords.read(spark, bronze_dir)
    )
    return store_dimension(Table(spark, silver_dir, "dim_vehicles"), vehicles)


def dim_vehicles_by_plate(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle dimension with one row per plate, so that fleet owners keep all their vehicles."""
    vehicles = build_vehicles_by_plate(
        Contracts.read(spark, bronze_dir), BrandKeywords.read(spark, bronze_dir)
    )
    return store_dimension(Table(spark, silver_dir, "dim_vehicles_by_plate"), vehicles)


def dim_devices(
    spark: SparkSession, bronze_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Rebuild the device dimension: each tracker's vendor and when it was first seen."""
    devices = build_devices(FleetLog.read(spark, bronze_dir), mergeable=True)
    return store_dimension(Table(spark, silver_dir, "dim_devices"), devices)
