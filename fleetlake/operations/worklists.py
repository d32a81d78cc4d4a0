"""Worklists of vehicles that require follow-up, with one row per vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.joins import lookup_join
from fleetlake.quality.raw_values import IMEI_DIGITS
from fleetlake.sources.extracts import LOAD_TIME, Contracts, FleetLog, Installers


def unsigned_term_worklist(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List contracts in good standing whose tracker is installed without a signed consent form.

    Contact details come from the member's latest record across all of their vehicles.
    """
    contracts = Contracts.read(spark, bronze_dir)
    fleet_log = FleetLog.read(spark, bronze_dir)
    shipments = fleet_log.current(
        "nome_instalador", "data_instalacao", "status_instalacao", "termo_assinado"
    )
    good_standing_contracts = contracts.current("cpf", "status_contrato").where(
        rules.in_good_standing()
    )
    contacts = contracts.having("cpf").latest_by("cpf", "telefone", "email")
    days_open = F.datediff(fleet_log.last_day(), "data_instalacao").alias("days_open")
    missing_consent = good_standing_contracts.join(
        shipments.where(rules.lacks_consent()), "placa"
    )
    return lookup_join(missing_consent, contacts, "cpf", spread_by="placa").select(
        "placa",
        "cpf",
        "telefone",
        "email",
        "nome_instalador",
        "data_instalacao",
        days_open,
    )


def get_cancelled_contracts(contracts: Contracts) -> DataFrame:
    """Return plates whose current contract is cancelled, with the start of the latest cancellation period.

    That period consists of the cancelled rows after the plate's latest non-cancelled row, so two
    aggregations find it without a sequential scan of each plate's history.
    """
    status_history = contracts.having("placa").rows.select(
        Contracts.field("placa").alias("placa"),
        Contracts.field("status_contrato").alias("status_contrato"),
        F.struct(*Contracts.order("status_contrato")).alias("row"),
    )
    is_cancelled = rules.is_cancelled().eqNullSafe(True)
    latest_non_cancelled = (
        status_history.where(~is_cancelled)
        .groupBy("placa")
        .agg(F.max("row").alias("last_break"))
    )
    return (
        lookup_join(status_history.where(is_cancelled), latest_non_cancelled, "placa")
        .where(F.isnull("last_break") | (F.col("row") > F.col("last_break")))
        .groupBy("placa")
        .agg(F.min(f"row.{LOAD_TIME}").alias("cancelled_since"))
    )


def trackers_to_recover(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List trackers that are still installed although the vehicle's contract is cancelled.

    These trackers can be recovered and reused. Each row includes the vendor, the installer and the start
    of the cancellation period.
    """
    return (
        FleetLog.read(spark, bronze_dir)
        .current("imei", "empresa", "nome_instalador", "uf", "status_instalacao")
        .where(rules.is_installed())
        .drop("status_instalacao")
        .join(get_cancelled_contracts(Contracts.read(spark, bronze_dir)), "placa")
    )


def heavy_vehicle_misassignments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List heavy vehicles assigned to an installer that does not serve them or has no price for them.

    ``problem`` is ``not_served`` or ``no_price``. In both cases the price in the fact table is invalid.
    """
    problem = F.when(~F.col("atende_pesados"), "not_served").when(
        F.isnull("preco_pesados") | (F.col("preco_pesados") <= 0), "no_price"
    )
    installers = Installers.read(spark, bronze_dir).current(
        "atende_pesados", "preco_pesados"
    )
    ineligible_installers = installers.withColumn("problem", problem).where(
        F.isnotnull("problem")
    )
    heavy_vehicles = (
        Contracts.read(spark, bronze_dir)
        .current("linha_veiculo")
        .where(rules.is_heavy())
    )
    orders = heavy_vehicles.join(
        FleetLog.read(spark, bronze_dir).current(
            "nome_instalador", "status_instalacao"
        ),
        "placa",
    )
    return lookup_join(
        orders, ineligible_installers, "nome_instalador", "inner"
    ).select(
        "placa", "problem", "nome_instalador", "preco_pesados", "status_instalacao"
    )


def _get_installer_offers(installers: Installers) -> DataFrame:
    """Return one row per current installer and vehicle class (``heavy`` or not) served at a positive ``price``."""
    light_price = F.when(rules.says_yes("raw_atende_leves"), F.col("preco_padrao"))
    prices = F.array(
        light_price, F.when(F.col("atende_pesados"), F.col("preco_pesados"))
    )
    return (
        installers.current(
            "uf",
            "cidade_base",
            "raw_atende_leves",
            "atende_pesados",
            "preco_padrao",
            "preco_pesados",
        )
        .select("*", F.posexplode(prices).alias("heavy", "price"))
        .where("price > 0")
        .select(
            "nome_instalador",
            "uf",
            F.col("cidade_base").alias("cidade"),
            F.col("heavy").cast("boolean"),
            "price",
        )
    )


def installer_reassignments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Suggest an installer for each pending order that has an active contract but no eligible installer.

    This covers orders whose installer is missing, unlisted, or has no priced offer for the vehicle class.
    The suggestion is the cheapest in the order's city, falling back to its state; ``reach`` gives the match level.
    """
    offers = _get_installer_offers(Installers.read(spark, bronze_dir))

    def with_join_key(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumn("job", F.struct("heavy", *columns))

    active_contracts = (
        Contracts.read(spark, bronze_dir)
        .current("linha_veiculo", "status_contrato")
        .where(rules.is_active())
    )
    orders = (
        FleetLog.read(spark, bronze_dir)
        .current("nome_instalador", "status_instalacao", "uf", "cidade")
        .where(rules.is_pending_installation())
        .join(active_contracts, "placa")
        .withColumn("heavy", rules.is_heavy())
    )
    orders_to_reassign = lookup_join(
        with_join_key(orders, "nome_instalador"),
        with_join_key(offers, "nome_instalador"),
        "job",
        "left_anti",
    )
    for match_level, location_cols in {
        "city": ("uf", "cidade"),
        "state": ("uf",),
    }.items():
        local_offers = with_join_key(offers, *location_cols).where(
            is_non_empty(location_cols[0]) & is_non_empty(location_cols[-1])
        )
        cheapest_offers = local_offers.groupBy("job").agg(
            F.min(F.struct("price", "nome_instalador")).alias(match_level)
        )
        orders_to_reassign = lookup_join(
            with_join_key(orders_to_reassign, *location_cols), cheapest_offers, "job"
        )
    best_offer = F.coalesce("city", "state")
    return orders_to_reassign.select(
        "placa",
        "uf",
        "cidade",
        "heavy",
        F.col("nome_instalador").alias("logged_installer"),
        best_offer["nome_instalador"].alias("suggestion"),
        best_offer["price"].alias("price"),
        F.when(F.isnotnull("city"), "city")
        .when(F.isnotnull("state"), "state")
        .otherwise("none")
        .alias("reach"),
    )


def shared_tracker_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List trackers that are recorded as installed in several vehicles at once.

    ``most_recent`` flags the vehicle that most likely has the tracker: latest installation date, then
    latest load time, then smallest plate. Malformed and all-zero IMEIs are excluded.
    """
    installations = (
        FleetLog.read(spark, bronze_dir)
        .current("imei", "data_instalacao", "status_instalacao", LOAD_TIME)
        .where(
            rules.is_installed()
            & (F.length("imei") == IMEI_DIGITS)
            & (F.col("imei") != "0" * IMEI_DIGITS)
        )
    )
    sort_key = F.struct(
        F.isnull("data_instalacao"),
        -F.unix_date("data_instalacao"),
        -F.unix_micros(LOAD_TIME),
        "placa",
    )
    conflicts = (
        installations.groupBy("imei")
        .agg(
            F.count("*").alias("vehicles"),
            F.min(sort_key)["placa"].alias("likely_holder"),
        )
        .where("vehicles > 1")
    )
    return lookup_join(installations, conflicts, "imei", "inner").select(
        "imei",
        "placa",
        "vehicles",
        "data_instalacao",
        (F.col("placa") == F.col("likely_holder")).alias("most_recent"),
    )
