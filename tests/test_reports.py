"""Boundary tests for worklists and audits, using synthetic data and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from fleetlake.jobs import JOBS
from fleetlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.made_up import (
    utc_time,
    contract,
    keyword_row,
    installer_row,
    log_row,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

IDLE = {"status_instalacao": "PENDENTE"}


def test_invalid_rows_are_stored_with_their_failed_columns(spark, tmp_path):
    contracts = [
        contract("ABC-1D23"),
        contract(" ", valor_fipe=None),
        contract("AB1", cpf="123"),
    ]
    JOBS["bronze_value_validation"](
        spark, write_tables(tmp_path, contracts), f"{tmp_path}/audit"
    )
    invalid_df = read_table(spark, f"{tmp_path}/audit", "associados_invalid_rows")
    assert collect_by_key(invalid_df, "placa", "failed_columns") == {
        "AB1": ["cpf", "placa"]
    }


def test_primary_and_foreign_key_violations_are_stored(spark, tmp_path):
    resale_contracts = [contract("A", cpf="1"), contract("A", "2025-06-01", cpf="2")]
    bronze = write_tables(tmp_path, resale_contracts, [log_row("A", imei_aparelho="")])
    JOBS["star_integrity_audit"](spark, bronze, audit_dir=f"{tmp_path}/audit")
    violations_df = read_table(spark, f"{tmp_path}/audit", "star_integrity_violations")
    assert collect_by_key(
        violations_df, "column_name", "table_name", "kind", "rows"
    ) == {
        "id_veiculo": ("dim_vehicles", "primary", 2),
        "id_instalacao": ("fct_installations", "primary", 2),
        "id_dispositivo": ("fct_installations", "foreign", 2),
    }


def test_volume_monitor_flags_anomalous_loads_but_not_empty_sundays(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(45)]
    anomalies = {date(2025, 2, 4): 0, date(2025, 2, 5): 10, date(2025, 2, 6): 80}
    daily_counts = {day: 0 if day.isoweekday() == 7 else 40 for day in days} | anomalies
    log = [
        log_row("A", str(day))
        for day, row_count in daily_counts.items()
        for _ in range(row_count)
    ]
    flagged_df = JOBS["load_volume_monitor"](
        spark, write_tables(tmp_path, log=log)
    ).where("verdict != 'normal'")
    assert collect_by_key(flagged_df, "day", "verdict") == dict(
        zip(anomalies, ("missing", "low", "high"))
    )


def test_late_row_is_stale_but_replacement_tracker_is_not(spark, tmp_path):
    log = [
        log_row("LATE"),
        log_row("LATE", "2025-03-01", status_envio="ENVIADO", **IDLE),
    ]
    log += [log_row("SWAP"), log_row("SWAP", "2025-03-01", imei_aparelho="2", **IDLE)]
    stale_df = JOBS["stale_shipment_overrides"](spark, write_tables(tmp_path, log=log))
    assert collect_by_key(stale_df, "placa", "furthest_stage", "current_stage") == {
        "LATE": ("installed", "shipped")
    }


def test_late_row_without_tracker_is_stale_unless_tracker_was_removed(spark, tmp_path):
    pending_order = {"imei_aparelho": "", "status_envio": "PENDENTE", **IDLE}
    log = [
        log_row("LATE"),
        log_row("AGAIN"),
        log_row("AGAIN", "2025-02-10", status_instalacao="REMOVIDO"),
    ]
    log += [
        log_row(plate, "2025-03-01", **pending_order)
        for plate in ("LATE", "AGAIN", "FIRST")
    ]
    assert collect_rows(
        JOBS["stale_shipment_overrides"](spark, write_tables(tmp_path, log=log))
    ) == [
        (
            "LATE",
            "000000000000001",
            "no_tracker",
            "installed",
            utc_time("2025-02-01"),
            "contracted",
            utc_time("2025-03-01"),
        )
    ]


@pytest.mark.parametrize(
    ("as_of", "log_days", "contract_days"), [(None, 14, 0), (date(2025, 2, 21), 17, 3)]
)
def test_volume_monitor_flags_stopped_feed_as_missing(
    spark, tmp_path, as_of, log_days, contract_days
):
    days = [
        str(date(2025, 1, 1) + timedelta(offset))
        for offset in range(49)
        for _ in range(40)
    ]
    contracts = [contract("A", day) for day in days]
    log = [log_row("A", day) for day in days[: 35 * 40]]
    result_df = JOBS["load_volume_monitor"](
        spark, write_tables(tmp_path, contracts, log), as_of
    )
    missing_loads = collect_rows(
        result_df.where("verdict = 'missing'").select("source_table")
    )
    assert (
        missing_loads.count(("base_frota",)),
        missing_loads.count(("associados",)),
    ) == (log_days, contract_days)


def test_reassignment_excludes_heavy_only_installer_for_light_vehicle(spark, tmp_path):
    location = {"cidade": "Vila Sul", "uf": "SC"}
    installers = [
        installer_row("PESADA", atende_leves="NÃO", valor_leves="1", **location),
        installer_row("GERAL", **location),
    ]
    installers.append(
        installer_row("CALADA", atende_leves=None, valor_leves="2", **location)
    )
    log = [log_row("CAR", auto_eletrica_compativel="pesada", **IDLE)]
    bronze = write_tables(tmp_path, [contract("CAR")], log, installers)
    assert collect_by_key(
        JOBS["installer_reassignments"](spark, bronze), "placa", "suggestion"
    ) == {"CAR": "GERAL"}


def test_duplicate_installer_names_inflate_mart_payout(spark, tmp_path):
    installers = [installer_row(), installer_row(cidade="Outra", valor_leves="80")]
    bronze = write_tables(tmp_path, [contract("A")], [log_row("A")], installers)
    assert collect_rows(JOBS["partner_payout_overcount"](spark, bronze)) == [
        ("OFICINA UM", 1, 2, 100, 2, 360, 260)
    ]


def test_reassignment_prefers_same_city_over_cheaper_installer_in_state(
    spark, tmp_path
):
    installers = [
        installer_row("LOCAL", cidade="Vila Sul", uf="SC", atende_pesados="NÃO"),
        installer_row("BARATA", cidade="Longe", uf="SC", valor_leves="10"),
    ]
    contracts = [
        *map(contract, ("CAR", "FINE", "REMOTE")),
        contract("TRUCK", linha="CAMINHÃO"),
    ]
    log = [log_row("CAR", **IDLE), log_row("REMOTE", uf="AC", **IDLE)]
    log += [
        log_row(plate, auto_eletrica_compativel="local", **IDLE)
        for plate in ("FINE", "TRUCK")
    ]
    suggestions_df = JOBS["installer_reassignments"](
        spark, write_tables(tmp_path, contracts, log, installers)
    )
    assert collect_by_key(suggestions_df, "placa", "suggestion", "price", "reach") == {
        "CAR": ("LOCAL", 100, "city"),
        "TRUCK": ("BARATA", 150, "state"),
        "REMOTE": (None, None, "none"),
    }


def test_keyword_precision_detects_substring_matches(spark, tmp_path):
    vehicles = {
        "A": ("Up 1.0", "ALFA-BETA"),
        "B": ("Super 9", "DELTA"),
        "C": ("Pickup", None),
        "D": ("Zeta", "DELTA"),
    }
    contracts = [
        contract(plate, modelo=model, marca=brand)
        for plate, (model, brand) in vehicles.items()
    ]
    bronze = write_tables(
        tmp_path, contracts, keywords=[keyword_row("UP", "ALFA-BETA")]
    )
    assert collect_rows(JOBS["keyword_precision"](spark, bronze)) == [
        ("UP", "ALFA BETA", 1, 2, 1, 0.5)
    ]


def test_idle_trackers_are_bucketed_by_age(spark, tmp_path):
    today = date(2025, 6, 1)
    delivery_dates = [
        f"{today - timedelta(age):%d/%m/%Y}" for age in (-1, 7, 8, 30, 31, 90, 91)
    ] + ["?"]
    log = [
        log_row(f"P{index}", str(today), dt_entrega=day, **IDLE)
        for index, day in enumerate(delivery_dates)
    ]
    bronze = write_tables(tmp_path, [contract(row["placa"]) for row in log], log)
    assert collect_rows(JOBS["idle_stock_aging"](spark, bronze)) == [
        ("OFICINA UM", 8, 2, 2, 2, 1, 1, 91)
    ]


def test_cancellation_date_is_start_of_latest_inactive_streak(spark, tmp_path):
    statuses = ["INATIVO", None, "INATIVO", "INATIVO"]
    contracts = [
        contract("A", f"2025-0{month}-01", situacao=status)
        for month, status in enumerate(statuses, start=1)
    ]
    trackers_df = JOBS["trackers_to_recover"](
        spark, write_tables(tmp_path, contracts, [log_row("A")])
    )
    assert collect_by_key(trackers_df, "placa", "cancelled_since") == {
        "A": utc_time("2025-03-01")
    }


def test_as_of_price_includes_entire_installation_day(spark, tmp_path):
    installers = [
        installer_row(),
        installer_row(loaded="2025-01-15 23:59", valor_leves="?"),
        installer_row(loaded="2025-01-16"),
    ]
    installation_dates = {
        "BEFORE": "31/12/2024",
        "EVE": "14/01/2025",
        "ON": "15/01/2025",
    }
    log = [
        log_row(plate, dt_instalacao=day) for plate, day in installation_dates.items()
    ]
    prices_df = JOBS["installation_price_as_of"](
        spark, write_tables(tmp_path, log=log, installers=installers)
    )
    assert collect_by_key(
        prices_df, "placa", "listed_at", "price_then", "price_now"
    ) == {
        "BEFORE": (None, None, 100),
        "EVE": (utc_time("2025-01-01"), 100, 100),
        "ON": (utc_time("2025-01-15 23:59"), None, 100),
    }


def test_fuzzy_name_matches_are_unique_and_non_transitive(spark, tmp_path):
    names = {"1": "Ana Souza", "2": "Ana Suza", "3": "ANA SOUZA", "4": "Anna Sousa"}
    contracts = [contract("A", cpf=cpf, associado=name) for cpf, name in names.items()]
    contracts += [contract("A", cpf=cpf, dt_nascimento="01/01/1900") for cpf in "56"]
    pairs_df = JOBS["duplicate_member_candidates"](
        spark, write_tables(tmp_path, contracts)
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [("1", "2", 1), ("1", "3", 0), ("2", "3", 1), ("1", "4", 2), ("3", "4", 2)],
    )


def test_shared_contact_links_at_most_twenty_members(unusual_spark, tmp_path):
    at_limit = [
        contract("A", cpf=str(100 + index), telefone="(11) 3000-0001")
        for index in range(20)
    ]
    over_limit = [
        contract("A", cpf=str(200 + index), email="loja@x.test") for index in range(21)
    ]
    transitive_chain = [
        contract("A", cpf=str(300 + n + offset), email=f"{n}@x.test")
        for n in range(39)
        for offset in (0, 1)
    ]
    groups_df = JOBS["member_contact_groups"](
        unusual_spark, write_tables(tmp_path, at_limit + over_limit + transitive_chain)
    )
    group_sizes = collect_rows(
        groups_df.where("group_size > 1").groupBy("group_id", "group_size").count()
    )
    assert_same_rows(group_sizes, [("100", 20, 20), ("300", 40, 40)])
