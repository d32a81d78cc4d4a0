"""Test dashboard views and time series against hand-computed results on synthetic ties, nulls and boundary cases."""

from datetime import date
from hashlib import md5

import pytest

from fleetlake.jobs import JOBS
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.made_up import contract, installer_row, log_row, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

INSTALLED = {}
IDLE = {"status_instalacao": "PENDENTE"}
SENT = {"status_envio": "ENVIADO", **IDLE}
UNKNOWN = {"status_envio": None, "status_instalacao": None}


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write source tables for six installers and their orders. E has a null price and F has a null state."""
    installers = {
        "A": ("PR", "100", [INSTALLED, INSTALLED, IDLE]),
        "B": ("PR", "50", [INSTALLED, INSTALLED]),
        "C": ("BA", "200", [INSTALLED, INSTALLED]),
        "D": ("BA", "100", [IDLE, UNKNOWN]),
        "E": ("AC", None, [SENT]),
        "F": (None, "100", [INSTALLED]),
    }
    orders = [
        (name, order)
        for name, (_, _, installer_orders) in installers.items()
        for order in installer_orders
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        [contract(f"P{i}", cpf=str(i)) for i in range(len(orders))],
        [
            log_row(f"P{i}", auto_eletrica_compativel=name, uf=None, **order)
            for i, (name, order) in enumerate(orders)
        ],
        [
            installer_row(name, uf=state, valor_leves=price)
            for name, (state, price, _) in installers.items()
        ],
    )


def test_tied_installers_share_a_rank(spark, network):
    ranking_df = JOBS["partner_efficiency_ranking"](spark, network)
    assert collect_by_key(
        ranking_df, "nome_instalador", "completion_rate", "national_rank", "state_rank"
    ) == {
        "A": (2 / 3, 3, 2),
        "B": (1, 1, 1),
        "C": (1, 1, 1),
        "D": (0, 6, 2),
        "E": (None, 5, 1),
        "F": (1, 4, 1),
    }


def test_tied_states_share_an_idle_rank(spark, network):
    heatmap_df = JOBS["state_bottleneck_heatmap"](spark, network)
    assert collect_by_key(
        heatmap_df,
        "uf_entrega",
        "total_veiculos",
        "transit_rate",
        "idle_rate",
        "idle_share",
        "idle_rank",
    ) == {
        "PR": (5, 0, 0.2, 0.5, 1),
        "BA": (4, 0, 0.25, 0.5, 1),
        "AC": (1, 1, 0, 0, 3),
    }


def test_funnel_includes_empty_stages_and_null_statuses(spark, network):
    metrics_by_state = {
        "PR": [(5, None), (5, 1), (5, 1), (4, 0.8)],
        "BA": [(4, None), (3, 0.75), (3, 1), (2, 2 / 3)],
        "AC": [(1, None), (1, 1), (0, 0), (0, None)],
    }
    stages = list(enumerate(["contracted", "shipped", "delivered", "installed"]))
    expected = [
        (state, *stage, *metrics)
        for state, rows in metrics_by_state.items()
        for stage, metrics in zip(stages, rows)
    ]
    assert_same_rows(collect_rows(JOBS["operational_funnel"](spark, network)), expected)


def test_state_average_ticket_is_weighted_by_order_count(spark, network):
    audit_df = JOBS["partner_cost_audit"](spark, network)
    assert collect_by_key(
        audit_df, "nome_instalador", "average_ticket", "state_ticket", "payout_share"
    ) == {
        "A": (100, 80, 0.3),
        "B": (50, 80, 0.1),
        "C": (200, 500 / 3, 0.4),
        "D": (100, 500 / 3, 0.1),
        "E": (None, None, None),
        "F": (100, 100, 0.1),
    }


def test_rollup_distinguishes_subtotals_from_null_groups(spark, tmp_path):
    contracts = [
        contract("A"),
        contract("B", cpf="2", estado=None, situacao="INATIVO", valor_fipe=None),
    ]
    rollup_df = JOBS["portfolio_rollup"](spark, write_tables(tmp_path, contracts))
    expected = []
    for level, month, line in [
        (0, "2025-01", "LEVES"),
        (1, "2025-01", None),
        (4, None, "LEVES"),
        (5, None, None),
    ]:
        expected += [
            (level, month, "PR", line, 1, 1, 0, 10_000),
            (level, month, None, line, 1, 0, 1, None),
        ]
        expected.append((level + 2, month, None, line, 2, 1, 1, 10_000))
    assert_same_rows(collect_rows(rollup_df), expected)


def test_one_fact_per_plate_despite_format_variants_multiple_owners_and_duplicate_installers(
    spark, tmp_path
):
    contracts = [
        contract("ab-1", cpf="1"),
        contract("AB1", cpf="2", linha="caminhão"),
        contract("C"),
        contract(" "),
    ]
    undated = {"dt_envio": None, "dt_entrega": None, "status_envio": "n/a"}
    already_equipped = {
        "dt_instalacao": None,
        "status_instalacao": "cliente já possui",
        "auto_eletrica_compativel": "outra",
    }
    log_rows = 2 * [log_row("A-B1", **undated)] + [
        log_row("C", imei_aparelho=None, **undated, **already_equipped)
    ]
    installers = [
        installer_row(),
        installer_row(
            loaded="2025-02-01", cidade=None, uf="BA", valor_pesados="R$ 1.000,50"
        ),
    ]
    facts_df = JOBS["fct_installations_by_plate"](
        spark, write_tables(tmp_path, contracts, log_rows, installers)
    )
    assert collect_by_key(
        facts_df,
        "placa",
        "id_associado",
        "valor_instalacao",
        "cidade_entrega",
        "uf_entrega",
    ) == {
        "AB1": (md5(b"2").hexdigest(), 1_000.5, "Vila Sul", "BA"),
        "C": (md5(b"11111111111").hexdigest(), None, "Vila Sul", "SC"),
    }
    assert collect_by_key(
        facts_df, "placa", "data_envio", "data_entrega", "data_instalacao"
    ) == {
        "AB1": (date(2025, 1, 15),) * 3,
        "C": (None, None, date(2025, 1, 9)),
    }


def test_retention_counts_cancellation_on_last_day_of_horizon(spark, tmp_path):
    def make_contract(
        plate: str, loaded_at: str, start_date: str = "01/01/2025", **overrides
    ) -> dict:
        return contract(plate, loaded_at, dt_contrato=start_date, **overrides)

    contracts = [
        make_contract("AT", "2025-01-31 23:59", situacao="INATIVO"),
        make_contract("AT", "2025-04-01"),
    ]
    contracts += [
        make_contract("AFTER", "2025-02-01", situacao="INATIVO"),
        make_contract("STAYS", "2025-01-05"),
    ]
    contracts += [
        make_contract("YOUNG", "2025-01-05", "02/01/2025"),
        make_contract("UNDATED", "2025-01-05", "?"),
    ]
    retention_df = JOBS["cohort_retention"](spark, write_tables(tmp_path, contracts))
    expected = [
        (30, 4, 4, 3, 0.75),
        (90, 4, 3, 1, 1 / 3),
        *((days, 4, 0, 0, None) for days in (180, 365, 730)),
    ]
    assert_same_rows(
        collect_rows(retention_df), [("2025-01", *row) for row in expected]
    )


def test_snapshots_forward_fill_plates_into_months_without_records(spark, tmp_path):
    contracts = [
        contract("A", "2025-01-31 23:59:59"),
        contract("A", "2025-03-01", estado="BA", situacao="INATIVO"),
    ]
    contracts += [
        contract("B", estado=None, valor_fipe=value) for value in ("5", "sem valor")
    ]
    state_rows = [("PR", 1, 1, 0, 10_000), (None, 1, 1, 0, 0)]
    expected_jan_feb = [
        (month, *row) for month in ("2025-01", "2025-02") for row in state_rows
    ]
    snapshots_df = JOBS["portfolio_month_end_snapshots"](
        spark, write_tables(tmp_path, contracts)
    )
    assert_same_rows(
        collect_rows(snapshots_df),
        [
            *expected_jan_feb,
            ("2025-03", "BA", 1, 0, 1, 0),
            ("2025-03", None, 1, 1, 0, 0),
        ],
    )


def test_backlog_counts_shipment_once_per_day_with_out_of_order_dates(spark, tmp_path):
    log_rows = [
        log_row(
            "A",
            "2025-01-01",
            dt_envio="31/12/2024",
            dt_entrega="02/01/2025",
            dt_instalacao="03/01/2025",
        ),
        log_row(
            "B",
            "2025-01-02",
            dt_envio="03/01/2025",
            dt_entrega="01/01/2025",
            dt_instalacao="?",
        ),
        log_row("C", "2025-01-03", uf=" "),
    ]
    backlog_df = JOBS["daily_logistics_backlog"](
        spark, write_tables(tmp_path, log=log_rows)
    )
    counts_by_day = {1: (1, 1, 0), 2: (0, 2, 0), 3: (0, 1, 1)}
    assert_same_rows(
        collect_rows(backlog_df),
        [("SC", date(2025, 1, day), *counts) for day, counts in counts_by_day.items()],
    )


def test_plates_are_linked_transitively_by_valid_chassis_numbers_only(spark, tmp_path):
    vin_1 = "9BW" + 14 * "1"
    vin_2 = "9BW" + 14 * "2"
    placeholder_vin = 17 * "0"
    plate_vin_pairs = [
        ("A", vin_1),
        ("B", vin_1.lower()),
        ("B", vin_2),
        ("C", f"{vin_2[:5]}-{vin_2[5:]}"),
    ]
    plate_vin_pairs += [
        ("D", placeholder_vin),
        ("E", placeholder_vin),
        ("F", vin_1[:16]),
        ("G", None),
    ]
    contracts = [contract(plate, chassi=vin) for plate, vin in plate_vin_pairs]
    groups_df = JOBS["vehicle_identity_groups"](
        spark, write_tables(tmp_path, contracts)
    )
    expected = dict.fromkeys("ABC", ("A", 3, "C")) | {
        plate: (plate, 1, plate) for plate in "DEFG"
    }
    assert (
        collect_by_key(groups_df, "placa", "vehicle_id", "plates", "current_placa")
        == expected
    )
