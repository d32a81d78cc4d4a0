"""End-to-end tests from bronze to gold on a small synthetic dataset, with hand-computed expected values."""

import hashlib
from datetime import date
from functools import partial

import pytest

from fleetlake.plans.refresh import warehouse_full_refresh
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

UNDATED = {"dt_envio": None, "dt_entrega": None, "dt_instalacao": None}

CONTRACTS = [
    # Member 1 owns two vehicles. The dimension keeps only the latest, so the truck is priced as a car.
    contract("AAA-0001", cpf="1", linha="CAMINHÃO"),
    contract(
        "AAA0002",
        "2025-01-11",
        cpf="1",
        associado=" ana  NOVA*",
        marca="outros",
        modelo="Euro-Cargo 2.0",
    ),
    # Member 2's truck contract was cancelled.
    contract("BBB0001", cpf="2", linha="TERCEIROS", email="antigo@x.test"),
    contract(
        "BBB0001",
        "2025-03-01",
        cpf="2",
        linha="TERCEIROS",
        situacao="inativo",
        valor_fipe="R$ 90.000,50",
    ),
    # Member 3 already has a tracker, member 4 has no order yet, and member 5's installer shares its name with another.
    contract(
        "CCC0001",
        cpf="3",
        estado=None,
        dt_contrato="1/2/2025",
        valor_fipe="?",
        marca=None,
        modelo="Zeta",
    ),
    contract(
        "DDD0001", cpf="4", situacao="ATIVO IRREGULAR", dt_nascimento="31/02/1980"
    ),
    contract("EEE0001", cpf="5"),
]
LOG = [
    log_row(
        "aaa0001",
        "2025-01-12",
        imei_aparelho="01",
        status_envio="ENVIADO",
        status_instalacao="PENDENTE",
    ),
    log_row(
        "aaa0001",
        imei_aparelho="0-1",
        empresa_rastreamento="órbita",
        termo_assinado="não",
    ),
    log_row(
        "AAA0002",
        imei_aparelho="02",
        status_envio="N/A",
        dt_envio=None,
        dt_entrega=None,
    ),
    log_row(
        "BBB0001",
        imei_aparelho="03",
        status_instalacao="REMOVIDO",
        dt_entrega="11/01/2025",
    ),
    log_row(
        "CCC0001",
        imei_aparelho="",
        auto_eletrica_compativel=None,
        status_instalacao="já possui um",
        **UNDATED,
    ),
    log_row(
        "EEE0001",
        imei_aparelho=None,
        auto_eletrica_compativel="xará",
        status_instalacao="PENDENTE",
        **UNDATED,
    ),
]
INSTALLERS = [
    installer_row(loaded="2024-01-01", valor_leves="R$ 1,00"),
    installer_row(parceiro_azimute="sim"),
    installer_row("XARÁ", cidade="leste", uf="sp", valor_leves="R$ 70,00"),
    installer_row(
        "XARÁ",
        cidade="oeste",
        uf="ms",
        valor_leves="R$ 80,00",
        parceiro_azimute="AZIMUTE",
    ),
]
KEYWORDS = [keyword_row("CARGO", "ALFA"), keyword_row("EUROCARGO", "BETA-GAMA")]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    bronze = write_tables(root / "bronze", CONTRACTS, LOG, INSTALLERS, KEYWORDS)
    warehouse_full_refresh(spark, bronze, f"{root}/silver", f"{root}/gold")
    return partial(read_table, spark, str(root))


def collect_plate_facts(table_reader, plate: str, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            table_reader("silver/fct_installations")
            .where(f"id_veiculo = '{md5(plate)}'")
            .select(*columns)
        )
    )


def test_installers_with_same_name_share_an_id(stored):
    installers_df = stored("silver/dim_installers")
    assert collect_by_key(
        installers_df,
        "cidade_base",
        "id_instalador",
        "preco_padrao",
        "empresa_credenciada",
    ) == {
        "Vila Norte": (md5("OFICINA UM"), 100, "AZIMUTE"),
        "Leste": (md5("XARÁ"), 70, None),
        "Oeste": (md5("XARÁ"), 80, None),
    }


def test_all_member_attributes_come_from_latest_record(stored):
    members = collect_by_key(
        stored("silver/dim_members"), "cpf", "id_associado", "nome_associado", "email"
    )
    assert members["1"] == (md5("1"), "Ana Nova", None)
    assert members["2"] == (md5("2"), "Ana Teste", None)


def test_unparseable_birth_date_is_null_and_reported(stored):
    assert (
        collect_by_key(stored("silver/dim_members"), "cpf", "dt_nascimento")["4"]
        is None
    )
    assert collect_by_key(
        stored("silver/dim_members_unreadable_dates"), "raw_value", "row_count"
    ) == {"31/02/1980": 1}


def test_vehicle_dimension_keeps_one_vehicle_per_owner_and_resolves_brand(stored):
    brands = collect_by_key(stored("silver/dim_vehicles"), "placa", "marca")
    assert brands == {"AAA0002": "BETA GAMA", "CCC0001": "OUTROS"} | dict.fromkeys(
        ("BBB0001", "DDD0001", "EEE0001"), "ALFA"
    )


def test_device_dimension_has_latest_vendor_and_first_seen_timestamp(stored):
    assert collect_by_key(
        stored("silver/dim_devices"), "imei", "empresa", "data_primeira_aparicao"
    ) == {
        "01": ("ÓRBITA", utc_time("2025-01-12")),
        "02": ("SINAL", utc_time("2025-02-01")),
        "03": ("SINAL", utc_time("2025-02-01")),
    }


@pytest.mark.parametrize(
    "dimension", ["dim_installers", "dim_members", "dim_vehicles", "dim_devices"]
)
def test_dimension_has_single_processing_timestamp(stored, dimension):
    ((processed_at,),) = collect_rows(
        stored(f"silver/{dimension}").select("processed_at").distinct()
    )
    assert processed_at is not None


def test_fact_key_is_hash_of_plate_and_member_id(stored):
    assert collect_plate_facts(
        stored, "AAA0001", "id_instalacao", "id_dispositivo"
    ) == [(md5("AAA0001" + md5("1")), md5("01"))]


def test_price_uses_category_from_vehicle_dimension(stored):
    assert collect_plate_facts(stored, "BBB0001", "valor_instalacao") == [(150,)]
    assert collect_plate_facts(stored, "AAA0001", "valor_instalacao") == [(100,)]


def test_missing_milestone_dates_are_imputed(stored):
    date_columns = ("data_envio", "data_entrega", "data_instalacao")
    assert collect_plate_facts(stored, "AAA0002", *date_columns) == [
        (date(2025, 1, 15),) * 3
    ]
    assert collect_plate_facts(stored, "CCC0001", *date_columns) == [
        (None, None, date(2025, 2, 1))
    ]


def test_delivery_location_uses_each_installer_and_falls_back_to_order(stored):
    assert collect_plate_facts(stored, "EEE0001", "uf_entrega", "valor_instalacao") == [
        ("MS", 80),
        ("SP", 70),
    ]
    assert collect_plate_facts(stored, "CCC0001", "uf_entrega", "valor_instalacao") == [
        ("SC", None)
    ]
    assert collect_plate_facts(stored, "DDD0001", "uf_entrega", "valor_instalacao") == [
        (None, None)
    ]


def test_portfolio_mart_matches_expected_rows(stored):
    expected = [
        ("2025-01", "PR", "LEVES", 3, 4, 0, 40_000),
        ("2025-01", "PR", "PESADOS", 1, 0, 1, 90_000.5),
        ("2025-01", "PR", None, 1, 1, 0, None),
        ("2025-02", None, "LEVES", 1, 1, 0, None),
    ]
    assert_same_rows(collect_rows(stored("gold/agg_portfolio_profile")), expected)


def test_operations_mart_matches_expected_rows(stored):
    expected = [
        ("PR", 0, 0, 2, 1, 2),
        ("SC", 0, 0, 0, 0, 1),
        ("SP", 0, 1, 0, 0, 1),
        ("MS", 0, 1, 0, 0, 1),
    ]
    assert_same_rows(collect_rows(stored("gold/agg_operation_status")), expected)


def test_partner_mart_matches_expected_rows(stored):
    expected = [
        ("OFICINA UM", "Vila Norte", "PR", "AZIMUTE", 3, 2, 0, 1, 350, 0, 3, 1.7, 1.7),
        ("XARÁ", "Leste", "SP", None, 1, 0, 2, 0, 150, 0, 2, None, None),
        ("XARÁ", "Oeste", "MS", None, 1, 0, 2, 0, 150, 0, 2, None, None),
    ]
    assert_same_rows(collect_rows(stored("gold/agg_partner_ranking")), expected)
