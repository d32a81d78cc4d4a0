"""Test stable table names and export paths, delivery propagation through all layers, and stale fact detection."""

import csv
import hashlib
import logging
from logging.handlers import BufferingHandler
from pathlib import Path

import pytest

from fleetlake.gold.marts import OPERATIONS, PARTNERS, PORTFOLIO
from fleetlake.jobs import JOBS
from fleetlake.plans.publishing import publish_warehouse, warehouse_apply_deliveries
from fleetlake.quality.dates import UnreadableDatesError
from fleetlake.sources.extracts import Installers
from fleetlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.made_up import (
    contract,
    delivered_file_rows,
    keyword_row,
    installer_row,
    log_row,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_published_tables_and_exports_reflect_last_successful_run(
    spark, failing_commit, tmp_path
):
    bronze = write_tables(
        tmp_path / "bronze", [contract("A")], [log_row("A")], [installer_row()]
    )
    locations = (
        bronze,
        *(f"{tmp_path}/{name}" for name in ("silver", "gold", "csv")),
        "fixed_silver",
        "fixed_gold",
    )

    def read_published_values(database: str, table_name: str, column: str) -> list[str]:
        files = Path(tmp_path, "csv", table_name).rglob("*.csv")
        exported = sorted(
            row[column]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        )
        assert exported == sorted(
            str(row[column])
            for row in spark.table(f"fixed_{database}.{table_name}").collect()
        )
        return exported

    assert len(collect_rows(publish_warehouse(spark, *locations))) == 8
    write_tables(
        bronze, [contract("B", cpf="2", dt_nascimento="ontem")], [log_row("B")]
    )
    with failing_commit.of(f"{tmp_path}/gold/{PARTNERS}"):
        publish_warehouse(spark, *locations)
    with pytest.raises(UnreadableDatesError):
        publish_warehouse(spark, *locations, table="dim_members", strict=True)
    assert read_published_values("silver", "dim_members", "cpf") == ["11111111111"]

    publish_warehouse(spark, *locations, table="dim_members")
    assert read_published_values("silver", "dim_members", "cpf") == ["11111111111", "2"]
    assert read_published_values("gold", OPERATIONS, "total_veiculos") == ["1"]
    publish_warehouse(spark, *locations)
    assert read_published_values("gold", OPERATIONS, "total_veiculos") == ["2"]


def test_deliveries_are_applied_to_every_layer_exactly_once(
    spark, failing_commit, tmp_path
):
    unbranded = contract("A", marca=None)
    bronze = write_tables(
        tmp_path / "bronze",
        [unbranded],
        [log_row("A")],
        [installer_row()],
        [keyword_row("X", "Y")],
    )
    price_update = (
        "Oficina Um,Vila Norte,PR,,SIM,SIM,120,150,,2025-03-01 00:00:00 UTC".upper()
    )
    lines = delivered_file_rows(
        1,
        "ref_marcas",
        "palavra_chave,marca_normalizada",
        "X,Y",
        "BETA,GAMA",
        "one field",
    )
    lines += delivered_file_rows(
        2, "instaladores", ",".join(Installers.schema.names), price_update
    )
    locations = (
        write_tables(tmp_path / "landing", lines=lines),
        bronze,
        f"{tmp_path}/silver",
        f"{tmp_path}/gold",
    )

    def apply_deliveries() -> dict:
        report_df = warehouse_apply_deliveries(spark, *locations).where(
            "rows_added + rows_removed > 0"
        )
        return collect_by_key(
            report_df,
            "table_name",
            "rows_before",
            "rows_after",
            "rows_added",
            "rows_removed",
        )

    downstream_changes = dict.fromkeys(
        ("dim_installers", "dim_vehicles", "fct_installations", PARTNERS), (1, 1, 1, 1)
    )
    assert apply_deliveries() == {
        "ref_marcas": (1, 3, 2, 0),
        "instaladores": (1, 2, 1, 0),
        **downstream_changes,
    }
    assert collect_by_key(
        read_table(spark, locations[2], "dim_vehicles"), "placa", "marca"
    ) == {"A": "GAMA"}
    assert apply_deliveries() == {}

    write_tables(
        locations[0],
        lines=delivered_file_rows(
            3, "ref_marcas", "palavra_chave,marca_normalizada", "Q,Z"
        ),
    )
    with failing_commit.of(f"{tmp_path}/gold/{PORTFOLIO}"):
        apply_deliveries()
    assert (
        apply_deliveries() == {}
        and spark.read.parquet(f"{bronze}/ref_marcas.parquet").count() == 4
    )


def test_reports_orphaned_orders_of_removed_installer(spark, tmp_path):
    log = [
        log_row("A"),
        log_row(
            "B", status_envio="ENVIADO", status_instalacao="PENDENTE", dt_entrega=None
        ),
    ]
    log += [
        log_row("C", auto_eletrica_compativel="FICA"),
        log_row("D", status_envio="PENDENTE"),
    ]
    contracts = [
        contract(row["placa"], cpf=str(number)) for number, row in enumerate(log)
    ]
    bronze = write_tables(
        tmp_path / "bronze", contracts, log, [installer_row(), installer_row("FICA")]
    )
    silver = f"{tmp_path}/silver"
    log_handler = BufferingHandler(1_000)
    log_handler.addFilter(lambda record: silver in record.getMessage())
    logging.getLogger("fleetlake.plans.refresh").addHandler(log_handler)

    JOBS["warehouse_full_refresh"](spark, bronze, silver, gold_database="moved_gold")
    assert spark.table(f"moved_gold.{PARTNERS}").count() == 2
    assert (
        JOBS["unlinked_partner_orders"](spark, silver).isEmpty()
        and not log_handler.buffer
    )

    updated_bronze = write_tables(
        tmp_path / "reissued", installers=[installer_row("FICA", cidade="Outra")]
    )
    JOBS["dim_installers"](spark, updated_bronze, silver)
    expected_values = ("PARCEIRO NÃO VINCULADO", 2, 1, 0, 0, 200, 1, 1, 4.0, 1.0)
    expected = [
        (installer_id, *expected_values)
        for installer_id in (hashlib.md5(b"OFICINA UM").hexdigest(), None)
    ]
    assert_same_rows(
        collect_rows(JOBS["unlinked_partner_orders"](spark, silver)), expected
    )
    JOBS["run_gold_marts"](spark, None, silver)
    assert (
        "fct_installations is older than dim_installers;"
        in log_handler.buffer[0].getMessage()
    )
