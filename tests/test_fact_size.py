"""Tests that the fact table's hex surrogate keys add little shuffle and storage overhead."""

import re

from fleetlake.silver.dimensions import build_installers, build_vehicles_by_owner
from fleetlake.silver.facts import build_installations, build_weighted_installations
from fleetlake.sources.extracts import Contracts, FleetLog, Installers
from fleetlake.sources.tables import Table


def test_contract_surrogate_keys_are_derived_after_joins(
    unusual_spark, empty_dir, capsys
):
    contracts, log, installers = (
        raw_table.read(unusual_spark, empty_dir)
        for raw_table in (Contracts, FleetLog, Installers)
    )
    build_weighted_installations(
        contracts, log, build_vehicles_by_owner(contracts), build_installers(installers)
    ).explain("formatted")
    shuffle_inputs = "".join(
        re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    )
    assert "placa" in shuffle_inputs and not re.search(
        "id_veiculo|id_associado", shuffle_inputs
    )


def test_unique_and_duplicate_fact_rows_share_joins(spark, empty_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    contracts, log, installers = (
        raw_table.read(session, empty_dir)
        for raw_table in (Contracts, FleetLog, Installers)
    )
    build_installations(
        contracts, log, build_vehicles_by_owner(contracts), build_installers(installers)
    ).explain()
    assert capsys.readouterr().out.count("- Exchange hashpartitioning(_lane") == 2


def test_hex_keys_are_compressed_on_disk(spark, tmp_path):
    Table(spark, str(tmp_path), "keys").replace(
        spark.range(10_000).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 10_000 * 24
    )
