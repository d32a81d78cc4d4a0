"""Tests for staged warehouse refreshes, failure recovery, catalog registration and exports."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlake.gold.marts import OPERATIONS, PARTNERS, PORTFOLIO
from fleetlake.jobs import JOBS
from fleetlake.plans.catalog import register_layer, superseded_versions
from fleetlake.plans.exports import ExportMismatchError, export_gold_csv, verify_copy
from fleetlake.plans.refresh import (
    SILVER_TABLES,
    run_gold_marts,
    run_silver_dimensions,
    warehouse_full_refresh,
)
from fleetlake.quality.dates import UnreadableDatesError
from fleetlake.silver.facts import FACT, fct_installations
from fleetlake.sources.extracts import FleetLog, SchemaError
from fleetlake.sources.tables import Table, read_table
from tests.compare import assert_matches_sql, collect_by_key, collect_rows
from tests.made_up import contract, installer_row, log_row, write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.statements import STATEMENTS

pytestmark = pytest.mark.usefixtures("side_by_side")

MISSING_BRONZE_DIR = "/no/such/folder"


@pytest.fixture(scope="module")
def layers(spark, odd_dir, tmp_path_factory) -> dict[str, str]:
    """Build silver and gold in three stages and return their paths. The gold stage runs without bronze input."""
    root = tmp_path_factory.mktemp("layers")
    silver, gold = f"{root}/silver", f"{root}/gold"
    run_silver_dimensions(spark, odd_dir, silver)
    fct_installations(spark, odd_dir, silver)
    run_gold_marts(spark, silver_dir=silver, gold_dir=gold)
    return {"silver_dir": silver, "gold_dir": gold}


def make_single_vehicle_lake(root: Path) -> tuple[str, str, str]:
    """Write bronze tables for a single installation and return the bronze, silver and gold paths."""
    bronze = write_tables(
        root / "bronze", [contract("AAA0001")], [log_row("AAA0001")], [installer_row()]
    )
    return bronze, f"{root}/silver", f"{root}/gold"


def live_versions(spark, silver: str, gold: str) -> dict[str, list[str]]:
    tables = [Table(spark, silver, name) for name in SILVER_TABLES]
    tables += [Table(spark, gold, name) for name in (PORTFOLIO, OPERATIONS, PARTNERS)]
    return {table.name: table.live_folders() for table in tables if table.exists}


@pytest.mark.parametrize("mart", [PORTFOLIO, OPERATIONS, PARTNERS])
def test_marts_built_in_stages_match_reference_sql(spark, layers, odd_dir, mart):
    assert_matches_sql(
        read_table(spark, layers["gold_dir"], mart), STATEMENTS[mart], odd_dir
    )


@pytest.mark.parametrize(
    ("job", "layer"),
    [
        ("partner_efficiency_ranking", "gold_dir"),
        ("partner_cost_audit", "gold_dir"),
        ("state_bottleneck_heatmap", "gold_dir"),
        ("operational_funnel", "silver_dir"),
        ("installation_360", "silver_dir"),
        ("portfolio_rollup", "silver_dir"),
        ("star_integrity_audit", "silver_dir"),
    ],
)
def test_reports_run_from_stored_layer_without_bronze(
    spark, layers, odd_dir, job, layer
):
    assert_matches_sql(
        JOBS[job](spark, MISSING_BRONZE_DIR, **{layer: layers[layer]}),
        STATEMENTS[job],
        odd_dir,
    )


@pytest.mark.parametrize("mart", [OPERATIONS, PARTNERS])
def test_marts_are_sorted_by_installation_count_descending(unusual_spark, layers, mart):
    installed_counts = [
        row.qtd_instalados
        for row in JOBS[mart](
            unusual_spark, MISSING_BRONZE_DIR, layers["silver_dir"]
        ).collect()
    ]
    assert installed_counts == sorted(installed_counts, reverse=True)


def test_portfolio_is_sorted_by_month_descending_with_nulls_lowest(
    unusual_spark, layers
):
    rows = JOBS[PORTFOLIO](
        unusual_spark, MISSING_BRONZE_DIR, layers["silver_dir"]
    ).collect()
    secondary_sorted = sorted(
        rows, key=lambda row: (row.uf is not None, row.uf, -row.contratos_ativos)
    )
    assert rows == sorted(
        secondary_sorted, key=lambda row: row.mes_referencia or "", reverse=True
    )


@pytest.mark.parametrize(
    ("layer", "table"),
    [("silver", "dim_vehicles"), ("silver", FACT), ("gold", PARTNERS)],
)
def test_interrupted_refresh_resumes_without_rebuilding(
    spark, failing_commit, tmp_path, layer, table
):
    bronze, silver, gold = make_single_vehicle_lake(tmp_path)
    with failing_commit.of(f"{tmp_path}/{layer}/{table}"):
        warehouse_full_refresh(spark, bronze, silver, gold)
    committed_versions = live_versions(spark, silver, gold)
    assert "dim_members" in committed_versions and table not in committed_versions
    assert set(
        collect_by_key(
            warehouse_full_refresh(spark, bronze, silver, gold),
            "table_name",
            "row_count",
        ).values()
    ) == {1}
    assert committed_versions.items() <= live_versions(spark, silver, gold).items()


def test_bronze_change_triggers_full_rebuild(spark, tmp_path):
    bronze, silver, gold = make_single_vehicle_lake(tmp_path)
    warehouse_full_refresh(spark, bronze, silver, gold)
    previous_versions = live_versions(spark, silver, gold)
    write_tables(bronze, [contract("AAA0001", "2025-06-01", situacao="INATIVO")])
    assert (
        collect_by_key(
            warehouse_full_refresh(spark, bronze, silver, gold),
            "table_name",
            "row_count",
        )[OPERATIONS]
        == 0
    )
    assert all(
        version != previous_versions[name]
        for name, version in live_versions(spark, silver, gold).items()
    )
    superseded = collect_by_key(
        superseded_versions(spark, gold), "table_name", "folder"
    )
    assert superseded == {
        name: previous_versions[name][0] for name in (PORTFOLIO, OPERATIONS, PARTNERS)
    }


def test_missing_column_fails_refresh_before_any_write(spark, tmp_path):
    bronze, silver, gold = make_single_vehicle_lake(tmp_path)
    missing_uf_df = spark.createDataFrame([], FleetLog.schema).drop("uf")
    missing_uf_df.write.parquet(f"{bronze}/base_frota.parquet", mode="overwrite")
    with pytest.raises(SchemaError, match="base_frota lacks the columns: uf"):
        warehouse_full_refresh(spark, bronze, silver, gold)
    assert not Path(silver).exists() and not Path(gold).exists()


@pytest.mark.parametrize(
    "job", [warehouse_full_refresh, run_silver_dimensions, fct_installations]
)
def test_strict_mode_rejects_unparseable_dates(spark, tmp_path, job):
    bronze, silver, gold = make_single_vehicle_lake(tmp_path)
    write_tables(bronze, log=[log_row("AAA0001", "2024-01-01", dt_envio="amanhã")])
    with pytest.raises(UnreadableDatesError, match="1 date"):
        job(spark, bronze, silver, strict=True)
    assert live_versions(spark, silver, gold) == {}
    assert collect_by_key(
        read_table(spark, silver, "unreadable_dates"), "raw_value", "column_name"
    ) == {"amanhã": "dt_envio"}


def test_strict_mode_accepts_valid_dates(spark, tmp_path):
    bronze, silver, _ = make_single_vehicle_lake(tmp_path)
    assert fct_installations(spark, bronze, silver, strict=True).count() == 1


def test_gold_stage_error_lists_missing_silver_tables(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="needed to build dim_installers, dim_members"
    ):
        run_gold_marts(spark, silver_dir=str(tmp_path))


def test_export_overwrites_previous_export(spark, tmp_path):
    bronze = make_single_vehicle_lake(tmp_path)[0]
    export_dir = f"{tmp_path}/exports"
    export_gold_csv(spark, bronze, export_dir=export_dir)
    export_gold_csv(
        spark,
        write_tables(bronze, [contract("B", cpf="2")], [log_row("B")]),
        export_dir=export_dir,
    )
    (file,) = Path(export_dir, OPERATIONS).rglob("*.csv")
    assert file.read_text().splitlines()[1:] == ["PR,0,0,2,0,2"]


def test_layers_require_separate_directories(spark, tmp_path):
    bronze, silver, _ = make_single_vehicle_lake(tmp_path)
    with pytest.raises(ValueError, match="separate"):
        warehouse_full_refresh(spark, bronze, silver, silver + "/")


def test_materialized_current_rows_are_reused_until_bronze_changes(spark, tmp_path):
    job = "heavy_vehicle_misassignments"
    bronze = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    JOBS["store_current_rows"](spark, bronze)
    result_df = JOBS[job](spark, bronze)
    assert all("_current/" in file for file in result_df.inputFiles())
    previous_rows = assert_matches_sql(result_df, STATEMENTS[job], bronze)
    write_tables(bronze, log=generate_edge_case_tables(seed=3)["log"])
    assert set(
        assert_matches_sql(JOBS[job](spark, bronze), STATEMENTS[job], bronze)
    ) != set(previous_rows)


def test_registered_layers_can_be_queried_by_name(spark, layers, odd_dir):
    views_df = register_layer(spark, layers["gold_dir"], "gold")
    assert {view for _, view in collect_rows(views_df)} == {
        PORTFOLIO,
        OPERATIONS,
        PARTNERS,
    }
    assert_matches_sql(
        spark.sql(f"SELECT * FROM gold.{PARTNERS}"), STATEMENTS[PARTNERS], odd_dir
    )


def test_export_preserves_mart_sort_order_across_files(unusual_spark, layers, tmp_path):
    export_gold_csv(
        unusual_spark, MISSING_BRONZE_DIR, **layers, export_dir=str(tmp_path)
    )
    files = sorted((tmp_path / PARTNERS).glob("*.csv"))
    exported_counts = [
        int(row["qtd_instalados"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    stored_rows = collect_rows(
        read_table(unusual_spark, layers["gold_dir"], PARTNERS).select("qtd_instalados")
    )
    assert len(files) > 1 and exported_counts == sorted(
        (count for (count,) in stored_rows), reverse=True
    )


@pytest.mark.parametrize("fault", ["lost repeat", "moved null", "emptied null"])
def test_verify_copy_detects_mismatches(spark, fault):
    df = spark.range(2).select(
        F.lit("x").alias("a"), F.lit(None).cast("string").alias("b")
    )
    corrupt_copies = {
        "lost repeat": df.distinct(),
        "moved null": df.toDF("b", "a"),
        "emptied null": df.fillna(""),
    }
    verify_copy(df, df, "t")
    with pytest.raises(ExportMismatchError):
        verify_copy(df, corrupt_copies[fault], "t")
