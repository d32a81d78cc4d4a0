"""Incremental merges match a full rebuild regardless of batching, replays or interruptions."""

from pathlib import Path

import pytest

from fleetlake.incremental.dimension_merges import (
    split_into_batches,
    merge_devices,
    merge_members,
)
from fleetlake.incremental.fact_merge import fct_incremental_merge
from fleetlake.incremental.restatement import portfolio_late_restatement
from fleetlake.jobs import JOBS
from fleetlake.sources.extracts import Contracts, FleetLog
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.tables import KeyedTable, Table, Versions, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    rows_scanned,
)
from tests.made_up import contract, installer_row, log_row, write_tables
from tests.statements import STATEMENTS

pytestmark = pytest.mark.usefixtures("side_by_side")

MERGES = {
    "dim_members_upsert": "dim_members",
    "dim_devices_backfill": "dim_devices",
    "fct_incremental_merge": "fct_installations_by_plate",
}


@pytest.mark.parametrize(
    ("merge", "raw", "key", "dimension"),
    [
        (merge_members, Contracts, "cpf", "dim_members"),
        (merge_devices, FleetLog, "imei", "dim_devices"),
    ],
)
def test_batch_merges_are_order_independent_and_idempotent(
    spark, odd_dir, merge, raw, key, dimension
):
    table = KeyedTable(spark, None, "merged", [key])
    batches = split_into_batches(raw.read(spark, odd_dir), "year")
    for batch in (
        batches[2],
        batches[0],
        batches[3],
        batches[1],
        batches[2]._replace(label="again"),
    ):
        merge(table, batch)
    assert_matches_sql(
        table.read().drop("_source_row", "processed_at"), STATEMENTS[dimension], odd_dir
    )


@pytest.mark.parametrize(("job", "table"), list(MERGES.items())[:2])
def test_dimension_merge_resumes_after_failed_commit(
    spark, failing_commit, odd_dir, tmp_path, job, table
):
    with failing_commit.of(f"{tmp_path}/{table}", after=2):
        JOBS[job](spark, odd_dir, str(tmp_path))
    assert len(Versions(spark, str(tmp_path), table).notes["batches"]) == 2
    assert_matches_sql(
        JOBS[job](spark, odd_dir, str(tmp_path)), STATEMENTS[job], odd_dir
    )
    batches = Versions(spark, str(tmp_path), table).notes["batches"]
    assert len(batches) == len(set(batches))


def test_fact_merge_needs_only_new_loads_and_writes_only_affected_plates(
    spark, failing_commit, tmp_path
):
    silver = f"{tmp_path}/silver"
    table_name = "fct_installations_by_plate"
    old_installers = [installer_row(), installer_row("CARA")]
    old_log = [
        *map(log_row, ("QUIET", "ORPHAN", "REMOVED")),
        log_row("REPRICED", auto_eletrica_compativel="cara"),
        log_row("WAITED", auto_eletrica_compativel="nova"),
    ]
    old_contracts = [
        contract(plate)
        for plate in ("QUIET", "REMOVED", "REPRICED", "WAITED", "RESENT")
    ]
    fct_incremental_merge(
        spark,
        write_tables(tmp_path / "old", old_contracts, old_log, old_installers),
        silver,
    )

    new_loads = write_tables(
        tmp_path / "new",
        [contract("ORPHAN", "2025-10-01"), contract("RESENT", "2025-10-02")],
        [log_row("REMOVED", "2025-11-01", status_instalacao="REMOVIDO")],
        [
            *old_installers,
            installer_row("CARA", "2025-10-05", valor_leves="300"),
            installer_row("NOVA", "2025-10-05"),
        ],
    )
    with failing_commit.of(f"{silver}/{table_name}"):
        fct_incremental_merge(spark, new_loads, silver)
    assert read_table(spark, silver, table_name).count() == 5
    for _ in range(2):
        assert collect_by_key(
            fct_incremental_merge(spark, new_loads, silver),
            "placa",
            "change",
            "valor_instalacao",
        ) == {
            "QUIET": ("unchanged", 100),
            "RESENT": ("unchanged", None),
            "ORPHAN": ("inserted", 100),
            "REMOVED": ("updated", 100),
            "REPRICED": ("updated", 300),
            "WAITED": ("updated", 100),
        }
    written_df = spark.read.parquet(
        Versions(spark, silver, table_name).live_folders()[1]
    )
    assert ("QUIET",) not in collect_rows(written_df.select("placa"))


def make_synthetic_load(
    load_date: str, load_number: int, state: str
) -> dict[str, list[dict]]:
    """Build two rows per raw table: one for a key shared by all loads and one for this load's own key."""
    log_fields = {
        "empresa_rastreamento": state,
        "status_instalacao": state,
        "auto_eletrica_compativel": f"W{load_number}",
    }
    return {
        "contracts": [
            contract(f"P{n}", load_date, cpf=str(n), estado=state, situacao=state)
            for n in (0, load_number)
        ],
        "log": [
            log_row(f"P{n}", load_date, imei_aparelho=str(n), **log_fields)
            for n in (0, load_number)
        ],
        "installers": [
            installer_row(f"W{n}", load_date, valor_leves=str(load_number))
            for n in (2, load_number)
        ],
    }


@pytest.mark.parametrize(
    "own_folders", [False, True], ids=["one folder", "a folder per load"]
)
@pytest.mark.parametrize("job", MERGES)
def test_incremental_runs_match_full_rebuild(spark, tmp_path, job, own_folders):
    """Cover equal-sized loads in one month, late-arriving loads on both sides of each cutoff, and a replayed load."""
    load_dates = ["2025-11-10", "2025-11-20", "2025-09-20", "2024-06-01"]
    loads = [
        make_synthetic_load(day, number, f"S{number}")
        for number, day in enumerate(load_dates, start=1)
    ]
    for run_index, new_loads in enumerate(
        [loads[:1], loads[1:2], [*loads[2:], loads[0]]]
    ):
        for load in new_loads:
            full_dir = write_tables(tmp_path / "all", **load)
            run_dir = write_tables(tmp_path / str(run_index), **load)
        JOBS[job](spark, run_dir if own_folders else full_dir, f"{tmp_path}/silver")
        assert_matches_sql(
            read_stored_table(spark, f"{tmp_path}/silver", MERGES[job]),
            STATEMENTS[MERGES[job]],
            full_dir,
        )


def read_stored_table(spark, location: str, name: str):
    return read_table(spark, location, name).drop("processed_at")


def test_incremental_source_skips_processed_files(spark, tmp_path):
    bronze = write_tables(tmp_path / "raw", [contract("OLD")])
    checkpoint = Table(spark, str(tmp_path), "record")
    IncrementalSource(spark, Contracts, bronze, checkpoint, None).commit("v1")
    write_tables(bronze, [contract("NEW")])
    new_df = IncrementalSource(spark, Contracts, bronze, checkpoint, "v1").new.select(
        "placa"
    )
    assert rows_scanned(new_df) == 1 and collect_rows(new_df) == [("NEW",)]
    assert (
        IncrementalSource(
            spark, Contracts, bronze, checkpoint, "rebuilt"
        ).new.rows.count()
        == 2
    )


def test_merges_propagate_to_marts_views_and_exports(spark, tmp_path):
    bronze = write_tables(
        tmp_path / "raw",
        [contract("A"), contract("B", cpf="2", dt_contrato="01/01/2024")],
    )
    silver = f"{tmp_path}/silver"
    gold = f"{tmp_path}/gold"
    mart = "agg_portfolio_profile"
    JOBS["warehouse_full_refresh"](spark, bronze, silver, gold)
    updates = [
        contract("A", "2025-11-01", estado="BA"),
        contract("B", "2024-01-01", cpf="2", estado="AC"),
    ]
    changes_df = JOBS["dim_members_upsert"](
        spark, write_tables(tmp_path / "load", updates), silver
    )
    assert collect_by_key(changes_df, "uf", "change") == {
        "BA": "updated",
        "PR": "unchanged",
    }
    store = Versions(spark, silver, "dim_members")
    assert spark.read.parquet(*store.live_folders()[1:]).count() == 1
    checkpoint = Table(spark, silver, "dim_members_intake")
    assert IncrementalSource(
        spark, Contracts, bronze, checkpoint, store.notes["origin"]
    ).new.rows.isEmpty()
    JOBS["run_gold_marts"](spark, None, silver, gold)
    assert collect_by_key(read_table(spark, gold, mart), "mes_referencia", "uf") == {
        "2025-01": "BA",
        "2024-01": "PR",
    }

    portfolio_late_restatement(
        spark,
        write_tables(bronze, [contract("A", "2025-12-05", dt_contrato=None)]),
        gold,
    )
    assert_matches_sql(
        JOBS["export_gold_csv"](spark, bronze, silver, gold), STATEMENTS[mart], bronze
    )
    JOBS["register_layer"](spark, gold, "restated")
    assert_matches_sql(spark.table(f"restated.{mart}"), STATEMENTS[mart], bronze)


def test_restatement_rewrites_only_changed_month_partitions(spark, tmp_path):
    contracts = [
        contract("STAYS", cpf="1", dt_contrato="01/01/2025"),
        contract("MOVES", cpf="2", dt_contrato="01/02/2025"),
        contract("MOVES", "2025-12-01", cpf="2", dt_contrato="01/03/2025"),
        contract("UNDATED", cpf="3", dt_contrato=None),
        contract(
            "UNDATED", "2025-12-02", cpf="3", dt_contrato=None, situacao="INATIVO"
        ),
    ]
    bronze = write_tables(tmp_path / "raw", contracts)
    gold = f"{tmp_path}/gold"
    mart = "agg_portfolio_profile"
    expected_changes = [
        ("2025-02", "PR", "LEVES", "removed", -1, -1, 0, -10_000),
        ("2025-03", "PR", "LEVES", "added", 1, 1, 0, 10_000),
        (None, "PR", "LEVES", "changed", 0, -1, 1, 0),
    ]
    assert_same_rows(
        collect_rows(portfolio_late_restatement(spark, bronze, gold)), expected_changes
    )
    assert_matches_sql(
        read_table(spark, gold, mart), STATEMENTS["agg_portfolio_profile"], bronze
    )
    base_dir, restated_dir = map(Path, Versions(spark, gold, mart).live_folders())
    assert (base_dir / "mes_referencia=2025-01").exists() and not (
        restated_dir / "mes_referencia=2025-01"
    ).exists()
    assert portfolio_late_restatement(spark, bronze, gold).isEmpty()
