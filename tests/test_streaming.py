"""Test that streaming jobs produce the same tables regardless of batch boundaries, arrival order and restarts."""

import bisect
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake.jobs import JOBS
from fleetlake.sources.extracts import FleetLog
from fleetlake.streaming.deadlines import (
    stream_contract_first_dispatch,
    stream_stalled_deliveries,
)
from fleetlake.streaming.ingest import stream_log_ingest
from fleetlake.streaming.live_tables import (
    stream_current_shipments,
    stream_operation_status,
)
from tests.compare import assert_matches_sql, collect_by_key, collect_rows
from tests.made_up import utc_time, contract, installer_row, log_row, write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.statements import STATEMENTS

pytestmark = pytest.mark.usefixtures("side_by_side")

IDLE = {"status_instalacao": "PENDENTE"}
SENT = {"status_envio": "ENVIADO", "status_instalacao": "PENDENTE"}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_current_shipments", "current_shipments"),
        ("stream_state_activity_windows", "state_activity_windows"),
        ("stream_operation_status", "operation_board"),
        ("stream_operation_status", "operation_board_positions"),
        ("stream_contract_first_dispatch", "first_dispatch_outcomes"),
        ("stream_stalled_deliveries", "delivery_waits"),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, failing_commit, odd_dir, tmp_path, job, table
):
    with failing_commit.of(f"{tmp_path}/{table}", after=1):
        JOBS[job](spark, odd_dir, str(tmp_path), files_per_batch=1)
    assert_matches_sql(
        JOBS[job](spark, odd_dir, str(tmp_path), files_per_batch=1),
        STATEMENTS[job],
        odd_dir,
    )


@pytest.mark.parametrize(
    "job", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, odd_dir, tmp_path, job
):
    JOBS[job](spark, odd_dir, str(tmp_path), files_per_batch=2)
    (commits_dir,) = tmp_path.glob("_checkpoints/*/commits")
    for commit_file in ("1", ".1.crc"):
        (commits_dir / commit_file).unlink()
    assert_matches_sql(
        JOBS[job](spark, odd_dir, str(tmp_path), files_per_batch=2),
        STATEMENTS[job],
        odd_dir,
    )


@pytest.mark.parametrize(
    "job", ["stream_contract_first_dispatch", "stream_stalled_deliveries"]
)
def test_deadlines_match_reference_sql_after_each_batch_with_late_data(
    spark, tmp_path, job
):
    tables = generate_edge_case_tables(seed=3)
    rng = random.Random(0)
    batch_boundaries = [
        utc_time("2025-01-10"),
        utc_time("2025-10-10"),
        utc_time("2025-12-10"),
    ]

    def assign_batch(row: dict) -> int:
        on_time_batch = bisect.bisect(batch_boundaries, row["ingested_at"])
        return min(on_time_batch + (rng.random() < 0.2), len(batch_boundaries))

    assignments = {
        name: [(assign_batch(row), row) for row in tables[name]]
        for name in ("contracts", "log")
    }
    for batch_id in range(len(batch_boundaries) + 1):
        batch = {
            name: [row for assigned_id, row in rows if assigned_id == batch_id]
            for name, rows in assignments.items()
        }
        bronze = write_tables(tmp_path / "bronze", **batch)
        assert_matches_sql(
            JOBS[job](spark, bronze, f"{tmp_path}/state"), STATEMENTS[job], bronze
        )


def test_log_ingestion_is_idempotent(spark, tmp_path):
    for _ in range(2):
        landing = write_tables(
            tmp_path / "landing", log=generate_edge_case_tables(seed=2)["log"], files=2
        )
        daily_summary_df = stream_log_ingest(
            spark, landing, f"{tmp_path}/bronze", files_per_batch=1
        )
        assert_matches_sql(daily_summary_df, STATEMENTS["stream_log_ingest"], landing)
    assert (tmp_path / "bronze" / "base_frota.parquet" / "load_day=2025-01-01").exists()


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    session = spark.newSession()
    state_dir = f"{tmp_path}/state"
    source_dir = tmp_path / "base_frota.csv"
    source_dir.mkdir()

    def write_source_file(plate: str) -> None:
        staging_file = tmp_path / "draft"
        staging_file.write_text(
            f"{','.join(FleetLog.schema.names)}\n{plate}{',' * 13}2025-01-01 00:00:00 UTC\n"
        )
        staging_file.rename(source_dir / f"{plate}.csv")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_current_shipments,
            session,
            str(tmp_path),
            state_dir,
            interval="1 second",
        )
        try:
            for expected_commits, plate in enumerate("AB", start=1):
                write_source_file(plate)
                deadline = time.monotonic() + 300
                while (
                    len(list(tmp_path.glob("state/current_shipments/*/_commit.json")))
                    < expected_commits
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert sorted(collect_rows(future.result().select("placa"))) == [("A",), ("B",)]


def test_vehicle_update_retracts_previous_status_counts(spark, tmp_path):
    bronze = write_tables(
        tmp_path / "bronze", [contract("A")], installers=[installer_row()]
    )

    def ingest_and_get_counts(*rows: dict) -> list[tuple]:
        return collect_rows(
            stream_operation_status(
                spark, write_tables(bronze, log=rows), f"{tmp_path}/state"
            )
        )

    assert ingest_and_get_counts(
        log_row("A", "2025-01-10", auto_eletrica_compativel=None, **SENT)
    ) == [("SC", 1, 0, 0, 0, 1)]
    assert ingest_and_get_counts(log_row("A", "2025-01-20")) == [("PR", 0, 0, 1, 0, 1)]
    assert ingest_and_get_counts(log_row("A", "2025-01-15", **IDLE)) == [
        ("PR", 0, 0, 1, 0, 1)
    ]


def test_late_row_corrects_missed_dispatch_outcome(spark, tmp_path):
    bronze = write_tables(tmp_path / "bronze", [contract("A", "2025-01-01")])

    def ingest_and_get_outcome(*rows: dict) -> str:
        outcomes_df = stream_contract_first_dispatch(
            spark, write_tables(bronze, log=rows), f"{tmp_path}/state"
        )
        return collect_by_key(outcomes_df, "placa", "outcome")["A"]

    assert (
        ingest_and_get_outcome(
            log_row("A", "2024-12-31", **SENT), log_row("B", "2025-01-31")
        )
        == "open"
    )
    assert ingest_and_get_outcome(log_row(None, "2025-01-31 00:00:01")) == "missed"
    assert ingest_and_get_outcome(log_row("A", "2025-01-31", **SENT)) == "dispatched"


def test_stalled_delivery_alert_is_raised_resolved_and_retracted(spark, tmp_path):
    def ingest_and_get_alerts(*rows: dict) -> list[tuple]:
        alerts_df = stream_stalled_deliveries(
            spark, write_tables(tmp_path / "bronze", log=rows), f"{tmp_path}/state"
        )
        return collect_rows(alerts_df.select("waiting_since", "resolved_at"))

    assert (
        ingest_and_get_alerts(
            log_row("A", "2025-01-01", **IDLE), log_row("B", "2025-01-16")
        )
        == []
    )
    assert ingest_and_get_alerts(log_row("B", "2025-01-17")) == [
        (utc_time("2025-01-01"), None)
    ]
    assert ingest_and_get_alerts(log_row("A", "2025-01-20")) == [
        (utc_time("2025-01-01"), utc_time("2025-01-20"))
    ]
    assert ingest_and_get_alerts(log_row("A", "2025-01-05")) == []
