"""Tests for reading raw tables and for atomic, idempotent table writes."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlake.session import run_concurrently
from fleetlake.sources.csv_files import read_csv, write_csv
from fleetlake.sources.extracts import Contracts, FleetLog, Installers, SchemaError
from fleetlake.sources.ledger import Ledger
from fleetlake.sources.scratch import materialize, shared_folder
from fleetlake.sources.tables import KeyedTable, Table, read_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows, rows_scanned
from tests.made_up import utc_time, contract, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_schema_error_lists_missing_columns(spark, small_dir):
    with pytest.raises(
        SchemaError, match="associados lacks the columns: cpf, situacao"
    ):
        Contracts(Contracts.read(spark, small_dir).rows.drop("situacao", "cpf"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="base_frota"):
        FleetLog.read(spark, str(tmp_path))


def test_numeric_imei_is_cast_to_string(spark, small_dir):
    numeric_imei_df = FleetLog.read(spark, small_dir).rows.withColumn(
        "imei_aparelho", F.lit(123456789012345)
    )
    assert collect_rows(FleetLog(numeric_imei_df).select("imei").distinct()) == [
        ("123456789012345",)
    ]


def test_reads_raw_table_from_csv(unusual_spark, tmp_path):
    # Synthetic installer record.
    line = 'Oficina Três,Vila Sul,SC,(11) 3000-0000,SIM,,"R$ 90,00","",NÃO,2025-02-05 01:55:35.100294 UTC'
    (tmp_path / "instaladores.csv").write_text(
        f"{','.join(Installers.schema.names)}\n{line}\n", encoding="utf-8"
    )
    fields = (
        "nome_instalador",
        "raw_atende_pesados",
        "preco_padrao",
        "raw_valor_pesados",
        "ingested_at",
    )
    rows = collect_rows(Installers.read(unusual_spark, str(tmp_path)).select(*fields))
    assert rows == [
        ("OFICINA TRÊS", None, 90, "", utc_time("2025-02-05 01:55:35.100294"))
    ]


def test_deduplication_breaks_ties_on_unselected_columns(spark, tmp_path):
    tied_rows = [
        contract("ABC1234", cpf="2", situacao="ATIVO"),
        contract("abc-1234", cpf="1", situacao="INATIVO"),
    ]
    contracts = Contracts.read(
        spark, write_tables(tmp_path, [*tied_rows, contract(" - "), contract(None)])
    )
    assert collect_rows(contracts.current("status_contrato")) == [("ABC1234", "ATIVO")]


def test_csv_round_trip_preserves_edge_case_values(unusual_spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#",
        "null",
        "\tç\xa0",
    ]
    texts.append("x" * 50_000)
    timestamps = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(2025, 9, 7, 4, 0, 0, 120, tzinfo=UTC),
        None,
    ]
    amount = Decimal(f"-{'9' * 29}.000000001")
    rows = [
        (text, timestamp, date(1582, 10, 10), amount, True, text)
        for text in texts
        for timestamp in timestamps
    ]
    schema = "first string, time timestamp, day date, amount decimal(38,9), flag boolean, last string"
    df = unusual_spark.createDataFrame([*rows, (None,) * 6], schema)
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(read_csv(unusual_spark, str(tmp_path / "out"), df.schema)),
        collect_rows(df),
    )


def test_csv_output_uses_standard_dialect(unusual_spark, tmp_path):
    df = unusual_spark.createDataFrame(
        [
            (
                None,
                "",
                'a "b", c',
                Decimal("0"),
                Decimal("1234.5"),
                8.3,
                datetime(2025, 1, 2, tzinfo=UTC),
            )
        ],
        "a string, b string, c string, d decimal(38,9), e decimal(38,9), f double, g timestamp",
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    expected_line = ',"","a ""b"", c",0,1234.5,8.3,2025-01-02 00:00:00.000000 UTC'
    assert file.read_text() == f"a,b,c,d,e,f,g\n{expected_line}\n"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    Table(spark, str(tmp_path), "t").replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="broken"):
        Table(spark, str(tmp_path), "t").replace(
            spark.range(9).select(F.raise_error("broken").cast("int").alias("n"))
        )
    assert collect_rows(read_table(spark, str(tmp_path), "t")) == [("a", 1)]
    assert collect_rows(
        Table(spark, str(tmp_path), "t").replace(pairs(spark, ("b", 2)))
    ) == [("b", 2)]


def test_reader_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), "t")
    snapshot_df = table.replace(pairs(spark, ("a", 1)))
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert [Path(folder).name for folder in table.superseded_folders()] == ["v000001"]


@pytest.mark.parametrize("partition_by", [(), ("key",)], ids=["plain", "partitioned"])
def test_upserts_update_and_delete_keys_across_compaction(
    spark, tmp_path, partition_by
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "t", ["key"], partition_by, max_upserts=3
        )

    expected = {}
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({None: 2}, ["b"]),
        ({}, ["a"]),
        ({"a": 4}, ["a"]),
        ({"b": 5}, [None]),
    ]
    for updates, deleted_keys in batches:
        open_table().upsert(
            pairs(spark, *updates.items()),
            pairs(spark, *((key, 0) for key in deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        assert (
            collect_by_key(read_table(spark, str(tmp_path), "t"), "key", "value")
            == expected
        )
    assert len(open_table().live_folders()) == 2
    assert collect_by_key(open_table().read_initial(), "key", "value") == batches[0][0]
    (tmp_path / "t" / "v000001" / "_commit.json").unlink()
    assert collect_by_key(open_table().read_initial(), "key", "value") == {
        None: 2,
        "a": 4,
    }


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    def make_range_df(start: int, end: int, value: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "md5(string(id)) AS k", f"{value} AS v"
        )

    table = KeyedTable(spark, str(tmp_path), "t", ["k"])
    table.replace(make_range_df(0, 50_000, 0))
    for index in range(20):
        table.upsert(
            make_range_df(index, index + 1, 1),
            retire=make_range_df(100, 101, 0) if index == 2 else None,
        )
    assert (
        table.live_folders()[0].endswith("v000001") and len(table.live_folders()) <= 8
    )
    assert collect_by_key(table.read().groupBy("v").count(), "v", "count") == {
        0: 49_979,
        1: 20,
    }
    assert spark.read.parquet(f"{tmp_path}/t/v*").count() < 50_100
    matched_df = table.matching(make_range_df(30_000, 30_001, 0))
    assert rows_scanned(matched_df) < 2_100 and matched_df.count() == 1
    assert not set(table.superseded_folders()) & set(table.live_folders())


def test_ledger_append_skips_existing_keys(spark, tmp_path):
    initial_df = pairs(spark, ("a", 1), (None, 1))
    ledger = Ledger(spark, str(tmp_path), "t", initial_df.schema)
    assert collect_rows(ledger.read()) == []
    ledger.append_new(initial_df, ["key"])
    ledger.append_new(pairs(spark, ("a", 2), (None, 2), ("b", 2)), ["key"])
    assert collect_by_key(ledger.read(), "key", "value") == {"a": 1, None: 1, "b": 2}


def test_ledger_ignores_task_output_from_interrupted_append(spark, tmp_path):
    df = pairs(spark, ("a", 1))
    df.write.parquet(
        f"{tmp_path}/t.parquet/_temporary/0/task_202501010000_0001_m_000000"
    )
    ledger = Ledger(spark, str(tmp_path), "t", df.schema)
    ledger.append_new(df, ["key"])
    assert collect_rows(ledger.read()) == [("a", 1)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_other_concurrent_steps_complete_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
