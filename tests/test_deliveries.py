"""Tests for CSV ingestion into the raw tables. All lines are synthetic, and some are intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from fleetlake.bronze.deliveries import (
    bronze_load_brand_keywords,
    bronze_load_installers,
    bronze_load_manifest,
    read_affected_files,
)
from fleetlake.bronze.landing import land_files, read_numbered_lines
from fleetlake.silver.dimensions import dim_installers
from fleetlake.sources.extracts import DeliveredLines, Installers
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.tables import Table, read_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows, rows_scanned
from tests.made_up import delivered_file_rows, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")

HEADER = "palavra_chave,marca_normalizada"
GOOD_FILE = delivered_file_rows(
    1,
    "ref_marcas",
    "\ufeff" + HEADER,
    '007," a,""b"""',
    ',""',
    "",
    'a"b,c',
    "a,b,c",
    "c:\\,d",
)
BAD_FILE = delivered_file_rows(2, "ref_marcas", "chave,marca", "a,b")


def test_lines_are_accepted_or_quarantined_exactly_once(spark, tmp_path):
    landing_dir = write_tables(tmp_path / "landing", lines=2 * GOOD_FILE + BAD_FILE)
    bronze_dir = f"{tmp_path}/bronze"
    for _ in range(2):
        accepted_df = bronze_load_brand_keywords(spark, landing_dir, bronze_dir)
        assert_same_rows(
            collect_rows(accepted_df),
            [(1, 2, "007", ' a,"b"'), (1, 3, None, ""), (1, 7, "c:\\", "d")],
        )
        expected_rejects = [
            (1, 4, "format", ""),
            (1, 5, "format", 'a"b,c'),
            (1, 6, "format", "a,b,c"),
            (2, 2, "header", "a,b"),
        ]
        assert_same_rows(
            collect_rows(
                spark.read.parquet(f"{bronze_dir}/ref_marcas_quarantine.parquet")
            ),
            expected_rejects,
        )
    bronze_load_manifest(spark, landing_dir, bronze_dir)
    expected_manifest = [
        (1, "ref_marcas", True, 7, 6, 0, 3, 0, 3),
        (2, "ref_marcas", False, 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        collect_rows(read_table(spark, bronze_dir, "load_manifest")), expected_manifest
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    lines = delivered_file_rows(
        1,
        "ref_marcas",
        HEADER,
        '"' + 'a""' * 200_000 + '",b',
        '"' + 'a""' * 200_000 + ",b",
    )
    loaded_df = bronze_load_brand_keywords(spark, write_tables(tmp_path, lines=lines))
    assert collect_rows(loaded_df) == [(1, 2, 'a"' * 200_000, "b")]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    (tmp_path / "ref_marcas").mkdir()
    for name, line_count in {"long": 900, "short": 5, "tiny": 1}.items():
        (tmp_path / "ref_marcas" / f"{name}.csv").write_text(
            "".join(f"{name},{n}\r\n" for n in range(1, line_count + 1))
        )
    lines = collect_rows(
        read_numbered_lines(session, str(tmp_path)).rows.drop("file_name")
    )
    assert len(lines) == 906 and all(
        text.endswith(f",{line_number}") for _, line_number, _, text in lines
    )
    assert (
        len({(file_id, table, text.split(",")[0]) for file_id, _, table, text in lines})
        == 3
    )


def test_files_load_through_landing_and_bronze_into_dimension(spark, tmp_path):
    source_dir, landing_dir, bronze_dir = (
        str(tmp_path / name) for name in ("files", "landing", "bronze")
    )
    (tmp_path / "files" / "instaladores").mkdir(parents=True)

    def write_and_land_csv(price: str, day: str) -> list[tuple]:
        line = f'Oficina Um,Vila Sul,SC,,SIM,NÃO,"{price}",,SIM,{day} 00:00:00 UTC'
        content = f"{','.join(Installers.schema.names)}\n{line}\n"
        (tmp_path / "files" / "instaladores" / "list.csv").write_text(
            content, encoding="utf-8"
        )
        landed_df = land_files(spark, source_dir, landing_dir)
        return collect_rows(
            landed_df.groupBy("origem").agg(
                F.count_distinct("id_arquivo"), F.count("*")
            )
        )

    assert write_and_land_csv("R$ 80,00", "2025-01-01") == [("instaladores", 1, 2)]
    assert write_and_land_csv("R$ 80,00", "2025-01-01") == [("instaladores", 1, 2)]
    assert write_and_land_csv("R$ 95,00", "2025-02-01") == [("instaladores", 2, 4)]
    bronze_load_installers(spark, landing_dir, bronze_dir)
    assert collect_by_key(
        dim_installers(spark, bronze_dir), "nome_instalador", "preco_padrao"
    ) == {"OFICINA UM": 95}


def test_landing_preserves_file_names_and_all_lines(spark, tmp_path):
    (tmp_path / "ref_marcas").mkdir()
    (tmp_path / "ref_marcas" / "março 100%+1.CSV").write_bytes(
        '\ufeff\ufeffa\r\n\n"b\nc"\rd\nlast'.encode()
    )
    (tmp_path / "ref_marcas" / "notes.txt").write_text("no delivery")
    lines = enumerate(["\ufeffa", "", '"b', 'c"\rd', "last"], start=1)
    expected = [("ref_marcas", "março 100%+1.CSV", *line) for line in lines]
    assert_same_rows(
        collect_rows(land_files(spark, str(tmp_path)).drop("id_arquivo")), expected
    )


def test_incremental_load_skips_unaffected_files_and_handles_late_lines_and_headers(
    spark, tmp_path
):
    large_file = delivered_file_rows(
        1, "ref_marcas", HEADER, *(f"K{i},A" for i in range(50_000))
    )
    late_line_file, late_header_file = (
        delivered_file_rows(file_id, "ref_marcas", HEADER, "a,b", "c,d")
        for file_id in (2, 3)
    )
    landing_dir = write_tables(tmp_path / "landing", lines=large_file)
    bronze_dir = f"{tmp_path}/bronze"
    write_tables(landing_dir, lines=late_line_file[:2] + late_header_file[1:])
    assert bronze_load_brand_keywords(spark, landing_dir, bronze_dir).count() == 50_001
    bronze_load_manifest(spark, landing_dir, bronze_dir)

    write_tables(
        landing_dir,
        lines=[
            late_line_file[2],
            late_header_file[0],
            *delivered_file_rows(4, "ref_marcas", HEADER, "e,f"),
        ],
    )
    source = IncrementalSource(
        spark,
        DeliveredLines,
        landing_dir,
        Table(spark, bronze_dir, "ref_marcas_intake"),
        "ref_marcas",
    )
    assert rows_scanned(read_affected_files(source).rows) == 8 + 3
    assert bronze_load_brand_keywords(spark, landing_dir, bronze_dir).count() == 50_005
    manifest = bronze_load_manifest(spark, landing_dir, bronze_dir)
    assert collect_by_key(manifest, "id_arquivo", "accepted") == {
        1: 50_000,
        2: 2,
        3: 2,
        4: 1,
    }
