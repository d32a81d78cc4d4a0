"""Factories for raw test rows and tables. All names, numbers and addresses are synthetic."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.sources.extracts import RAW_TABLES, DeliveredLines


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 string that represents a UTC timestamp."""
    return datetime.fromisoformat(text)


def contract(placa: str | None, loaded: str = "2025-01-10", **columns) -> dict:
    """Build an active light-vehicle contract row, with optional column overrides."""
    return {
        "cpf": "111.111.111-11",
        "associado": "Ana Teste",
        "dt_nascimento": "05/03/1980",
        "estado": "PR",
        "cidade": "Vila Norte",
        "placa": placa,
        "marca": "ALFA",
        "modelo": "Beta 1.0",
        "ano_de_fabricacao": 2020,
        "valor_fipe": "R$ 10.000,00",
        "linha": "PARTICULAR",
        "dt_contrato": "09/01/2025",
        "situacao": "ATIVO",
        "ingested_at": utc_time(loaded),
    } | columns


def log_row(placa: str | None, loaded: str = "2025-02-01", **columns) -> dict:
    """Build a fleet log row for an installed tracker, with optional column overrides."""
    return {
        "placa": placa,
        "imei_aparelho": "000000000000001",
        "empresa_rastreamento": "SINAL",
        "auto_eletrica_compativel": "OFICINA UM",
        "dt_envio": "10/01/2025",
        "dt_entrega": "14/01/2025",
        "dt_instalacao": "15/01/2025",
        "status_envio": "ENTREGUE",
        "status_instalacao": "INSTALADO",
        "termo_assinado": "SIM",
        "cidade": "Vila Sul",
        "uf": "SC",
        "ingested_at": utc_time(loaded),
    } | columns


def installer_row(
    instalador: str | None = "OFICINA UM", loaded: str = "2025-01-01", **columns
) -> dict:
    """Build an installer row priced at 100 for light and 150 for heavy vehicles, with optional column overrides."""
    return {
        "instalador": instalador,
        "cidade": "Vila Norte",
        "uf": "PR",
        "atende_leves": "SIM",
        "atende_pesados": "SIM",
        "valor_leves": "R$ 100,00",
        "valor_pesados": "R$ 150,00",
        "ingested_at": utc_time(loaded),
    } | columns


def keyword_row(keyword: str | None, brand: str | None) -> dict:
    """Build a row of the keyword-to-brand lookup table."""
    return {"palavra_chave": keyword, "marca_normalizada": brand}


def delivered_file_rows(file_id: int, table_name: str, *lines: str) -> list[dict]:
    """Build the landing rows for one delivered file, numbering its lines from 1."""
    return [
        {
            "id_arquivo": file_id,
            "num_linha": line_number,
            "origem": table_name,
            "texto": line,
        }
        for line_number, line in enumerate(lines, start=1)
    ]


def write_tables(
    folder: Path | str,
    contracts: Sequence[dict] = (),
    log: Sequence[dict] = (),
    installers: Sequence[dict] = (),
    keywords: Sequence[dict] = (),
    lines: Sequence[dict] = (),
    files: int = 1,
) -> str:
    """Append rows to the raw tables, round-robin across new Parquet files. Create missing tables even if empty."""
    for raw_table, rows in zip(
        (*RAW_TABLES, DeliveredLines), (contracts, log, installers, keywords, lines)
    ):
        table_dir = Path(folder, f"{raw_table.name}.parquet")
        if rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            for file_index in range(files):
                arrow_table = pa.Table.from_pylist(
                    list(rows[file_index::files]), to_arrow_schema(raw_table.schema)
                )
                pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)
