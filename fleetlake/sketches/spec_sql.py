"""DuckDB reference queries that compute the exact values the estimates are tested against."""

from fleetlake.sources.spec_sql import ACTIVE, RAW, month

EXACT_REACH = f"""{RAW}
SELECT ['state_month', 'state', 'month', 'all'][grouping(uf, month) + 1] AS level, uf, month, count(*) AS log_rows,
       count(DISTINCT nullif(placa, '')) AS plates, count(DISTINCT nullif(imei, '')) AS devices
FROM (SELECT *, {month("ingested_at")} AS month FROM log_rows) GROUP BY CUBE (uf, month) HAVING log_rows > 0"""

SORTED_BOOK_VALUES = f"""{RAW}
SELECT uf, linha_veiculo, list(valor_fipe ORDER BY valor_fipe) AS amounts
FROM contracts WHERE {ACTIVE} AND valor_fipe > 0 GROUP BY ALL"""

_KEYS = (
    ("associados", "cpf", "cpf FROM contract_rows"),
    ("associados", "placa", "placa FROM contract_rows"),
    ("base_frota", "placa", "placa FROM log_rows"),
    ("base_frota", "imei_aparelho", "imei FROM log_rows"),
    ("base_frota", "auto_eletrica_compativel", "nome_instalador FROM log_rows"),
)

KEY_COUNTS = RAW + " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, key_value, count(*) AS key_rows,
               (sum(count(*)) OVER ())::BIGINT AS table_rows
        FROM (SELECT {key_sql}) keys(key_value) GROUP BY key_value"""
    for table, column, key_sql in _KEYS
)
