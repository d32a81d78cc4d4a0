"""Reference DuckDB SQL for each model's rows, labels and holdout split, used as expected results in tests."""

from fleetlake.gold.spec_sql import MARTS
from fleetlake.sources.spec_sql import ACTIVE, RAW

_HOLDOUT = "md5(placa)[1] IN ('0', '1', '2') AS holdout"

BRAND_EXAMPLES = f"""{RAW}
SELECT placa, CASE WHEN marca NOT IN ('', 'OUTROS', 'IMP/OUTROS') THEN marca END AS known_brand, {_HOLDOUT}
FROM contracts WHERE raw_modelo IS NOT NULL"""

BOOK_VALUE_EXAMPLES = f"""{RAW}
SELECT placa, CASE WHEN valor_fipe > 0 THEN valor_fipe END AS known_value, {_HOLDOUT} FROM contracts"""

CANCELLATION_EXAMPLES = f"""{RAW}
SELECT placa,
       EXISTS (SELECT 1 FROM contract_rows r
               WHERE r.placa = c.placa AND year(ingested_at) = 2025 AND status_contrato = 'INATIVO') AS cancelled,
       {_HOLDOUT}
FROM (SELECT DISTINCT ON (placa) * FROM contract_rows WHERE year(ingested_at) < 2025 ORDER BY recency DESC) c
WHERE placa <> '' AND {ACTIVE}"""

LEAD_TIME_EXAMPLES = f"""{RAW}
SELECT placa, CASE WHEN data_instalacao >= data_envio THEN (data_instalacao - data_envio)::INT END AS actual_days,
       {_HOLDOUT}
FROM shipments WHERE data_envio IS NOT NULL"""

WEEKLY_CONTRACTS = f"""{RAW}, weeks AS (
    SELECT uf, DATE '2025-09-01' + unnest([0, 7, 14, 21, 28, 35, 42, 49]) AS week_start
    FROM (SELECT DISTINCT uf FROM contracts WHERE uf <> '' AND data_contrato < DATE '2025-09-01')
)
SELECT w.uf, week_start, count(placa) AS actual
FROM weeks w LEFT JOIN contracts c ON c.uf = w.uf AND data_contrato - week_start BETWEEN 0 AND 6 GROUP BY ALL"""

PARTNER_FEATURES = f"""{MARTS}
SELECT nome_instalador, cidade_base, qtd_instalados / total_ordens_servico AS install_rate,
       qtd_pendentes / total_ordens_servico AS pending_rate, media_dias_transporte, media_dias_instalacao
FROM partners WHERE total_ordens_servico >= 5 AND media_dias_transporte + media_dias_instalacao IS NOT NULL"""
