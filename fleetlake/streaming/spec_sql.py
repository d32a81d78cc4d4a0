"""Reference batch queries in DuckDB SQL that define the expected results for the streaming tests."""

from fleetlake.gold.spec_sql import OPERATIONS_COUNTS
from fleetlake.sources.spec_sql import IDLE, INSTALLED, LAST_LOAD, RAW, plate_key

STORED_LOG_DAYS = f"""
SELECT make_timestamp(epoch_us(ingested_at))::DATE AS load_day, count(*) AS stored_rows,
       count(DISTINCT ingested_at) AS loads, count(DISTINCT nullif({plate_key("placa")}, '')) AS plates
FROM (SELECT DISTINCT * FROM base_frota) GROUP BY ALL"""

CURRENT_SHIPMENTS = f"""{RAW}
SELECT placa, imei, nome_instalador, status_envio, status_instalacao, termo_assinado,
       data_envio, data_entrega, data_instalacao, ingested_at AS updated_at,
       (SELECT min(r.ingested_at) FROM log_rows r WHERE r.placa = s.placa) AS first_seen
FROM shipments s"""

OPERATION_BOARD = f"""{RAW}
SELECT coalesce(i.uf, s.uf) AS uf_entrega, {OPERATIONS_COUNTS}
FROM shipments s JOIN contracts USING (placa) LEFT JOIN installers i USING (nome_instalador)
WHERE status_contrato = 'ATIVO' AND uf_entrega IS NOT NULL GROUP BY ALL"""

ACTIVITY_WINDOWS = f"""{RAW}
SELECT ingested_at::DATE - to_days(days_back) AS window_start, uf, window_start + INTERVAL 7 DAY AS window_end,
       count(*) AS log_rows, count(*) FILTER (status_envio = 'ENVIADO') AS sent_rows,
       count(*) FILTER ({INSTALLED}) AS installed_rows, count(*) FILTER (status_instalacao = 'REMOVIDO') AS removed_rows
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM log_rows) GROUP BY window_start, uf"""

DISPATCH_OUTCOMES = f"""{RAW}, openings AS (
    SELECT placa, cpf, min(ingested_at) AS opened_at FROM contract_rows WHERE placa <> '' AND cpf <> '' GROUP BY ALL
), dispatches AS (
    SELECT *, (SELECT min(ingested_at) FROM log_rows r
               WHERE r.placa = o.placa AND status_envio = 'ENVIADO'
                 AND ingested_at BETWEEN opened_at AND opened_at + INTERVAL 720 HOUR) AS dispatched_at
    FROM openings o
)
SELECT *, CASE WHEN dispatched_at IS NOT NULL THEN 'dispatched'
               WHEN {LAST_LOAD} > opened_at + INTERVAL 720 HOUR THEN 'missed' ELSE 'open' END AS outcome
FROM dispatches"""

STALLED_DELIVERIES = f"""{RAW}, moments AS (
    SELECT DISTINCT ON (placa, ingested_at) placa, ingested_at, nome_instalador, coalesce({IDLE}, false) AS waiting
    FROM log_rows WHERE placa <> '' ORDER BY recency DESC
), starts AS (
    SELECT * FROM moments QUALIFY waiting AND NOT lag(waiting, 1, false) OVER (PARTITION BY placa ORDER BY ingested_at)
), waits AS (
    SELECT placa, ingested_at AS waiting_since, ingested_at + INTERVAL 360 HOUR AS due_at,
           (SELECT min(m.ingested_at) FROM moments m
            WHERE m.placa = s.placa AND m.ingested_at > s.ingested_at AND NOT m.waiting) AS resolved_at,
           nome_instalador
    FROM starts s
)
SELECT * FROM waits WHERE due_at < coalesce(resolved_at, {LAST_LOAD})"""
