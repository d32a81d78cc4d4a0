"""Reference DuckDB SQL for the worklists and operational reports, used to compute expected results in tests."""

from fleetlake.silver.spec_sql import STAR
from fleetlake.sources.spec_sql import (
    ACTIVE,
    IDLE,
    INSTALLED,
    LAST_LOAD,
    LIST_PRICE,
    RAW,
    month,
)

UNSIGNED_TERMS = f"""{STAR}
SELECT placa, c.cpf, m.telefone, m.email, nome_instalador, data_instalacao,
       ({LAST_LOAD}::DATE - data_instalacao)::INT AS days_open
FROM contracts c JOIN shipments USING (placa) LEFT JOIN dim_members m ON m.cpf = c.cpf AND c.cpf <> ''
WHERE status_contrato = 'ATIVO' AND {INSTALLED} AND termo_assinado = 'NÃO'"""

TRACKERS_TO_RECOVER = f"""{RAW}
SELECT placa, imei, empresa, nome_instalador, s.uf,
       (SELECT min(r.ingested_at) FROM contract_rows r
        WHERE r.placa = c.placa AND NOT EXISTS (
            SELECT 1 FROM contract_rows later
            WHERE later.placa = r.placa AND later.recency >= r.recency
              AND later.status_contrato IS DISTINCT FROM 'INATIVO')) AS cancelled_since
FROM contracts c JOIN shipments s USING (placa)
WHERE status_contrato = 'INATIVO' AND {INSTALLED}"""

HEAVY_MISASSIGNMENTS = f"""{RAW}
SELECT placa, if(atende_pesados, 'no_price', 'not_served') AS problem, nome_instalador, preco_pesados, status_instalacao
FROM contracts JOIN shipments USING (placa) JOIN installers USING (nome_instalador)
WHERE linha_veiculo = 'PESADOS' AND (NOT atende_pesados OR coalesce(preco_pesados, 0) <= 0)"""

SHARED_TRACKERS = f"""{RAW}
SELECT imei, placa, count(*) OVER (PARTITION BY imei) AS vehicles, data_instalacao,
       row_number() OVER (PARTITION BY imei ORDER BY data_instalacao DESC NULLS LAST, ingested_at DESC, placa) = 1
           AS most_recent
FROM shipments WHERE {INSTALLED} AND length(imei) = 15 AND trim(imei, '0') <> ''
QUALIFY vehicles > 1"""

IDLE_STOCK_AGES = f"""{RAW}
SELECT nome_instalador, count(*) AS trackers, count(*) FILTER (age <= 7) AS up_to_7,
       count(*) FILTER (age > 7 AND age <= 30) AS up_to_30, count(*) FILTER (age > 30 AND age <= 90) AS up_to_90,
       count(*) FILTER (age > 90) AS over_90, count(*) - count(age) AS undated, max(age)::INT AS oldest_days
FROM (SELECT nome_instalador, {LAST_LOAD}::DATE - data_entrega AS age
      FROM contracts JOIN shipments USING (placa) WHERE {IDLE} AND {ACTIVE})
GROUP BY ALL"""

LEAD_TIME_PERCENTILES = f"""{RAW}, durations AS (
    SELECT uf, unnest(['transport', 'installation']) AS stage,
           unnest([data_entrega - data_envio, data_instalacao - data_entrega])::INT AS days
    FROM shipments WHERE status_envio IS DISTINCT FROM 'N/A'
)
SELECT uf, stage, count(*) AS shipments, count(*) FILTER (days < 0) AS negative, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS p50_days,
       list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS p90_days,
       list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_days
FROM durations WHERE days IS NOT NULL GROUP BY uf, stage"""

DAILY_BACKLOG = f"""{RAW}, calendar AS (
    SELECT generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE, INTERVAL 1 DAY) AS days FROM log_rows
), shipment_days AS (
    SELECT uf, data_envio, data_entrega, data_instalacao, unnest((SELECT days FROM calendar))::DATE AS day
    FROM shipments WHERE uf <> ''
)
SELECT uf, day, count(*) FILTER (step = 1) AS in_transit, count(*) FILTER (step = 2) AS waiting,
       count(*) FILTER (step = 3) AS installed
FROM (SELECT uf, day, CASE WHEN data_instalacao <= day THEN 3 WHEN data_entrega <= day THEN 2
                           WHEN data_envio <= day THEN 1 END AS step FROM shipment_days)
GROUP BY ALL"""

VENDOR_INVENTORY = f"""{RAW}, trackers AS (
    SELECT last(empresa ORDER BY recency) AS empresa, last(status_instalacao ORDER BY recency) AS status,
           {month("min(ingested_at)")} AS first_month
    FROM log_rows WHERE imei <> '' GROUP BY imei
)
SELECT empresa, first_month, count(*) AS devices, count(*) FILTER (status = 'INSTALADO') AS installed,
       count(*) FILTER (status = 'PENDENTE') AS pending, count(*) FILTER (status = 'REMOVIDO') AS removed,
       count(*) FILTER (coalesce(status, '') NOT IN ('INSTALADO', 'PENDENTE', 'REMOVIDO')) AS other,
       (sum(count(*)) OVER (PARTITION BY empresa ORDER BY first_month))::BIGINT AS devices_to_date
FROM trackers GROUP BY empresa, first_month"""

UNPROTECTED_VEHICLES = f"""{RAW}
SELECT c.uf, linha_veiculo,
       CASE WHEN s.placa IS NULL THEN 'no_log' WHEN status_instalacao = 'REMOVIDO' THEN 'removed'
            WHEN status_envio IN ('ENTREGUE', 'N/A') THEN 'awaiting_install'
            WHEN status_envio = 'ENVIADO' THEN 'in_transit' WHEN status_envio = 'PENDENTE' THEN 'not_sent'
            ELSE 'other' END AS reason,
       count(*) AS vehicles, count(*) - count(valor_fipe) AS unvalued, sum(valor_fipe) AS fipe_at_risk
FROM contracts c LEFT JOIN shipments s ON s.placa = c.placa
WHERE {ACTIVE} AND NOT coalesce({INSTALLED} OR contains(status_instalacao, 'JÁ POSSUI'), false)
GROUP BY ALL"""

COVERAGE_GAPS = f"""{RAW}, present AS (
    SELECT uf, cidade, 1 AS vehicle, linha_veiculo = 'PESADOS' AS heavy FROM contracts WHERE {ACTIVE}
    UNION ALL BY NAME
    SELECT uf, cidade_base AS cidade, 1 AS installer, atende_pesados AS heavy FROM installers
)
SELECT uf, cidade, if(count(installer) = 0, 'no_installer', 'no_heavy_installer') AS gap,
       count(vehicle) AS vehicles, count(vehicle) FILTER (heavy) AS heavy_vehicles,
       count(installer) AS installers, count(installer) FILTER (heavy) AS heavy_installers
FROM present WHERE uf <> '' AND cidade <> '' GROUP BY uf, cidade
HAVING vehicles > 0 AND (installers = 0 OR heavy_vehicles > 0 AND heavy_installers = 0)"""

MONTHLY_PAYOUTS = f"""{STAR}, months AS (
    SELECT id_instalador, {month("data_instalacao")} AS month, count(*) AS installations,
           count(*) - count(valor_instalacao) AS unpriced, coalesce(sum(valor_instalacao), 0) AS amount
    FROM facts_by_plate
    WHERE status_instalacao IN ('INSTALADO', 'REMOVIDO') AND id_instalador IS NOT NULL AND data_instalacao IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY id_instalador ORDER BY month) AS amount_to_date FROM months"""

PRICE_VARIANCE = f"""{RAW}, priced AS (
    SELECT nome_instalador, logged_price AS logged, {LIST_PRICE} AS listed, logged - listed AS excess
    FROM shipments JOIN installers USING (nome_instalador) LEFT JOIN contracts USING (placa) WHERE {INSTALLED}
)
SELECT nome_instalador, count(*) AS installations, count(excess) AS compared,
       count(*) FILTER (excess > 0) AS above_list, count(*) FILTER (excess < 0) AS below_list,
       sum(logged) FILTER (excess IS NOT NULL) AS logged_total, sum(listed) FILTER (excess IS NOT NULL) AS list_total,
       sum(excess) AS difference
FROM priced GROUP BY ALL"""

PRICES_THEN_AND_NOW = f"""{RAW}, offers AS (
    SELECT placa, nome_instalador, data_instalacao, i.recency, i.ingested_at AS offered_at, {LIST_PRICE} AS price,
           i.ingested_at::DATE <= data_instalacao AS in_time
    FROM shipments LEFT JOIN contracts USING (placa) LEFT JOIN installer_rows i USING (nome_instalador)
    WHERE {INSTALLED} AND data_instalacao IS NOT NULL AND nome_instalador <> ''
)
SELECT placa, nome_instalador, data_instalacao, max(offered_at) FILTER (in_time) AS listed_at,
       last(price ORDER BY recency) FILTER (in_time) AS price_then, last(price ORDER BY recency) AS price_now
FROM offers GROUP BY ALL"""

OWNER_EXPOSURE = f"""{RAW}
SELECT cpf, count(*) AS vehicles, count(*) FILTER (linha_veiculo = 'PESADOS') AS heavy_vehicles,
       count(*) FILTER (exposed) AS unprotected_vehicles, coalesce(sum(valor_fipe), 0) AS fipe_total,
       coalesce(sum(valor_fipe) FILTER (exposed), 0) AS fipe_at_risk
FROM (SELECT *, ({INSTALLED} OR contains(status_instalacao, 'JÁ POSSUI')) IS NOT TRUE AS exposed
      FROM contracts LEFT JOIN shipments USING (placa) WHERE {ACTIVE} AND cpf <> '')
GROUP BY cpf HAVING vehicles >= 2"""

REASSIGNMENTS = f"""{RAW}, orders AS (
    SELECT placa, s.uf, s.cidade, linha_veiculo IS NOT DISTINCT FROM 'PESADOS' AS heavy,
           nome_instalador AS logged_installer
    FROM shipments s JOIN contracts USING (placa) WHERE status_instalacao = 'PENDENTE' AND {ACTIVE}
), able AS (
    SELECT placa, nome_instalador AS suggestion, if(heavy, preco_pesados, preco_padrao) AS price,
           suggestion = logged_installer AS is_logged,
           CASE WHEN i.uf = nullif(o.uf, '') THEN if(cidade_base = nullif(cidade, ''), 'city', 'state') END AS reach
    FROM orders o JOIN installers i ON if(heavy, atende_pesados, atende_leves) WHERE price > 0
), best AS (
    SELECT DISTINCT ON (placa) * FROM able WHERE reach IS NOT NULL ORDER BY reach, price, suggestion
)
SELECT orders.*, suggestion, price, coalesce(reach, 'none') AS reach FROM orders LEFT JOIN best USING (placa)
WHERE placa NOT IN (SELECT placa FROM able WHERE is_logged)"""
