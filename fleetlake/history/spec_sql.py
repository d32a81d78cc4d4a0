"""DuckDB reference queries for the history jobs, used to compute expected results in tests."""

from fleetlake.sources.spec_sql import ACTIVE, RAW, month


def _build_versions_query(source_view: str, key: str, state_columns: str) -> str:
    return f"""{RAW}, moments AS (
    SELECT DISTINCT ON ({key}, ingested_at) * FROM {source_view} WHERE {key} <> '' ORDER BY recency DESC
), starts AS (
    SELECT * FROM moments
    QUALIFY row({state_columns}) IS DISTINCT FROM lag(row({state_columns})) OVER (PARTITION BY {key} ORDER BY ingested_at)
)
SELECT {key}, (row_number() OVER w)::INT AS version, {state_columns}, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY {key} ORDER BY ingested_at)"""


CONTRACT_VERSIONS = _build_versions_query(
    "contract_rows", "placa", "cpf, status_contrato"
)

PRICE_VERSIONS = _build_versions_query(
    "installer_rows", "nome_instalador", "cidade_base, preco_padrao, preco_pesados"
)

TRACKER_ASSIGNMENTS = f"""{RAW}, moments AS (
    SELECT DISTINCT ON (imei, ingested_at) * FROM log_rows WHERE placa <> '' AND imei <> '' ORDER BY recency DESC
), moves AS (
    SELECT *, placa IS DISTINCT FROM lag(placa) OVER (PARTITION BY imei ORDER BY ingested_at) AS moved FROM moments
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY imei ORDER BY ingested_at))::INT AS sequence FROM moves
)
SELECT imei, sequence, placa, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       last(status_instalacao ORDER BY ingested_at) AS last_status,
       lead(placa) OVER (PARTITION BY imei ORDER BY sequence) AS next_placa
FROM numbered GROUP BY imei, sequence, placa"""

STATUS_TRANSITIONS = f"""{RAW}, moments AS (
    SELECT DISTINCT ON (placa, ingested_at) placa, ingested_at, [status_envio, status_instalacao] AS state
    FROM log_rows WHERE placa <> '' ORDER BY recency DESC
), stays AS (
    SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY placa ORDER BY ingested_at)
), moves AS (
    SELECT *, lead(state) OVER w AS new_state, epoch_us(lead(ingested_at) OVER w) - epoch_us(ingested_at) AS micros
    FROM stays WINDOW w AS (PARTITION BY placa ORDER BY ingested_at)
)
SELECT state[1] AS from_envio, state[2] AS from_instalacao, new_state[1] AS to_envio, new_state[2] AS to_instalacao,
       count(*) AS transitions, count(DISTINCT placa) AS plates, avg(micros) / 3600e6 AS mean_hours
FROM moves WHERE micros IS NOT NULL GROUP BY ALL"""

MONTH_END_PORTFOLIO = f"""{RAW}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH)) AS start
    FROM contract_rows
), known AS (
    SELECT DISTINCT ON (start, placa) start, uf, status_contrato, valor_fipe
    FROM months JOIN contract_rows ON ingested_at < start + INTERVAL 1 MONTH WHERE placa <> '' ORDER BY recency DESC
)
SELECT {month("start")} AS month, uf, count(*) AS vehicles, count(*) FILTER ({ACTIVE}) AS active,
       count(*) FILTER (status_contrato = 'INATIVO') AS cancelled,
       coalesce(sum(valor_fipe) FILTER ({ACTIVE}), 0) AS active_fipe
FROM known GROUP BY ALL"""

COHORT_RETENTION = f"""{RAW}, lives AS (
    SELECT min(data_contrato) AS started, (min(ingested_at) FILTER (status_contrato = 'INATIVO'))::DATE AS ended
    FROM contract_rows WHERE placa <> '' AND cpf <> '' GROUP BY placa, cpf HAVING started IS NOT NULL
), checks AS (
    SELECT {month("started")} AS cohort, unnest([30, 90, 180, 365, 730]) AS horizon_days, ended - started AS lasted,
           (SELECT max(ingested_at)::DATE FROM contract_rows) - started AS age
    FROM lives
)
SELECT cohort, horizon_days, count(*) AS contracts, count(*) FILTER (age >= horizon_days) AS observed,
       count(*) FILTER (age >= horizon_days AND coalesce(lasted > horizon_days, true)) AS retained,
       retained / nullif(observed, 0) AS retention
FROM checks GROUP BY cohort, horizon_days"""
