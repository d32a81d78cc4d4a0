"""DuckDB SQL reference implementations of the data quality checks, used for expected results in tests."""

from fleetlake.gold.spec_sql import MARTS
from fleetlake.silver.spec_sql import STAR
from fleetlake.sources.extracts import RAW_TABLES
from fleetlake.sources.spec_sql import (
    RAW,
    clean,
    day,
    digits,
    money,
    plate_key,
    trimmed,
)

_DATE_COLUMNS = {
    "associados": ("dt_nascimento", "dt_contrato"),
    "base_frota": ("dt_envio", "dt_entrega", "dt_instalacao"),
}

UNREADABLE_DATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count,
               make_timestamp(epoch_us(min(ingested_at))) AS first_seen,
               make_timestamp(epoch_us(max(ingested_at))) AS last_seen
        FROM {table} WHERE {column} IS NOT NULL AND {day(column)} IS NULL GROUP BY {column}"""
    for table, columns in _DATE_COLUMNS.items()
    for column in columns
)

_IS_PLATE = f"regexp_full_match({plate_key('x')}, '[A-Z]{{3}}[0-9][A-Z0-9][0-9]{{2}}')"
_IS_MONEY = f"{money('x')} IS NOT NULL"
_VALIDATION_RULES = {
    "associados": {
        "cpf": f"length({digits('x')}) IN (11, 14)",
        "valor_fipe": _IS_MONEY,
        "placa": _IS_PLATE,
    },
    "base_frota": {
        "placa": _IS_PLATE,
        "imei_aparelho": f"length({digits('x')}) = 15",
        "valor_instalacao": _IS_MONEY,
        "status_envio": f"{clean('x')} IN ('PENDENTE', 'ENVIADO', 'ENTREGUE', 'N/A')",
        "status_instalacao": f"regexp_matches({clean('x')}, '^(PENDENTE|INSTALADO|REMOVIDO)$|JÁ POSSUI')",
        "termo_assinado": f"{clean('x')} IN ('SIM', 'NÃO')",
    },
    "instaladores": {"valor_leves": _IS_MONEY, "valor_pesados": _IS_MONEY},
}

VALUE_VALIDATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) - count(ok) AS blank_rows,
               count(*) FILTER (ok) AS valid_rows, count(*) FILTER (NOT ok) AS invalid_rows
        FROM (SELECT CASE WHEN {trimmed("x")} <> '' THEN {is_valid} END AS ok
              FROM (SELECT {column} AS x FROM {table}))"""
    for table, checks in _VALIDATION_RULES.items()
    for column, is_valid in checks.items()
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{extract_cls.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(*) FILTER ({trimmed(column)} = '') AS empty_count,
               count(DISTINCT {column}) AS distinct_raw, count(DISTINCT {clean(column)}) AS distinct_clean,
               max(length({column})) AS max_length
        FROM {extract_cls.name}"""
    for extract_cls in RAW_TABLES
    for column in extract_cls.schema.names
    if column not in ("ingested_at", "ano_de_fabricacao")
)

_DEDUP_RULES = {
    "members": (digits("cpf"), "associados t"),
    "vehicles": ("cpf", "associados t WHERE placa IS NOT NULL"),
    "contracts": ("placa", "associados t"),
    "shipments": ("placa", "base_frota t"),
    "devices": (digits("imei_aparelho"), "base_frota t WHERE imei_aparelho <> ''"),
}

DEDUP_LOSSES = " UNION ALL ".join(
    f"""(WITH seen AS (SELECT {key} AS k, ingested_at, t AS whole_row FROM {from_clause}),
              newest AS (SELECT * FROM seen QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY k)),
              sizes AS (SELECT count(*) AS n FROM seen GROUP BY k),
              ambiguous AS (SELECT k FROM newest GROUP BY k HAVING count(DISTINCT whole_row) > 1)
         SELECT '{rule}' AS rule, count(*) AS input_rows, (SELECT count(*) FROM sizes) AS kept_rows,
                count(*) - count(k) AS null_key_rows, count(*) - count(DISTINCT whole_row) AS repeated_rows,
                (SELECT count(*) FROM ambiguous) AS ambiguous_groups,
                (SELECT coalesce(max(n), 0) FROM sizes) AS largest_group
         FROM seen)"""
    for rule, (key, from_clause) in _DEDUP_RULES.items()
)

_TABLE_BY_PRIMARY_KEY = {
    "id_instalador": "dim_installers",
    "id_associado": "dim_members",
    "id_veiculo": "dim_vehicles",
    "id_dispositivo": "dim_devices",
}
_KEY_CHECKS = [
    (
        table,
        key,
        "primary",
        f"{key} IN (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)",
    )
    for key, table in (
        _TABLE_BY_PRIMARY_KEY | {"id_instalacao": "fct_installations"}
    ).items()
] + [
    (
        "fct_installations",
        key,
        "foreign",
        f"{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)",
    )
    for key, table in _TABLE_BY_PRIMARY_KEY.items()
]

KEY_VIOLATIONS = f"{STAR}, fct_installations AS (SELECT * FROM facts) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, '{key_type}' AS kind, count(*) AS row_count,
               count(*) - count({key}) AS null_rows,
               count(DISTINCT {key}) FILTER (bad) AS bad_values, count({key}) FILTER (bad) AS bad_rows
        FROM (SELECT {key}, {is_violation} AS bad FROM {table})"""
    for table, key, key_type, is_violation in _KEY_CHECKS
)

PLATE_FINDINGS = f"""{RAW}, sides AS (
    SELECT placa, raw_placa AS in_contract, nullif(cpf, '') AS owner FROM contract_rows
    UNION ALL BY NAME
    SELECT placa, raw_placa AS in_log FROM log_rows
), plates AS (
    SELECT placa, count(in_contract) AS contract_rows, count(in_log) AS log_rows,
           count(DISTINCT in_contract) AS contract_spellings, count(DISTINCT in_log) AS log_spellings,
           count(DISTINCT owner) AS owners
    FROM sides WHERE placa <> '' GROUP BY placa
)
SELECT placa, CASE WHEN contract_rows = 0 THEN 'no_contract' WHEN log_rows = 0 THEN 'no_log'
                   WHEN contract_spellings > 1 OR log_spellings > 1 THEN 'several_spellings'
                   WHEN owners > 1 THEN 'several_owners' END AS finding, * EXCLUDE (placa)
FROM plates WHERE finding IS NOT NULL"""

MART_COVERAGE = f"""{STAR}, judged AS (
    SELECT 'agg_partner_ranking' AS mart, *,
           CASE WHEN id_instalador IS NULL THEN 'PARCEIRO NÃO VINCULADO'
                WHEN status_envio IS NULL OR status_instalacao IS NULL THEN 'null_status'
                WHEN status_envio = 'PENDENTE' THEN 'not_sent'
                WHEN status_instalacao = 'JÁ POSSUI' THEN 'already_equipped' ELSE 'included' END AS disposition
    FROM facts
    UNION ALL
    SELECT 'agg_operation_status', *,
           CASE WHEN status_contrato IS DISTINCT FROM 'ATIVO' THEN 'not_active'
                WHEN uf_entrega IS NULL THEN 'no_state' ELSE 'included' END
    FROM facts
)
SELECT mart, disposition, count(*) AS fact_rows, count(DISTINCT id_instalacao) AS contracts,
       sum(valor_instalacao) AS amount
FROM judged GROUP BY ALL"""

OVERSTATED_PAY = f"""{MARTS}, jobs AS (
    SELECT *, row_number() OVER (PARTITION BY id_instalador, id_instalacao ORDER BY valor_instalacao DESC) AS copy
    FROM facts WHERE status_envio <> 'PENDENTE' AND status_instalacao <> 'JÁ POSSUI'
), owed AS (
    SELECT id_instalador, count(DISTINCT id_instalacao) AS orders, count(*) AS fact_rows,
           sum(valor_instalacao) FILTER (copy = 1 OR id_instalacao IS NULL) AS owed_at_most
    FROM jobs GROUP BY ALL
), shown AS (
    SELECT nome_instalador, count(*) AS listings, sum(valor_total_repassado) AS reported FROM partners GROUP BY ALL
)
SELECT nome_instalador, orders, fact_rows, owed_at_most, listings, reported, reported - owed_at_most AS overcount
FROM shown JOIN owed ON id_instalador = md5(nome_instalador) WHERE overcount > 0"""

DAILY_LOAD_CHECKS = f"""{RAW}, loads AS (
    SELECT 'associados' AS source_table, ingested_at::DATE AS day FROM contract_rows
    UNION ALL SELECT 'base_frota', ingested_at::DATE FROM log_rows
    UNION ALL SELECT 'instaladores', ingested_at::DATE FROM installer_rows
), calendar AS (
    SELECT source_table, unnest(generate_series(min(day), (SELECT max(day) FROM loads), INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY source_table
), days AS (
    SELECT source_table, calendar.day, count(loads.day) AS row_count
    FROM calendar LEFT JOIN loads USING (source_table, day) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT median(row_count) FROM days earlier
               WHERE earlier.source_table = d.source_table AND d.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
               HAVING count(*) >= 4) AS usual_rows
    FROM days d
)
SELECT *, CASE WHEN usual_rows IS NULL THEN NULL
               WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'normal'
               WHEN row_count = 0 THEN 'missing' WHEN row_count <= usual_rows / 2 THEN 'low'
               WHEN row_count >= usual_rows * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared"""

OVERRIDDEN_STEPS = f"""{RAW}, steps AS (
    SELECT *, CASE WHEN status_instalacao = 'REMOVIDO' THEN 5 WHEN status_instalacao = 'INSTALADO' THEN 4
                   WHEN status_envio IN ('ENTREGUE', 'N/A') THEN 3 WHEN status_envio = 'ENVIADO' THEN 2
                   ELSE 1 END AS step,
           ['contracted', 'shipped', 'delivered', 'installed', 'removed'][step] AS stage
    FROM log_rows WHERE placa <> ''
), trackers AS (
    SELECT placa, arg_max(imei, recency) AS imei FROM steps WHERE imei <> '' GROUP BY placa
)
SELECT DISTINCT ON (placa) placa, ahead.imei, if(kept.imei <> '', 'same_tracker', 'no_tracker') AS reason,
       ahead.stage AS furthest_stage, ahead.ingested_at AS last_logged_at,
       kept.stage AS current_stage, kept.ingested_at AS overridden_at
FROM trackers JOIN steps ahead USING (placa, imei)
JOIN (SELECT DISTINCT ON (placa) * FROM steps ORDER BY recency DESC) kept USING (placa)
WHERE ahead.step > kept.step QUALIFY kept.imei <> '' OR max(ahead.step) OVER (PARTITION BY placa) < 5
ORDER BY ahead.step DESC, ahead.ingested_at DESC"""

DATES_OUT_OF_ORDER = f"""{RAW}
SELECT * FROM (
    SELECT placa,
           unnest(['sent_before_contract', 'delivered_before_sent', 'installed_before_delivered', 'future_date'])
               AS rule,
           unnest([data_contrato - data_envio, data_envio - data_entrega, data_entrega - data_instalacao,
                   greatest(data_envio, data_entrega, data_instalacao) - s.ingested_at::DATE])::INT AS days
    FROM shipments s LEFT JOIN contracts USING (placa)
) WHERE days > 0"""
