"""DuckDB SQL reference implementation of the bronze CSV load, used for expected results in tests."""

from fleetlake.sources.extracts import (
    RAW_TABLES,
    BrandKeywords,
    Contracts,
    Extract,
    FleetLog,
    Installers,
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_TIMESTAMP_PATTERN = "^([0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?) UTC$"
_TABLE_LAYOUTS = ", ".join(
    f"('{extract.name}', {extract.schema.names})" for extract in RAW_TABLES
)

_VALIDATED_LINES = f"""
WITH lines AS (
    SELECT id_arquivo, num_linha, origem, texto, count(*) AS copies FROM linhas_csv GROUP BY ALL
), split AS (
    SELECT lines.*, names,
           coalesce(bool_or(num_linha = 1 AND regexp_replace(texto, '^\\x{{FEFF}}', '') = array_to_string(names, ','))
                    OVER (PARTITION BY id_arquivo, origem), false) AS header_ok,
           list_transform(regexp_extract_all(texto || ',', '({_CSV_FIELD_PATTERN}),', 1),
                          lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))) AS fields
    FROM lines LEFT JOIN (VALUES {_TABLE_LAYOUTS}) layout(origem, names) USING (origem)
), typed AS (
    SELECT *, fields[list_position(names, 'ano_de_fabricacao')] AS year_text,
           TRY_CAST(regexp_extract(fields[list_position(names, 'ingested_at')], '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP) AS stamp
    FROM split
), judged AS (
    SELECT *, CASE WHEN num_linha <= 1 THEN NULL
                   WHEN NOT header_ok THEN 'header'
                   WHEN NOT regexp_full_match(texto, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') OR len(fields) <> len(names) THEN 'format'
                   WHEN list_contains(names, 'ingested_at') AND (stamp IS NULL OR year(stamp) < 1) THEN 'type'
                   WHEN NOT regexp_full_match(year_text, '[0-9]{{0,4}}') THEN 'type'
                   ELSE 'accepted' END AS verdict
    FROM typed
)"""


def _build_accepted_query(extract: type[Extract]) -> str:
    typed_exprs = {
        "ingested_at": "stamp",
        "ano_de_fabricacao": "TRY_CAST(year_text AS INT)",
    }
    columns = (
        f"{typed_exprs.get(name, f'fields[{index}]')} AS {name}"
        for index, name in enumerate(extract.schema.names, 1)
    )
    return f"""{_VALIDATED_LINES}
SELECT id_arquivo, num_linha, {", ".join(columns)} FROM judged WHERE origem = '{extract.name}' AND verdict = 'accepted'"""


ACCEPTED_CONTRACTS = _build_accepted_query(Contracts)
ACCEPTED_LOG_ROWS = _build_accepted_query(FleetLog)
ACCEPTED_INSTALLERS = _build_accepted_query(Installers)
ACCEPTED_KEYWORDS = _build_accepted_query(BrandKeywords)

LOAD_MANIFEST = f"""{_VALIDATED_LINES}
SELECT id_arquivo, origem, header_ok, sum(copies - 1)::BIGINT AS resent_lines, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'header') AS rejected_header,
       count(*) FILTER (verdict = 'format') AS rejected_format,
       count(*) FILTER (verdict = 'type') AS rejected_type,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged GROUP BY ALL"""

LOADED_ROW_COUNTS = f"""{_VALIDATED_LINES}
SELECT origem AS table_name, count(*) FILTER (verdict = 'accepted') AS row_count
FROM (VALUES {_TABLE_LAYOUTS}) layout(origem, columns) LEFT JOIN judged USING (origem) GROUP BY ALL"""
