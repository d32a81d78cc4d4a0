"""Brute-force reference implementations of the matching jobs in plain DuckDB SQL, used as test oracles."""

from fleetlake.silver.spec_sql import STAR
from fleetlake.sources.spec_sql import RAW


def _edit_distance(a: str, b: str) -> str:
    """Build a SQL expression for the edit distance in code points.

    DuckDB counts bytes, so each character in the pair is first mapped to a single-byte code.
    """
    alphabet = f"list_sort(list_distinct(string_split({a} || {b}, '')))"
    codes = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    encoded = (
        f"translate({text}, array_to_string({alphabet}, ''), {codes})"
        for text in (a, b)
    )
    return f"CASE WHEN abs(length({a}) - length({b})) <= 2 THEN levenshtein({', '.join(encoded)})::INT END"


# Given the ``nodes`` and ``holdings`` CTEs, compute each node's ``root``: the smallest node reachable from it.
_CONNECTED_COMPONENTS_CTE = """reach(node, reached) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other.node, reached FROM reach JOIN holdings own USING (node) JOIN holdings other ON other.held = own.held
    WHERE reached < other.node
), roots AS (
    SELECT node, min(reached) AS root FROM reach GROUP BY node
)"""

MODEL_MATCHES = f"""{RAW}, models AS (
    SELECT model_token, count(*) AS row_count FROM contract_rows WHERE model_token IS NOT NULL GROUP BY ALL
)
SELECT model_token, row_count, count(DISTINCT keyword) AS keywords, count(DISTINCT brand) AS brands,
       first(keyword ORDER BY length(keyword) DESC, brand, keyword) AS best_keyword,
       first(brand ORDER BY length(keyword) DESC, brand, keyword) AS best_brand
FROM models LEFT JOIN dictionary ON contains(model_token, keyword) GROUP BY ALL"""

KEYWORD_CONFLICTS = f"""{RAW}
SELECT i.keyword AS inner_keyword, i.brand AS inner_brand, o.keyword AS outer_keyword, o.brand AS outer_brand,
       count(model_token) AS affected_rows,
       count(model_token) FILTER (coalesce(marca, 'OUTROS') IN ('OUTROS', 'IMP/OUTROS')) AS deciding_rows
FROM dictionary i
JOIN dictionary o ON contains(o.keyword, i.keyword) AND if(i.keyword = o.keyword, i.brand < o.brand, i.brand <> o.brand)
LEFT JOIN contract_rows ON contains(model_token, o.keyword)
GROUP BY ALL"""

KEYWORD_AGREEMENT = f"""{RAW}, chosen AS (
    SELECT DISTINCT ON (placa) keyword, brand,
           CASE WHEN marca NOT IN ('OUTROS', 'IMP/OUTROS') THEN replace(marca, '-', ' ') END AS stated
    FROM contracts JOIN dictionary ON contains(model_token, keyword) ORDER BY length(keyword) DESC, brand, keyword
)
SELECT keyword, brand, count(*) - count(stated) AS decided, count(*) FILTER (stated <> '') AS checked,
       count(*) FILTER (nullif(stated, '') = brand) AS agreeing, agreeing / nullif(checked, 0) AS agreement
FROM chosen GROUP BY keyword, brand"""

KEYWORD_SUGGESTIONS = f"""{RAW}, words AS (
    SELECT unnest(list_distinct(regexp_extract_all(upper(raw_modelo), '[A-Z0-9]+'))) AS word,
           CASE WHEN marca NOT IN ('', 'OUTROS', 'IMP/OUTROS') THEN marca END AS known
    FROM contracts
), favourites AS (
    SELECT word, mode(known) AS brand FROM words
    WHERE length(word) >= 3 AND NOT EXISTS (SELECT 1 FROM dictionary WHERE keyword <> '' AND contains(word, keyword))
    GROUP BY word
)
SELECT word, brand, count(known) AS support, count(*) FILTER (known = brand) AS agreeing,
       count(*) - count(known) AS unknown_vehicles
FROM words JOIN favourites USING (word) GROUP BY word, brand HAVING support >= 5 AND agreeing >= 0.9 * support"""

NAME_SUGGESTIONS = f"""{RAW}, unlisted AS (
    SELECT nome_instalador AS logged_name, count(*) AS row_count
    FROM log_rows ANTI JOIN installers USING (nome_instalador) WHERE nome_instalador <> '' GROUP BY ALL
), near AS (
    SELECT logged_name, nome_instalador AS listed, {_edit_distance("logged_name", "nome_instalador")} AS edits
    FROM unlisted JOIN installers ON levenshtein(logged_name, nome_instalador) <= 8 WHERE edits <= 2
)
SELECT logged_name, row_count, count(listed) AS candidates, first(listed ORDER BY edits, listed) AS suggestion,
       min(edits) AS distance
FROM unlisted LEFT JOIN near USING (logged_name) GROUP BY ALL"""

DUPLICATE_MEMBERS = f"""{STAR}, people AS (
    SELECT cpf, upper(nome_associado) AS name, dt_nascimento, uf, cidade FROM dim_members
    WHERE cpf <> '' AND nome_associado <> '' AND uf <> '' AND cidade <> '' AND dt_nascimento <> DATE '1900-01-01'
)
SELECT a.cpf AS cpf_a, b.cpf AS cpf_b, {_edit_distance("a.name", "b.name")} AS distance
FROM people a JOIN people b USING (dt_nascimento, uf, cidade) WHERE a.cpf < b.cpf AND distance <= 2"""

CONTACT_GROUPS = f"""{RAW}, nodes AS (
    SELECT DISTINCT cpf AS node FROM contract_rows WHERE cpf <> ''
), contacts AS (
    SELECT cpf AS node, telefone AS held FROM contract_rows WHERE cpf <> '' AND length(telefone) >= 10
    UNION
    SELECT cpf, email FROM contract_rows WHERE cpf <> '' AND contains(email, '@')
), holdings AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY held) <= 20
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS cpf, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size FROM roots"""

VEHICLE_GROUPS = f"""{RAW}, nodes AS (
    SELECT placa AS node, recency FROM contracts
), holdings AS (
    SELECT DISTINCT placa AS node, chassi AS held FROM contract_rows
    WHERE placa <> '' AND length(chassi) = 17 AND chassi <> repeat(chassi[1], 17)
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS placa, root AS vehicle_id, count(*) OVER (PARTITION BY root) AS plates,
       arg_max(node, recency) OVER (PARTITION BY root) AS current_placa
FROM roots JOIN nodes USING (node)"""
