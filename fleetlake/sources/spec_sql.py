"""Reference implementation of the raw table cleaning rules in DuckDB SQL.

Each package has a ``spec_sql`` module that defines the expected output of its jobs, favoring clarity over
scalability. Tests compare job output against these queries; the jobs themselves never use them. The
queries expect each raw table to be registered as a view of the same name.
"""

_WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_WORD_BREAK_CHARS = _WHITESPACE_CHARS + r"!-&(-/:;<>?@\[-_{-~"

ACTIVE = "status_contrato IN ('ATIVO', 'ATIVO IRREGULAR')"
IDLE = "status_envio = 'ENTREGUE' AND status_instalacao = 'PENDENTE'"
IN_TRANSIT = "status_envio = 'ENVIADO' AND status_instalacao = 'PENDENTE'"
INSTALLED = "status_instalacao = 'INSTALADO'"
LIST_PRICE = (
    "CASE WHEN linha_veiculo = 'PESADOS' THEN preco_pesados ELSE preco_padrao END"
)
LAST_LOAD = "(SELECT max(ingested_at) FROM log_rows)"


def trimmed(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def clean(expr: str) -> str:
    """Return SQL that trims and uppercases a string."""
    return f"upper({trimmed(expr)})"


def plate_key(expr: str) -> str:
    """Return SQL that normalizes a plate by trimming, uppercasing and removing hyphens."""
    return f"replace({clean(expr)}, '-', '')"


def digits(expr: str) -> str:
    """Return SQL that removes non-digit characters."""
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def token(expr: str) -> str:
    """Return SQL that uppercases a string and keeps only ASCII letters and digits."""
    return f"regexp_replace(upper({expr}), '[^A-Z0-9]', '', 'g')"


def title(expr: str) -> str:
    """Return SQL that trims a string and converts it to title case."""
    tokens = f"regexp_extract_all(lower({trimmed(expr)}), '[^{_WORD_BREAK_CHARS}]+|[{_WORD_BREAK_CHARS}]|^$')"
    return (
        f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), '')"
    )


def money(expr: str) -> str:
    """Return SQL that parses a BRL amount as a decimal, yielding null if invalid."""
    number_text = trimmed(f"translate(replace({expr}, 'R$', ''), ',.', '.')")
    return f"TRY_CAST(regexp_extract({number_text}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(38, 9))"


def day(expr: str) -> str:
    """Return SQL that parses a ``DD/MM/YYYY`` date, yielding null if invalid."""
    date_text = (
        f"regexp_extract({trimmed(expr)}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')"
    )
    return f"CASE WHEN {expr} NOT LIKE '%/0000%' THEN try_strptime({date_text}, '%d/%m/%Y')::DATE END"


def month(expr: str) -> str:
    """Return SQL that formats a date or timestamp as ``YYYY-MM``."""
    return f"left(({expr})::DATE::VARCHAR, 7)"


def _with_recency(table: str, cutoff: str) -> str:
    """Build a subquery of rows loaded before ``cutoff``, with naive UTC load times and ``recency`` (1 = oldest)."""
    return f"""(
        SELECT *, row_number() OVER () AS recency
        FROM (SELECT make_timestamp(epoch_us(ingested_at)) AS ingested_at, * EXCLUDE (ingested_at)
              FROM {table} ORDER BY ALL NULLS FIRST)
        WHERE ingested_at < TIMESTAMP '{cutoff}') r"""


def raw_views(cutoff: str = "infinity") -> str:
    """Build a ``WITH`` clause with CTEs for the cleaned rows loaded before ``cutoff`` and the latest row per key."""
    name_expr = "regexp_replace(regexp_replace(r.associado, '[^A-Za-zÀ-ÿ ]', '', 'g'), ' +', ' ', 'g')"
    return f"""
WITH RECURSIVE contract_rows AS (
    SELECT recency, ingested_at, r.cpf AS raw_cpf, r.placa AS raw_placa, r.modelo AS raw_modelo,
           {digits("r.cpf")} AS cpf,
           {title(name_expr)} AS nome_associado,
           {day("r.dt_nascimento")} AS dt_nascimento,
           {digits("r.telefone")} AS telefone,
           lower({trimmed("r.email")}) AS email,
           {clean("r.estado")} AS uf,
           {title("r.cidade")} AS cidade,
           {plate_key("r.placa")} AS placa,
           {token("r.chassi")} AS chassi,
           {clean("r.marca")} AS marca,
           {clean("translate(r.modelo, '-.', '  ')")} AS modelo,
           {token("r.modelo")} AS model_token,
           r.ano_de_fabricacao AS ano_fabricacao,
           {money("r.valor_fipe")} AS valor_fipe,
           coalesce(synonym.line, {clean("r.linha")}) AS linha_veiculo,
           {day("r.dt_contrato")} AS data_contrato,
           {clean("r.situacao")} AS status_contrato
    FROM {_with_recency("associados", cutoff)}
    LEFT JOIN (VALUES ('CAMINHÃO', 'PESADOS'), ('TERCEIROS', 'PESADOS'), ('MAQUINAS', 'PESADOS'),
                      ('PARTICULAR', 'LEVES'), ('GUINDASTE HID VEIC MD 45007', 'CARRETAS')) synonym(category, line)
           ON synonym.category = {clean("r.linha")}
), log_rows AS (
    SELECT recency, ingested_at, r.placa AS raw_placa, r.imei_aparelho AS raw_imei,
           {plate_key("r.placa")} AS placa,
           {digits("r.imei_aparelho")} AS imei,
           {clean("r.empresa_rastreamento")} AS empresa,
           {clean("r.auto_eletrica_compativel")} AS nome_instalador,
           {money("r.valor_instalacao")} AS logged_price,
           {day("r.dt_envio")} AS data_envio,
           {day("r.dt_entrega")} AS data_entrega,
           {day("r.dt_instalacao")} AS data_instalacao,
           {clean("r.status_envio")} AS status_envio,
           {clean("r.status_instalacao")} AS status_instalacao,
           {clean("r.termo_assinado")} AS termo_assinado,
           {title("r.cidade")} AS cidade,
           {clean("r.uf")} AS uf
    FROM {_with_recency("base_frota", cutoff)}
), installer_rows AS (
    SELECT recency, ingested_at, r.instalador AS raw_name,
           {clean("r.instalador")} AS nome_instalador,
           {title("r.cidade")} AS cidade_base,
           {clean("r.uf")} AS uf,
           {digits("r.telefone")} AS contato,
           {clean("r.atende_leves")} IS NOT DISTINCT FROM 'SIM' AS atende_leves,
           {clean("r.atende_pesados")} IS NOT DISTINCT FROM 'SIM' AS atende_pesados,
           {money("r.valor_leves")} AS preco_padrao,
           {money("r.valor_pesados")} AS preco_pesados,
           CASE {clean("r.parceiro_azimute")} WHEN 'SIM' THEN 'AZIMUTE' END AS empresa_credenciada
    FROM {_with_recency("instaladores", cutoff)}
), dictionary AS (
    SELECT DISTINCT {token("palavra_chave")} AS keyword, replace(marca_normalizada, '-', ' ') AS brand
    FROM ref_marcas WHERE palavra_chave IS NOT NULL AND marca_normalizada IS NOT NULL
), contracts AS (
    SELECT DISTINCT ON (placa) * FROM contract_rows WHERE placa <> '' ORDER BY recency DESC
), shipments AS (
    SELECT DISTINCT ON (placa) * FROM log_rows WHERE placa <> '' ORDER BY recency DESC
), installers AS (
    SELECT DISTINCT ON (nome_instalador) * FROM installer_rows WHERE nome_instalador <> '' ORDER BY recency DESC
)"""


RAW = raw_views()
