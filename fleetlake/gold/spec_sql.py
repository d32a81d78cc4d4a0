"""DuckDB reference queries for the marts and dashboard views, used to compute expected results in tests."""

from fleetlake.silver.spec_sql import STAR
from fleetlake.sources.spec_sql import ACTIVE, IDLE, IN_TRANSIT, INSTALLED, month


def _mean_days(days: str) -> str:
    """Return SQL for the mean of ``days``, rounded half away from zero to one decimal using integer arithmetic."""
    return f"(sign(sum({days})) * ((20 * abs(sum({days})) + count({days})) // (2 * count({days})))) / 10"


_PORTFOLIO_MEASURES = f"""
    count(DISTINCT id_instalacao) AS total_contratos,
    count(*) FILTER ({ACTIVE}) AS contratos_ativos,
    count(*) FILTER (status_contrato = 'INATIVO') AS contratos_cancelados,
    sum(valor_fipe) AS valor_total_fipe_protegido"""

OPERATIONS_COUNTS = f"""
    count(*) FILTER ({IN_TRANSIT}) AS qtd_em_transito,
    count(*) FILTER ({IDLE}) AS qtd_estoque_parado,
    count(*) FILTER ({INSTALLED}) AS qtd_instalados,
    count(*) FILTER ({INSTALLED} AND termo_assinado = 'NÃO') AS qtd_risco_termo,
    count(*) AS total_veiculos"""

PARTNER_MEASURES = f"""
    count(DISTINCT id_instalacao) AS total_ordens_servico,
    count(*) FILTER ({INSTALLED}) AS qtd_instalados,
    count(*) FILTER ({IDLE} AND {ACTIVE}) AS qtd_pendentes,
    count(*) FILTER (status_instalacao = 'REMOVIDO') AS qtd_removidos,
    sum(valor_instalacao) AS valor_total_repassado,
    count(*) FILTER ({IN_TRANSIT}) AS qtd_em_transito,
    count(*) FILTER (status_envio IN ('ENTREGUE', 'N/A')) AS qtd_entregues,
    {_mean_days("data_entrega - data_envio")} AS media_dias_transporte,
    {_mean_days("data_instalacao - data_entrega")} AS media_dias_instalacao"""

MART_VIEWS = f""", portfolio_rows AS (
    SELECT {month("data_contrato")} AS mes_referencia, uf, linha_veiculo, id_instalacao, status_contrato, valor_fipe
    FROM facts LEFT JOIN dim_vehicles USING (id_veiculo) LEFT JOIN dim_members USING (id_associado)
), portfolio AS (
    SELECT mes_referencia, uf, linha_veiculo, {_PORTFOLIO_MEASURES} FROM portfolio_rows GROUP BY ALL
), followed AS (
    SELECT * FROM facts WHERE uf_entrega IS NOT NULL AND status_contrato = 'ATIVO'
), operations AS (
    SELECT uf_entrega, {OPERATIONS_COUNTS} FROM followed GROUP BY ALL
), partners AS (
    SELECT nome_instalador, cidade_base, uf, empresa_credenciada, {PARTNER_MEASURES}
    FROM facts JOIN dim_installers USING (id_instalador)
    WHERE status_envio <> 'PENDENTE' AND status_instalacao <> 'JÁ POSSUI'
    GROUP BY ALL
)"""

MARTS = STAR + MART_VIEWS

PORTFOLIO_PROFILE = f"""{MARTS}
SELECT * FROM portfolio ORDER BY mes_referencia DESC NULLS LAST, uf NULLS FIRST, contratos_ativos DESC"""

OPERATION_STATUS = f"{MARTS} SELECT * FROM operations ORDER BY qtd_instalados DESC"

PARTNER_RANKING = f"{MARTS} SELECT * FROM partners ORDER BY qtd_instalados DESC"

PARTNER_EFFICIENCY = f"""{MARTS}
SELECT nome_instalador, cidade_base, uf, qtd_instalados, qtd_pendentes,
       qtd_instalados / nullif(qtd_instalados + qtd_pendentes, 0) AS completion_rate,
       rank() OVER (ORDER BY qtd_instalados DESC, qtd_pendentes) AS national_rank,
       rank() OVER (PARTITION BY uf ORDER BY qtd_instalados DESC, qtd_pendentes) AS state_rank
FROM partners"""

PARTNER_COSTS = f"""{MARTS}, tickets AS (
    SELECT nome_instalador, cidade_base, uf, total_ordens_servico, valor_total_repassado,
           valor_total_repassado::DOUBLE / nullif(total_ordens_servico, 0) AS average_ticket
    FROM partners
)
SELECT *,
       (SELECT sum(valor_total_repassado)::DOUBLE / sum(total_ordens_servico) FROM tickets peer
        WHERE peer.uf IS NOT DISTINCT FROM t.uf AND peer.average_ticket IS NOT NULL) AS state_ticket,
       valor_total_repassado::DOUBLE / nullif(sum(valor_total_repassado) OVER (), 0) AS payout_share
FROM tickets t"""

STATE_BOTTLENECKS = f"""{MARTS}
SELECT uf_entrega, total_veiculos, qtd_em_transito, qtd_estoque_parado,
       qtd_em_transito / total_veiculos AS transit_rate,
       qtd_estoque_parado / total_veiculos AS idle_rate,
       qtd_estoque_parado / nullif(sum(qtd_estoque_parado) OVER (), 0) AS idle_share,
       rank() OVER (ORDER BY qtd_estoque_parado DESC) AS idle_rank
FROM operations"""

FUNNEL = f"""{MARTS}, progress AS (
    SELECT uf_entrega, unnest([0, 1, 2, 3]) AS step,
           CASE WHEN {INSTALLED} THEN 3 WHEN status_envio IN ('ENTREGUE', 'N/A') THEN 2
                WHEN status_envio = 'ENVIADO' THEN 1 ELSE 0 END AS reached
    FROM followed
), steps AS (
    SELECT uf_entrega, step, ['contracted', 'shipped', 'delivered', 'installed'][step + 1] AS stage,
           count(*) FILTER (reached >= step) AS vehicles
    FROM progress GROUP BY ALL
)
SELECT *, vehicles / nullif(lag(vehicles) OVER (PARTITION BY uf_entrega ORDER BY step), 0) AS conversion FROM steps"""

INSTALLATION_DETAILS = f"""{STAR}
SELECT id_instalacao, status_contrato, status_instalacao, uf_entrega, valor_instalacao,
       nome_associado, uf AS member_uf, imei, empresa,
       (data_envio - data_contrato)::INT AS days_to_ship,
       (data_entrega - data_envio)::INT AS days_in_transit,
       (data_instalacao - data_entrega)::INT AS days_to_install,
       (data_instalacao - data_contrato)::INT AS days_total
FROM facts LEFT JOIN dim_members USING (id_associado) LEFT JOIN dim_devices USING (id_dispositivo)"""

PORTFOLIO_SUBTOTALS = f"""{MARTS}
SELECT grouping(mes_referencia, uf, linha_veiculo)::INT AS level, mes_referencia, uf, linha_veiculo,
       {_PORTFOLIO_MEASURES}
FROM portfolio_rows GROUP BY CUBE (mes_referencia, uf, linha_veiculo) HAVING count(*) > 0"""

BRAND_MIX = f"""{STAR}
SELECT linha_veiculo, marca, count(*) AS vehicles, count(DISTINCT modelo) AS models, sum(valor_fipe) AS fipe_total,
       count(*) / sum(count(*)) OVER (PARTITION BY linha_veiculo) AS line_share,
       rank() OVER (PARTITION BY linha_veiculo ORDER BY count(*) DESC) AS line_rank
FROM vehicles_by_plate GROUP BY linha_veiculo, marca"""
