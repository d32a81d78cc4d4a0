"""Reference DuckDB SQL for the refresh and export job summaries, used to compute expected results in tests."""

from fleetlake.gold.spec_sql import MARTS

_DIMENSION_IDS = {
    "dim_installers": "id_instalador",
    "dim_members": "id_associado",
    "dim_vehicles": "id_veiculo",
    "dim_devices": "id_dispositivo",
}
_SILVER_VIEWS = {name: name for name in _DIMENSION_IDS} | {"fct_installations": "facts"}
_GOLD_VIEWS = {
    "agg_portfolio_profile": "portfolio",
    "agg_operation_status": "operations",
    "agg_partner_ranking": "partners",
}

DIMENSION_COUNTS = MARTS + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_ids,
               count(*) - count({key}) AS null_ids FROM {name}"""
    for name, key in _DIMENSION_IDS.items()
)

MART_TOTALS = f"""{MARTS}
SELECT 'agg_portfolio_profile' AS table_name, count(*) AS row_count,
       coalesce(sum(total_contratos), 0)::BIGINT AS volume, sum(valor_total_fipe_protegido) AS amount
FROM portfolio
UNION ALL
SELECT 'agg_operation_status', count(*), coalesce(sum(total_veiculos), 0)::BIGINT, NULL FROM operations
UNION ALL
SELECT 'agg_partner_ranking', count(*), coalesce(sum(total_ordens_servico), 0)::BIGINT, sum(valor_total_repassado)
FROM partners"""

TABLE_COUNTS = MARTS + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count FROM {view}"
    for layer, views in (("silver", _SILVER_VIEWS), ("gold", _GOLD_VIEWS))
    for name, view in views.items()
)

SILVER_CELL_COUNTS = MARTS + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum(len(list_filter(cells, lambda cell: cell IS NULL))), 0)::BIGINT AS null_cells,
               coalesce(sum(len(list_filter(cells, lambda cell: cell = ''))), 0)::BIGINT AS empty_cells
        FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {view}))"""
    for name, view in _SILVER_VIEWS.items()
)
