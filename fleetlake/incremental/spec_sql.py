"""DuckDB reference queries for testing the incremental jobs. Expected results come from comparing two full rebuilds."""

from fleetlake.gold.spec_sql import MART_VIEWS
from fleetlake.silver.spec_sql import STAR, STAR_VIEWS
from fleetlake.sources.spec_sql import raw_views


def _build_snapshot_query(view: str, before: str = "infinity") -> str:
    return f"({raw_views(before)}{STAR_VIEWS}{MART_VIEWS} SELECT *, true AS present FROM {view})"


def _build_change_query(view: str, key: str) -> str:
    return f"""
SELECT later.* EXCLUDE (present),
       CASE WHEN earlier.present IS NULL THEN 'inserted' WHEN later IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change
FROM {_build_snapshot_query(view)} later
LEFT JOIN {_build_snapshot_query(view, "2025-10-01")} earlier ON later.{key} IS NOT DISTINCT FROM earlier.{key}"""


def _delta(measure: str) -> str:
    return f"coalesce(later.{measure}, 0) - coalesce(earlier.{measure}, 0)"


MERGED_MEMBERS = _build_change_query("dim_members", "cpf")

MERGED_INSTALLATIONS = _build_change_query("facts_by_plate", "placa")

BACKFILLED_DEVICES = f"""{STAR}, recent AS (
    SELECT imei, min(ingested_at) AS seen FROM log_rows
    WHERE raw_imei <> '' AND ingested_at >= TIMESTAMP '2025-01-01' GROUP BY imei
)
SELECT d.*, CASE WHEN seen IS NULL THEN 'inserted' WHEN data_primeira_aparicao < seen THEN 'backdated'
                 ELSE 'unchanged' END AS change
FROM dim_devices d LEFT JOIN recent USING (imei)"""

_GROUP_KEYS = ("mes_referencia", "uf", "linha_veiculo")

PORTFOLIO_DIFFERENCES = f"""
SELECT {", ".join(f"coalesce(later.{key}, earlier.{key}) AS {key}" for key in _GROUP_KEYS)},
       CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       {_delta("total_contratos")} AS total_delta,
       {_delta("contratos_ativos")} AS active_delta,
       {_delta("contratos_cancelados")} AS cancelled_delta,
       {_delta("valor_total_fipe_protegido")} AS fipe_delta
FROM {_build_snapshot_query("portfolio")} later
FULL JOIN {_build_snapshot_query("portfolio", "2025-12-01")} earlier
       ON {" AND ".join(f"later.{key} IS NOT DISTINCT FROM earlier.{key}" for key in _GROUP_KEYS)}
WHERE later IS DISTINCT FROM earlier"""
