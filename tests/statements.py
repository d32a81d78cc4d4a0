"""Reference SQL for each job that produces an exact result."""

from fleetlake.bronze import spec_sql as bronze_sql
from fleetlake.gold import spec_sql as gold_sql
from fleetlake.history import spec_sql as history_sql
from fleetlake.incremental import spec_sql as incremental_sql
from fleetlake.matching import spec_sql as matching_sql
from fleetlake.operations import spec_sql as operations_sql
from fleetlake.plans import spec_sql as plans_sql
from fleetlake.quality import spec_sql as quality_sql
from fleetlake.silver import spec_sql as silver_sql
from fleetlake.streaming import spec_sql as streaming_sql

STATEMENTS = {
    "dim_installers": silver_sql.INSTALLER_DIMENSION,
    "dim_members": silver_sql.MEMBER_DIMENSION,
    "dim_vehicles": silver_sql.VEHICLE_DIMENSION,
    "dim_devices": silver_sql.DEVICE_DIMENSION,
    "dim_vehicles_by_plate": silver_sql.VEHICLES_BY_PLATE,
    "fct_installations": silver_sql.INSTALLATIONS,
    "fct_installations_by_plate": silver_sql.INSTALLATIONS_BY_PLATE,
    "agg_portfolio_profile": gold_sql.PORTFOLIO_PROFILE,
    "agg_operation_status": gold_sql.OPERATION_STATUS,
    "agg_partner_ranking": gold_sql.PARTNER_RANKING,
    "partner_efficiency_ranking": gold_sql.PARTNER_EFFICIENCY,
    "state_bottleneck_heatmap": gold_sql.STATE_BOTTLENECKS,
    "operational_funnel": gold_sql.FUNNEL,
    "partner_cost_audit": gold_sql.PARTNER_COSTS,
    "installation_360": gold_sql.INSTALLATION_DETAILS,
    "portfolio_rollup": gold_sql.PORTFOLIO_SUBTOTALS,
    "fleet_brand_mix": gold_sql.BRAND_MIX,
    "run_silver_dimensions": plans_sql.DIMENSION_COUNTS,
    "run_gold_marts": plans_sql.MART_TOTALS,
    "warehouse_full_refresh": plans_sql.TABLE_COUNTS,
    "export_silver_csv": plans_sql.SILVER_CELL_COUNTS,
    "export_gold_csv": gold_sql.PORTFOLIO_PROFILE,
    "bronze_load_members": bronze_sql.ACCEPTED_CONTRACTS,
    "bronze_load_fleet_log": bronze_sql.ACCEPTED_LOG_ROWS,
    "bronze_load_installers": bronze_sql.ACCEPTED_INSTALLERS,
    "bronze_load_brand_keywords": bronze_sql.ACCEPTED_KEYWORDS,
    "bronze_load_manifest": bronze_sql.LOAD_MANIFEST,
    "run_bronze_loads": bronze_sql.LOADED_ROW_COUNTS,
    "strict_date_gate": quality_sql.UNREADABLE_DATES,
    "bronze_value_validation": quality_sql.VALUE_VALIDATION_COUNTS,
    "bronze_column_profile": quality_sql.COLUMN_PROFILE,
    "dedup_audit": quality_sql.DEDUP_LOSSES,
    "star_integrity_audit": quality_sql.KEY_VIOLATIONS,
    "contract_log_reconciliation": quality_sql.PLATE_FINDINGS,
    "mart_coverage_reconciliation": quality_sql.MART_COVERAGE,
    "lifecycle_date_anomalies": quality_sql.DATES_OUT_OF_ORDER,
    "partner_payout_overcount": quality_sql.OVERSTATED_PAY,
    "load_volume_monitor": quality_sql.DAILY_LOAD_CHECKS,
    "stale_shipment_overrides": quality_sql.OVERRIDDEN_STEPS,
    "unsigned_term_worklist": operations_sql.UNSIGNED_TERMS,
    "trackers_to_recover": operations_sql.TRACKERS_TO_RECOVER,
    "heavy_vehicle_misassignments": operations_sql.HEAVY_MISASSIGNMENTS,
    "installer_reassignments": operations_sql.REASSIGNMENTS,
    "shared_tracker_conflicts": operations_sql.SHARED_TRACKERS,
    "idle_stock_aging": operations_sql.IDLE_STOCK_AGES,
    "state_lead_time_percentiles": operations_sql.LEAD_TIME_PERCENTILES,
    "daily_logistics_backlog": operations_sql.DAILY_BACKLOG,
    "device_vendor_inventory": operations_sql.VENDOR_INVENTORY,
    "unprotected_portfolio": operations_sql.UNPROTECTED_VEHICLES,
    "fleet_owner_exposure": operations_sql.OWNER_EXPOSURE,
    "installer_coverage_gaps": operations_sql.COVERAGE_GAPS,
    "partner_monthly_payouts": operations_sql.MONTHLY_PAYOUTS,
    "logged_price_variance": operations_sql.PRICE_VARIANCE,
    "installation_price_as_of": operations_sql.PRICES_THEN_AND_NOW,
    "contract_status_history": history_sql.CONTRACT_VERSIONS,
    "installer_price_history": history_sql.PRICE_VERSIONS,
    "tracker_assignment_history": history_sql.TRACKER_ASSIGNMENTS,
    "shipment_status_transitions": history_sql.STATUS_TRANSITIONS,
    "portfolio_month_end_snapshots": history_sql.MONTH_END_PORTFOLIO,
    "cohort_retention": history_sql.COHORT_RETENTION,
    "dim_members_upsert": incremental_sql.MERGED_MEMBERS,
    "dim_devices_backfill": incremental_sql.BACKFILLED_DEVICES,
    "fct_incremental_merge": incremental_sql.MERGED_INSTALLATIONS,
    "portfolio_late_restatement": incremental_sql.PORTFOLIO_DIFFERENCES,
    "stream_log_ingest": streaming_sql.STORED_LOG_DAYS,
    "stream_current_shipments": streaming_sql.CURRENT_SHIPMENTS,
    "stream_operation_status": streaming_sql.OPERATION_BOARD,
    "stream_state_activity_windows": streaming_sql.ACTIVITY_WINDOWS,
    "stream_contract_first_dispatch": streaming_sql.DISPATCH_OUTCOMES,
    "stream_stalled_deliveries": streaming_sql.STALLED_DELIVERIES,
    "model_keyword_matches": matching_sql.MODEL_MATCHES,
    "keyword_conflicts": matching_sql.KEYWORD_CONFLICTS,
    "keyword_precision": matching_sql.KEYWORD_AGREEMENT,
    "keyword_suggestions": matching_sql.KEYWORD_SUGGESTIONS,
    "installer_name_suggestions": matching_sql.NAME_SUGGESTIONS,
    "duplicate_member_candidates": matching_sql.DUPLICATE_MEMBERS,
    "member_contact_groups": matching_sql.CONTACT_GROUPS,
    "vehicle_identity_groups": matching_sql.VEHICLE_GROUPS,
}
