"""Registry of jobs by name. Each job takes a SparkSession and data paths, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlake.bronze import deliveries, landing
from fleetlake.gold import dashboard, drilldown, marts
from fleetlake.history import portfolio, versions
from fleetlake.incremental import dimension_merges, fact_merge, restatement
from fleetlake.matching import dictionary, identity, names
from fleetlake.models import (
    anomalies,
    book_value,
    brands,
    cancellations,
    demand,
    lead_time,
    segments,
)
from fleetlake.operations import coverage, logistics, payments, worklists
from fleetlake.plans import catalog, exports, publishing, refresh
from fleetlake.quality import dates, keys, loads, raw_values, reconciliation
from fleetlake.silver import dimensions, facts
from fleetlake.sketches import estimates
from fleetlake.streaming import deadlines, ingest, live_tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.warehouse_full_refresh,
        publishing.publish_warehouse,
        publishing.warehouse_apply_deliveries,
        refresh.run_silver_dimensions,
        refresh.run_gold_marts,
        refresh.store_current_rows,
        exports.export_silver_csv,
        exports.export_gold_csv,
        catalog.register_layer,
        catalog.superseded_versions,
        landing.land_files,
        deliveries.run_bronze_loads,
        deliveries.bronze_load_members,
        deliveries.bronze_load_fleet_log,
        deliveries.bronze_load_installers,
        deliveries.bronze_load_brand_keywords,
        deliveries.bronze_load_manifest,
        dimensions.dim_installers,
        dimensions.dim_members,
        dimensions.dim_vehicles,
        dimensions.dim_devices,
        dimensions.dim_vehicles_by_plate,
        facts.fct_installations,
        facts.fct_installations_by_plate,
        marts.agg_portfolio_profile,
        marts.agg_operation_status,
        marts.agg_partner_ranking,
        marts.unlinked_partner_orders,
        dashboard.partner_efficiency_ranking,
        dashboard.state_bottleneck_heatmap,
        dashboard.operational_funnel,
        dashboard.partner_cost_audit,
        drilldown.installation_360,
        drilldown.portfolio_rollup,
        drilldown.fleet_brand_mix,
        dates.strict_date_gate,
        raw_values.bronze_value_validation,
        raw_values.bronze_column_profile,
        keys.dedup_audit,
        keys.star_integrity_audit,
        reconciliation.contract_log_reconciliation,
        reconciliation.mart_coverage_reconciliation,
        reconciliation.lifecycle_date_anomalies,
        reconciliation.partner_payout_overcount,
        loads.load_volume_monitor,
        loads.stale_shipment_overrides,
        worklists.unsigned_term_worklist,
        worklists.trackers_to_recover,
        worklists.heavy_vehicle_misassignments,
        worklists.installer_reassignments,
        worklists.shared_tracker_conflicts,
        logistics.idle_stock_aging,
        logistics.state_lead_time_percentiles,
        logistics.daily_logistics_backlog,
        logistics.device_vendor_inventory,
        coverage.unprotected_portfolio,
        coverage.fleet_owner_exposure,
        coverage.installer_coverage_gaps,
        payments.partner_monthly_payouts,
        payments.logged_price_variance,
        payments.installation_price_as_of,
        versions.contract_status_history,
        versions.installer_price_history,
        versions.tracker_assignment_history,
        versions.shipment_status_transitions,
        portfolio.portfolio_month_end_snapshots,
        portfolio.cohort_retention,
        dimension_merges.dim_members_upsert,
        dimension_merges.dim_devices_backfill,
        fact_merge.fct_incremental_merge,
        restatement.portfolio_late_restatement,
        ingest.stream_log_ingest,
        live_tables.stream_current_shipments,
        live_tables.stream_operation_status,
        live_tables.stream_state_activity_windows,
        deadlines.stream_contract_first_dispatch,
        deadlines.stream_stalled_deliveries,
        dictionary.model_keyword_matches,
        dictionary.keyword_conflicts,
        dictionary.keyword_precision,
        dictionary.keyword_suggestions,
        names.installer_name_suggestions,
        names.duplicate_member_candidates,
        identity.member_contact_groups,
        identity.vehicle_identity_groups,
        estimates.approx_fleet_reach,
        estimates.approx_fipe_quantiles,
        estimates.approx_hot_keys,
        brands.brand_classifier,
        brands.brand_suggestions,
        book_value.fipe_value_imputation,
        book_value.portfolio_value_gaps,
        cancellations.cancellation_risk,
        cancellations.retention_worklist,
        lead_time.installation_time_model,
        lead_time.open_order_due_dates,
        demand.contract_demand_forecast,
        segments.partner_segments,
        anomalies.installation_anomaly_scores,
    )
}
