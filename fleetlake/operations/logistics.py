"""Tracker inventory, backlog and lead time reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import vocabulary as V
from fleetlake.functions import rules
from fleetlake.functions.dates import format_month, utc_day
from fleetlake.functions.measures import safe_divide, total
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.balances import compute_running_balances
from fleetlake.operators.ranking import exact_percentiles
from fleetlake.operators.reshape import unpivot_values
from fleetlake.sources.extracts import LOAD_TIME, STEP_DATES, Contracts, FleetLog


def idle_stock_aging(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count each installer's idle trackers for active contracts by age bucket, as of the log's last day.

    Age is measured in days since delivery, and the oldest stock has priority for follow-up. Rows are grouped
    by the logged installer name, even if it is not in the installer list.
    """
    fleet_log = FleetLog.read(spark, bronze_dir)
    active_contracts = (
        Contracts.read(spark, bronze_dir)
        .current("status_contrato")
        .where(rules.is_active())
    )
    age_days = F.col("age")
    return (
        fleet_log.current(
            "nome_instalador", "data_entrega", "status_envio", "status_instalacao"
        )
        .where(rules.is_idle_stock())
        .join(active_contracts, "placa")
        .withColumn("age", F.datediff(fleet_log.last_day(), "data_entrega"))
        .groupBy("nome_instalador")
        .agg(
            F.count("*").alias("trackers"),
            F.count_if(age_days <= 7).alias("up_to_7"),
            F.count_if(age_days.between(8, 30)).alias("up_to_30"),
            F.count_if(age_days.between(31, 90)).alias("up_to_90"),
            F.count_if(age_days > 90).alias("over_90"),
            F.count_if(age_days.isNull()).alias("undated"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def state_lead_time_percentiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 transport and installation lead times per state.

    The marts report means, which hide slow orders. Orders that needed no shipping are excluded; negative
    durations are included and also counted separately.
    """
    durations = {
        "transport": F.datediff("data_entrega", "data_envio"),
        "installation": F.datediff("data_instalacao", "data_entrega"),
    }
    shipments = (
        FleetLog.read(spark, bronze_dir)
        .current("uf", "status_envio", *STEP_DATES)
        .where(~F.col("status_envio").eqNullSafe(V.NO_SHIPPING))
    )
    return exact_percentiles(
        shipments.select("uf", unpivot_values("stage", "days", durations)),
        ["uf", "stage"],
        "days",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99},
        total("count").alias("shipments"),
        total("count", where=F.col("days") < 0).alias("negative"),
        safe_divide(F.sum(F.col("days") * F.col("count")), F.sum("count")).alias(
            "mean_days"
        ),
    )


def daily_logistics_backlog(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count trackers in transit, awaiting installation and installed, for each state and day of the log.

    Completing a step implies all earlier steps are complete, so out-of-order dates cannot double-count a
    tracker. Each backlog is then the difference between two cumulative counts.
    """
    fleet_log = FleetLog.read(spark, bronze_dir)
    completion_dates = {
        "ordered": F.lit(None).cast("date"),
        "sent": F.least(*STEP_DATES),
        "delivered": F.least("data_entrega", "data_instalacao"),
        "installed": F.col("data_instalacao"),
    }
    steps = ["sent", "delivered", "installed"]
    step_events = (
        fleet_log.current("uf", *STEP_DATES)
        .where(is_non_empty("uf"))
        .select("uf", unpivot_values("step", "day", completion_dates))
        .withColumns(
            {
                step: ((F.col("step") == step) & F.isnotnull("day")).cast("int")
                for step in steps
            }
        )
    )
    return compute_running_balances(
        step_events, "uf", "day", steps, fleet_log.first_day(), fleet_log.last_day()
    ).select(
        "uf",
        "day",
        (F.col("sent") - F.col("delivered")).alias("in_transit"),
        (F.col("delivered") - F.col("installed")).alias("waiting"),
        "installed",
    )


def device_vendor_inventory(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count each vendor's trackers by first-seen month and current status.

    Vendor and status come from the latest record for each IMEI, regardless of plate. ``devices_to_date`` is the
    vendor's running total.
    """
    devices = (
        FleetLog.read(spark, bronze_dir)
        .having("imei")
        .latest_by("imei", "empresa", "status_instalacao", first_seen=F.min(LOAD_TIME))
    )
    return (
        devices.groupBy(
            "empresa", format_month(utc_day("first_seen")).alias("first_month")
        )
        .agg(
            F.count("*").alias("devices"),
            F.count_if(rules.is_installed()).alias("installed"),
            F.count_if(rules.is_pending_installation()).alias("pending"),
            F.count_if(rules.is_removed()).alias("removed"),
        )
        .withColumns(
            {
                "other": F.expr("devices - installed - pending - removed"),
                "devices_to_date": F.sum("devices").over(
                    Window.partitionBy("empresa").orderBy("first_month")
                ),
            }
        )
    )
