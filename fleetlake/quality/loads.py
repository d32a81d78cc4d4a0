"""Load monitoring: volume anomalies and out-of-order records."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.dates import utc_day
from fleetlake.functions.text import is_non_empty
from fleetlake.operators.reshape import union_all
from fleetlake.sources.extracts import (
    LOAD_TIME,
    Contracts,
    Extract,
    FleetLog,
    Installers,
)

BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# A day is anomalous if it differs from the baseline by both this factor and this many Poisson standard deviations.
VOLUME_FACTOR = 2
VOLUME_DEVIATIONS = 4


def daily_row_counts(
    extracts: Iterable[Extract], as_of: date | None = None
) -> DataFrame:
    """Return the ``row_count`` per ``source_table`` and ``day`` since the table's first load, filling gaps with zero.

    The range ends at ``as_of``, defaulting to the latest load of any table, so that a stalled feed is visible.
    """
    loads_df = union_all(
        extract.rows.select(
            F.lit(extract.name).alias("source_table"),
            utc_day(LOAD_TIME).alias("loaded"),
        )
        for extract in extracts
    )
    next_load_date = F.lead("loaded").over(
        Window.partitionBy("source_table").orderBy("loaded")
    )
    row_count = F.when(F.col("day") == F.col("loaded"), F.col("count")).otherwise(0)
    end_date = F.lit(as_of) if as_of else F.max("loaded").over(Window.partitionBy())
    return (
        loads_df.groupBy("source_table", "loaded")
        .count()
        .withColumn("until", F.least(next_load_date - 1, end_date))
        .where("loaded <= until")
        .withColumn("day", F.explode(F.sequence("loaded", "until")))
        .select("source_table", "day", row_count.alias("row_count"))
    )


def load_volume_monitor(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each raw table's daily row count with a baseline to detect missing, partial and duplicate loads.

    The baseline is the median for the same weekday over the previous eight weeks. The verdict is ``missing``, ``low``,
    ``high`` or ``normal``, or null with fewer than four weeks of history. Pass ``as_of``, the last day on which
    loads are expected, to detect an outage of all feeds.
    """
    extracts = (
        extract_cls.read(spark, bronze_dir)
        for extract_cls in (Contracts, FleetLog, Installers)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    baseline_window = (
        Window.partitionBy("source_table", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    median = F.when(
        F.count("*").over(baseline_window) >= MIN_BASELINE_WEEKS,
        F.percentile(row_count, 0.5).over(baseline_window),
    )
    is_outlier = F.abs(row_count - baseline) > VOLUME_DEVIATIONS * F.sqrt(baseline + 1)
    verdict = (
        F.when(is_outlier & (row_count == 0), "missing")
        .when(is_outlier & (row_count * VOLUME_FACTOR <= baseline), "low")
        .when(is_outlier & (row_count >= baseline * VOLUME_FACTOR), "high")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        daily_row_counts(extracts, as_of)
        .withColumn("usual_rows", median)
        .withColumn("verdict", verdict)
    )


def stale_shipment_overrides(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List vehicles whose current log row is at an earlier stage than one already logged for their latest tracker.

    The warehouse keeps the most recently loaded row, so a late-arriving row can make an installed tracker appear
    in transit in every report and trigger needless follow-up. The ``reason`` is ``same_tracker``, or
    ``no_tracker`` for a pre-dispatch row, which may also be a legitimate new order. After a removal, a
    pre-dispatch row is treated as a new order and excluded.
    """
    fleet_log = FleetLog.read(spark, bronze_dir)
    fields = ("imei", "status_envio", "status_instalacao", LOAD_TIME)
    stage_names = F.lit([*rules.FUNNEL_STAGES, "removed"])
    stage_index = F.when(rules.is_removed(), len(rules.FUNNEL_STAGES)).otherwise(
        rules.funnel_stage_index()
    )
    recency_key = F.struct(LOAD_TIME, "raw_placa", "raw_imei_aparelho")
    latest_trackers_df = (
        fleet_log.having("placa", "imei")
        .select("placa", "raw_placa", "raw_imei_aparelho", *fields)
        .groupBy("placa", "imei")
        .agg(
            F.max(recency_key).alias("seen"),
            F.max(F.struct(stage_index.alias("step"), LOAD_TIME)).alias("furthest"),
        )
        .groupBy("placa")
        .agg(F.max(F.struct("seen", "imei", "furthest.*")).alias("furthest"))
    )
    return (
        fleet_log.current(*fields)
        .join(latest_trackers_df, "placa")
        .where(
            (F.col("furthest.step") > stage_index)
            & (
                is_non_empty("imei")
                | (F.col("furthest.step") < len(rules.FUNNEL_STAGES))
            )
        )
        .select(
            "placa",
            "furthest.imei",
            F.when(is_non_empty("imei"), "same_tracker")
            .otherwise("no_tracker")
            .alias("reason"),
            F.get(stage_names, "furthest.step").alias("furthest_stage"),
            F.col(f"furthest.{LOAD_TIME}").alias("last_logged_at"),
            F.get(stage_names, stage_index).alias("current_stage"),
            F.col(LOAD_TIME).alias("overridden_at"),
        )
    )
