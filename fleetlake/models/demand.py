"""Top-down forecast of new contracts per state and week.

State-level weekly counts are too noisy to estimate trend or seasonality, so the national total is forecast
first: its recent level, scaled by the change over the same weeks a year earlier. That total is then allocated
to states by their share of the last 26 weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import safe_divide, total
from fleetlake.functions.text import is_non_empty
from fleetlake.models.training import report_metrics
from fleetlake.sources.extracts import Contracts
from fleetlake.sources.scratch import materialize

RECENT_WEEKS = 8
SHARE_WEEKS = 26
YEAR_WEEKS = 52
# Half-width of the centred moving average applied to the prior year's weekly counts.
SMOOTHING_WEEKS = 2
# Weekly pseudocount added to the seasonal ratio's numerator and denominator, so sparse history gives a factor near 1.
DAMPING = 10


def _weekly_mean(first_week: int, last_week: int) -> Column:
    """Return the mean contracts per week over the inclusive range, counting missing weeks as zero."""
    return total("contracts", where=F.col("week").between(first_week, last_week)) / (
        last_week - first_week + 1
    )


def forecast_weeks(weekly_counts: DataFrame, weeks: int) -> DataFrame:
    """Return each state's ``actual``, ``forecast`` and ``baseline`` contracts for the first ``weeks`` weeks.

    ``weekly_counts`` holds ``contracts`` per ``uf`` and ``week``, where week 0 is the first forecast week.
    The baseline is the state's recent weekly mean.
    """
    if not 0 < weeks <= YEAR_WEEKS - SMOOTHING_WEEKS:
        raise ValueError(
            f"Between 1 and {YEAR_WEEKS - SMOOTHING_WEEKS} weeks can be forecast, not {weeks}"
        )
    recent_mean = _weekly_mean(-RECENT_WEEKS, -1)
    half_year_mean = _weekly_mean(-SHARE_WEEKS, -1)
    prior_year_mean = _weekly_mean(-YEAR_WEEKS - RECENT_WEEKS, -YEAR_WEEKS - 1)
    has_prior_year = F.min("week") < -YEAR_WEEKS - RECENT_WEEKS

    def seasonal_factor(week: int) -> Column:
        smoothed_mean = _weekly_mean(
            week - YEAR_WEEKS - SMOOTHING_WEEKS, week - YEAR_WEEKS + SMOOTHING_WEEKS
        )
        return F.when(
            has_prior_year & (prior_year_mean > 0),
            (smoothed_mean + DAMPING) / (prior_year_mean + DAMPING),
        ).otherwise(1.0)

    level_factor = F.coalesce(safe_divide(recent_mean, half_year_mean), F.lit(0.0))
    factors = (
        weekly_counts.where("week < 0")
        .agg(F.array(*(level_factor * seasonal_factor(week) for week in range(weeks))))
        .scalar()
    )
    actuals = F.array(
        *(total("contracts", where=F.col("week") == week) for week in range(weeks))
    )
    return (
        weekly_counts.groupBy("uf")
        .agg(
            F.min("week").alias("first"),
            half_year_mean.alias("usual"),
            recent_mean.alias("baseline"),
            actuals.alias("actuals"),
        )
        .where(F.col("first") < 0)
        .select("*", F.posexplode("actuals").alias("week", "actual"))
        .select(
            "uf",
            "week",
            "actual",
            (F.col("usual") * F.get(factors, "week")).alias("forecast"),
            "baseline",
        )
    )


def contract_demand_forecast(
    spark: SparkSession,
    bronze_dir: str,
    model_dir: str | None = None,
    start: date = date(2025, 9, 1),
    weeks: int = 8,
) -> DataFrame:
    """Forecast each state's weekly new contracts from ``start``, using only earlier weeks.

    Used to plan tracker stock and installer capacity. ``actual`` is the count observed so far for each
    week. The total absolute errors of the forecast and of a recent-mean baseline are stored.
    """
    week_offset = F.floor(F.datediff("data_contrato", F.lit(start)) / 7).alias("week")
    contracts = Contracts.read(spark, bronze_dir).current("uf", "data_contrato")
    weekly_counts = materialize(
        contracts.groupBy("uf", week_offset).agg(F.count("*").alias("contracts"))
    )
    forecasts = forecast_weeks(weekly_counts.where(is_non_empty("uf")), weeks)
    error_aggs = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    report_metrics(forecasts.agg(*error_aggs), model_dir, "contract_demand_forecast")
    return forecasts.select(
        "uf",
        F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
        "actual",
        "forecast",
    )
