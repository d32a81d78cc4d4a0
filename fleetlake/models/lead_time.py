"""Lead time prediction, in days from tracker shipment to installation.

Transit time depends on the state, and the remaining time on the installer. The model is therefore
hierarchical, with estimates for the whole network, each state, and each installer within a state. Each
is shrunk towards its parent, more strongly for groups with few orders. Durations are averaged in log space
to limit the effect of outliers. The model is a table because the number of installers grows with the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.models.training import is_holdout, report_metrics, get_or_train_model
from fleetlake.operators.joins import lookup_join
from fleetlake.sources.extracts import FleetLog
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import Table

LEVELS = ("uf", "nome_instalador")
# Weight of the parent estimate, as an equivalent number of orders.
PRIOR_ORDERS = 3


def fit_lead_time_model(train_df: DataFrame) -> DataFrame:
    """Roll up order counts and summed log durations by group. ``depth`` is the number of grouping levels used."""
    # Cast to decimal so totals do not depend on summation order.
    log_days = F.log1p("actual_days").cast("decimal(8,6)")
    return train_df.rollup(*LEVELS).agg(
        (len(LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("orders"),
        F.sum(log_days).cast("double").alias("log_days"),
    )


def predict_lead_times(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_days``. Unseen states and installers fall back to the parent estimate."""
    global_mean = (
        model.where("depth = 0")
        .agg(F.max(F.col("log_days") / F.col("orders")))
        .scalar()
    )
    orders = orders.withColumn("estimate", global_mean)
    for depth in range(1, len(LEVELS) + 1):
        group_key = F.struct(*LEVELS[:depth]).alias("group")
        group_stats = model.where(F.col("depth") == depth).select(
            group_key, "orders", "log_days"
        )
        orders = lookup_join(orders.select("*", group_key), group_stats, "group")
        orders = orders.withColumn(
            "estimate", F.coalesce(_smoothed_estimate(), "estimate")
        ).drop(*group_stats.columns)
    return orders.withColumn("predicted_days", F.expm1("estimate")).drop("estimate")


def _smoothed_estimate() -> Column:
    return (F.col("log_days") + PRIOR_ORDERS * F.col("estimate")) / (
        F.col("orders") + PRIOR_ORDERS
    )


def installation_time_model(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the days from shipment to installation for every shipped tracker.

    Orders marked ``holdout`` are excluded from training. The holdout mean absolute error is stored with the
    model, along with that of a median baseline.
    """
    lead_days = F.datediff("data_instalacao", "data_envio")
    orders = materialize(
        FleetLog.read(spark, bronze_dir)
        .current(*LEVELS, "data_envio", "data_instalacao")
        .where(F.isnotnull("data_envio"))
        .select(
            "placa",
            *LEVELS,
            F.when(lead_days >= 0, lead_days).alias("actual_days"),
            is_holdout(),
        )
    )
    train_df = orders.where("actual_days IS NOT NULL AND NOT holdout")
    model = Table(spark, model_dir, "installation_time_model").replace(
        fit_lead_time_model(train_df)
    )
    predictions = predict_lead_times(orders, model).select(
        "placa", "actual_days", "holdout", "predicted_days"
    )
    actual_days = F.col("actual_days")
    metrics = (
        predictions.where("holdout")
        .withColumn(
            "median_days", train_df.agg(F.percentile_approx(actual_days, 0.5)).scalar()
        )
        .agg(
            F.count(actual_days).alias("holdout_rows"),
            F.avg(F.abs(F.col("predicted_days") - actual_days)).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(F.col("median_days") - actual_days)).alias("baseline_error"),
        )
    )
    report_metrics(metrics, model_dir, "installation_time_model")
    return predictions


def open_order_due_dates(
    spark: SparkSession, bronze_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the expected installation date and days overdue for each shipped tracker pending installation."""
    model = get_or_train_model(
        installation_time_model, spark, bronze_dir, model_dir
    ).read()
    fleet_log = FleetLog.read(spark, bronze_dir)
    is_open = rules.is_pending_installation() & F.isnotnull("data_envio")
    open_orders = fleet_log.current(*LEVELS, "data_envio", "status_instalacao").where(
        is_open
    )
    # Cap at date.max so placeholders such as 31/12/9999 do not overflow the date range.
    expected_date = F.least(
        F.date_add("data_envio", F.round("predicted_days").cast("int")), F.lit(date.max)
    )
    return predict_lead_times(open_orders, model).select(
        "placa",
        *LEVELS,
        "data_envio",
        expected_date.alias("expected_on"),
        F.datediff(
            F.greatest(fleet_log.last_day(), expected_date), expected_date
        ).alias("days_overdue"),
    )
