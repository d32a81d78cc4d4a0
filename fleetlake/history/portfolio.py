"""Portfolio history: month-end snapshots and contract retention by cohort."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.dates import format_month, month_index, month_start, utc_day
from fleetlake.functions.measures import money_or_zero, safe_divide
from fleetlake.operators.balances import compute_running_balances
from fleetlake.operators.reshape import unpivot_values
from fleetlake.sources.extracts import LOAD_TIME, Contracts

HORIZON_DAYS = (30, 90, 180, 365, 730)


def portfolio_month_end_snapshots(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return vehicle counts, contract counts and protected value per state, as known at each month end.

    A plate's latest row in a month is added to the running totals in that month and subtracted in the month of
    the plate's next row. The cost therefore scales with the row count rather than with plates times months.
    """
    contracts = Contracts.read(spark, bronze_dir)
    plate_month_keys = {
        "placa": Contracts.field("placa"),
        "entered": month_index(utc_day(LOAD_TIME)),
    }
    monthly_latest = contracts.having("placa").latest_by(
        plate_month_keys, "uf", "valor_fipe", "status_contrato"
    )

    def apply_sign(value: Column) -> Column:
        return F.when(F.col("move") == "in", value).otherwise(-value)

    measures = {
        "vehicles": F.lit(1),
        "active": F.when(rules.is_active(), 1).otherwise(0),
        "cancelled": F.when(rules.is_cancelled(), 1).otherwise(0),
        "active_fipe": money_or_zero(F.when(rules.is_active(), F.col("valor_fipe"))),
    }
    deltas = (
        monthly_latest.withColumn(
            "replaced",
            F.lead("entered").over(Window.partitionBy("placa").orderBy("entered")),
        )
        .withColumns(measures)
        .select(
            "uf",
            *measures,
            unpivot_values("move", "month", {"in": "entered", "out": "replaced"})
        )
        .where(F.isnotnull("month"))
        .withColumns({name: apply_sign(F.col(name)) for name in measures})
    )
    return (
        compute_running_balances(
            deltas,
            "uf",
            "month",
            list(measures),
            F.lit(None),
            month_index(contracts.last_day()),
        )
        .where("vehicles > 0")
        .select(format_month(month_start("month")).alias("month"), "uf", *measures)
    )


def cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new contracts at each horizon.

    A contract is identified by plate and owner. It counts toward a horizon's rate only once that horizon has
    elapsed, and its first cancellation counts as churn even if it was later reactivated.
    """
    contracts = Contracts.read(spark, bronze_dir)
    horizon_date = F.date_add("started", "horizon_days")
    is_observed = horizon_date <= F.col("today")
    is_retained = is_observed & (
        F.isnull("cancelled") | (F.col("cancelled") > horizon_date)
    )
    return (
        contracts.having("placa", "cpf")
        .select("placa", "cpf", "data_contrato", "status_contrato", LOAD_TIME)
        .groupBy("placa", "cpf")
        .agg(
            F.min("data_contrato").alias("started"),
            utc_day(F.min(F.when(rules.is_cancelled(), F.col(LOAD_TIME)))).alias(
                "cancelled"
            ),
        )
        .where(F.isnotnull("started"))
        .withColumns({"cohort": format_month("started"), "today": contracts.last_day()})
        .withColumn("horizon_days", F.explode(F.lit(list(HORIZON_DAYS))))
        .groupBy("cohort", "horizon_days")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(is_observed).alias("observed"),
            F.count_if(is_retained).alias("retained"),
        )
        .withColumn("retention", safe_divide("retained", "observed"))
    )
