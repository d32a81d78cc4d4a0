"""Arithmetic helpers for reports, with exact decimals for money and safe division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.parsing import MONEY_TYPE
from fleetlake.functions.text import as_column


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Returns 0 if there are no values to sum."""
    count = as_column(count)
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))


def rounded_weighted_mean(
    int_values: Column | str, weight: Column | str, scale: int
) -> Column:
    """Return the weighted mean of integers, rounded half away from zero as a decimal to avoid float error on ties."""
    values = as_column(int_values)
    weight = as_column(weight)
    decimal_mean = F.try_divide(
        F.sum(values * weight).cast("decimal(20,0)"),
        total(weight, where=values.isNotNull()),
    )
    return F.round(decimal_mean, scale).cast("double")


def money_or_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def subtract_money(amount: Column | str, deduction: Column | str) -> Column:
    """Subtract ``deduction`` from ``amount``, preserving all nine decimal places.

    At maximum precision Spark reduces the scale by one to allow for a carry. Casting the operands
    to precision 37 avoids this; only amounts that overflow the cast are rounded.
    """
    amount = as_column(amount)
    deduction = as_column(deduction)
    exact_difference = amount.try_cast("decimal(37,9)") - deduction.try_cast(
        "decimal(37,9)"
    )
    return F.coalesce(exact_difference, (amount - deduction).cast(MONEY_TYPE))


def multiply_money(amount: Column | str, count: Column | str) -> Column:
    """Multiply ``amount`` by ``count``, preserving all nine decimal places.

    Plain multiplication reduces the scale to six, so the integer and fractional parts are multiplied separately.
    """
    amount = as_column(amount)
    count = as_column(count)
    fraction = amount % 1
    return F.when(count == 1, amount).otherwise(
        subtract_money((amount - fraction) * count, -fraction * count)
    )
