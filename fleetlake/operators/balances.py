"""Running balances computed from stock movements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_running_balances(
    movements: DataFrame,
    key: str,
    period_col: str,
    measures: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Return the cumulative sum of movements for each key, up to and including each period.

    ``period_col`` holds dates or integers. Each key gets a row for every period from its first movement, or
    from ``start`` if that is later, through ``end``. Movements with a null period sort first.

    Movements are pre-aggregated instead of being exploded across every period they contribute to, so
    the window processes one row per key and period.
    """
    window = Window.partitionBy(key).orderBy(period_col)
    return (
        movements.groupBy(key, period_col)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            key,
            period_col,
            F.lead(period_col).over(window).alias("_next"),
            *_running_sums(measures, window)
        )
        .withColumns(
            {
                "_from": F.greatest(period_col, start),
                "_to": F.least(F.col("_next") - 1, end),
            }
        )
        .where(F.col("_from") <= F.col("_to"))
        .select(key, F.explode(F.sequence("_from", "_to")).alias(period_col), *measures)
    )


def _running_sums(measures: Sequence[str], window: Window) -> list[Column]:
    return [F.sum(name).over(window).alias(name) for name in measures]
