"""Histogram-based ranks and percentiles.

A window over the raw rows would process an entire group in one task. These operators first count the rows
per distinct value in parallel, then apply the window to those counts. They suit low-cardinality
values such as counts and days: counts that sum to n have at most about sqrt(2n) distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join


def with_ranks(
    df: DataFrame, order: Sequence[Column], rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add competition ranks: 1 plus the number of rows that come strictly earlier in ascending ``order``.

    ``rank_specs`` maps each output column to its partition columns. Nulls form their own group.
    """
    group_cols = sorted(
        {name for partition_cols in rank_specs.values() for name in partition_cols}
    )
    keyed_df = df.withColumn(
        "_cell", F.struct(F.struct(*order).alias("_score"), *group_cols)
    )
    histogram = keyed_df.groupBy("_cell").count().select("*", "_cell.*")

    def compute_rank(partition_cols: Sequence[str]) -> Column:
        cumulative_window = Window.partitionBy(*partition_cols).orderBy("_score")
        ties_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return (
            F.sum("count").over(cumulative_window)
            - F.sum("count").over(ties_window)
            + 1
        )

    ranks = histogram.select(
        "_cell",
        *(
            compute_rank(partition_cols).alias(name)
            for name, partition_cols in rank_specs.items()
        )
    )
    return lookup_join(keyed_df, ranks, "_cell").drop("_cell")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *aggregates: Column
) -> DataFrame:
    """Compute each named percentile per key as the value at ascending position ``ceil(percent / 100 * n)``.

    Null values are ignored. ``aggregates`` are computed over the histogram, whose columns are
    ``value_col`` and ``count``, and precede the percentiles in the output.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentiles = (
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_size") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percents.items()
    )
    return (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "_reached": F.sum("count").over(cumulative_window),
                "_size": F.sum("count").over(full_window),
            }
        )
        .groupBy(*keys)
        .agg(*aggregates, *percentiles)
    )
