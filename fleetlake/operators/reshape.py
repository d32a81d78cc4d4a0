"""Helpers to union DataFrames and unpivot columns in a single pass."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_empty_groups(
    df: DataFrame, group_col: str, group_names: Iterable[str]
) -> DataFrame:
    """Add a placeholder row per group, null except in ``group_col``, so that empty groups are still reported."""
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(group_names))).alias(group_col)
    )
    return union_all([df, placeholders])


def unpivot_values(
    label_col: str, value_col: str, values: Mapping[str, Column | str]
) -> Column:
    """Build a ``select`` expression that unpivots ``values`` into one (``label_col``, ``value_col``) row per entry."""
    entries = (
        F.struct(F.lit(name).alias(label_col), as_column(column).alias(value_col))
        for name, column in values.items()
    )
    return F.inline(F.array(*entries))
