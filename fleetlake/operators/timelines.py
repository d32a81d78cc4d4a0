"""Per-key time series operators: consecutive state runs (gaps and islands) and as-of joins.

A window partitioned by key sends a key's entire history to one task, and the data is skewed: the depot's
test bench alone produces a tenth of the log. Row counts per key are therefore estimated first. Regular keys
use a plain window. Hot keys are split into time slices of equal row counts, processed in parallel, and
merged using one or two rows per slice. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import union_all

HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 1000
_MAX_SLICES = 10_000
_SAMPLES_PER_HOT_KEY = 100


def state_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    sized_by: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into runs, using null-safe equality.

    ``df`` must have one row per non-null key and timestamp. The result contains the key, ``run`` (numbered
    from 1) and three full rows as structs: the run's ``first`` and ``last``, and ``next``, which is
    the first row of the following run, or null if there is none.

    If ``df`` is expensive to compute, pass its source keys and timestamps as ``sized_by`` for skew detection.
    """
    sort_key = F.unix_micros(time_col).alias("_at")

    def is_run_boundary(neighbour_col: str) -> Column:
        state, neighbour_state = (
            F.struct(*(f"{row}.{name}" for name in state_cols))
            for row in ("_row", neighbour_col)
        )
        return F.isnull(neighbour_col) | (state != neighbour_state)

    def collapse_runs(subset_df: DataFrame, timeline: _Timeline) -> DataFrame:
        run_end = F.when(
            is_run_boundary("_after"),
            F.struct(F.col("_row").alias("last"), F.col("_after").alias("next")),
        )
        boundaries_df = (
            timeline.with_neighbours(subset_df, "_row")
            .withColumns({"_opens": is_run_boundary("_before"), "_closing": run_end})
            .where(F.col("_opens") | F.isnotnull("_closing"))
            .withColumn("run", F.col("_opens").cast("long"))
        )
        return (
            timeline.with_neighbours(
                timeline.accumulate(boundaries_df, "run", F.sum, _add_offset),
                "_closing",
            )
            .where("_opens")
            .withColumn("_closing", F.coalesce("_closing", "_after"))
            .select(
                key,
                F.col("run").cast("int"),
                F.col("_row").alias("first"),
                "_closing.*",
            )
        )

    packed_df = df.select(key, sort_key, F.struct(*df.drop(key).columns).alias("_row"))
    sizing_df = (df if sized_by is None else sized_by).select(key, sort_key)
    return _apply_with_skew_handling(packed_df, sizing_df, key, hot_rows, collapse_runs)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    forward: bool = False,
    sized_by: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its time.

    With ``forward``, match the earliest right row at or after that time instead. The time columns must be both
    dates or both timestamps. To avoid a range join, the distinct left times are unioned with
    the right side's history, and the right rows are filled along it.

    If the inputs are expensive to compute, pass their source keys and times as ``sized_by`` for skew detection,
    using the right side's column names.
    """
    is_date = isinstance(left.schema[left_time_col].dataType, DateType)

    def to_sort_key(time_col: str) -> Column:
        epoch_offset = F.unix_date(time_col) if is_date else F.unix_micros(time_col)
        return (-epoch_offset if forward else epoch_offset).alias("_at")

    def fill_matches(subset_df: DataFrame, timeline: _Timeline) -> DataFrame:
        filled_df = timeline.accumulate(subset_df, "_match", F.max, F.greatest)
        return filled_df.where(F.isnotnull("_probe")).select("_probe", "_match.row.*")

    probe_df = left.withColumn("_probe", F.struct(key, left_time_col))
    match = F.struct(
        to_sort_key(right_time_col), F.struct(*right.drop(key).columns).alias("row")
    ).alias("_match")
    input_dfs = probe_df.select(
        key, to_sort_key(left_time_col), "_probe"
    ), right.select(key, to_sort_key(right_time_col), match)
    combined_df = union_all(input_dfs).dropna(subset=[key, "_at"])
    events_df = combined_df.groupBy(key, "_at").agg(
        F.max("_probe").alias("_probe"), F.max("_match").alias("_match")
    )
    sizing_df = (
        combined_df
        if sized_by is None
        else sized_by.select(key, to_sort_key(right_time_col))
    )
    # With dates there is at most one row per key per day, so skew handling is unnecessary.
    matches_df = (
        fill_matches(events_df, _Timeline(key))
        if is_date
        else _apply_with_skew_handling(
            events_df, sizing_df, key, hot_rows, fill_matches
        )
    )
    return lookup_join(probe_df, matches_df, "_probe").drop("_probe")


@dataclass(frozen=True)
class _Timeline:
    """Window operations ordered by ``_at``, which is unique per key. ``sliced`` also requires a ``_slice`` column."""

    key: str
    sliced: bool = False

    def with_neighbours(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``_before`` and ``_after``: the column's value in the key's previous and next row."""
        window = self._local()
        df = df.withColumns(
            {
                "_before": F.lag(column).over(window),
                "_after": F.lead(column).over(window),
            }
        )
        if not self.sliced:
            return df
        # The first and last rows of a key's slices share one window partition. Interior rows stay partitioned by slice.
        is_head, is_tail = (
            offset_fn("_at").over(window).isNull() for offset_fn in (F.lag, F.lead)
        )
        df = df.withColumns({"_head": is_head, "_tail": is_tail})
        interior_slice = F.when(~F.col("_head") & ~F.col("_tail"), F.col("_slice"))
        boundary_window = Window.partitionBy(self.key, interior_slice).orderBy("_at")
        return df.withColumns(
            {
                "_before": F.when(
                    F.col("_head"), F.lag(column).over(boundary_window)
                ).otherwise(F.col("_before")),
                "_after": F.when(
                    F.col("_tail"), F.lead(column).over(boundary_window)
                ).otherwise(F.col("_after")),
            }
        ).drop("_head", "_tail")

    def accumulate(
        self,
        df: DataFrame,
        column: str,
        agg_fn: Callable[[str], Column],
        combine_fn: Callable[[str, str], Column],
    ) -> DataFrame:
        """Replace a column with its running aggregate ``agg_fn``; ``combine_fn`` merges two partial aggregates."""
        running_df = df.withColumn(
            column,
            agg_fn(column).over(
                self._local().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        if not self.sliced:
            return running_df
        preceding_slices = (
            Window.partitionBy(self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            df.groupBy(self.key, "_slice")
            .agg(agg_fn(column).alias("_carried"))
            .withColumn("_carried", agg_fn("_carried").over(preceding_slices))
        )
        joined_df = running_df.join(carryover_df, [self.key, "_slice"], "left")
        return joined_df.withColumn(column, combine_fn(column, "_carried")).drop(
            "_carried"
        )

    def _local(self) -> WindowSpec:
        return Window.partitionBy(
            [self.key, "_slice"] if self.sliced else [self.key]
        ).orderBy("_at")


def _add_offset(value: str, carried: str) -> Column:
    return F.col(value) + F.coalesce(carried, F.lit(0))


def _apply_with_skew_handling(
    df: DataFrame,
    sizing_df: DataFrame,
    key: str,
    hot_rows: int,
    transform: Callable[[DataFrame, _Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` per key, splitting hot keys into time slices.

    Hot keys are detected from a sample of ``sizing_df``. Sampling affects only partitioning, not the result.
    """
    sample_df = sizing_df.sample(
        min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows), seed=0
    ).dropna()
    hot_keys_df = (
        sample_df.groupBy(key)
        .count()
        .where(F.col("count") >= min(hot_rows, _SAMPLES_PER_HOT_KEY))
    )
    hot_keys = dict(hot_keys_df.take(_MAX_HOT_KEYS + 1))
    if not hot_keys:
        return transform(df, _Timeline(key))
    if len(hot_keys) > _MAX_HOT_KEYS:
        is_hot, num_slices = F.lit(True), _MAX_SLICES
    else:
        is_hot = F.col(key).isin(*hot_keys)
        num_slices = min(4 * math.isqrt(sum(hot_keys.values())), _MAX_SLICES)
    sliced_df = _build_time_bucketizer(sample_df.where(is_hot), num_slices).transform(
        df.where(is_hot)
    )
    return transform(df.where(~is_hot), _Timeline(key)).unionByName(
        transform(sliced_df, _Timeline(key, sliced=True))
    )


def _build_time_bucketizer(sample_df: DataFrame, num_slices: int) -> Bucketizer:
    """Fit quantile-based time buckets, so that slices stay balanced even when rows arrive in bursts."""
    return QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.5 / num_slices,
        inputCol="_at",
        outputCol="_slice",
    ).fit(sample_df)
