"""Deduplication to one row per key.

Both operators reduce each input partition to one row per key before the shuffle, so even a hot key
sends only one row per partition to its reducer. Null is treated like any other key.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The packed encoding preserves sort order: null is the lowest byte, the string terminator is the next, and the
# three lowest bytes within a string are replaced with order-preserving escape sequences.
_NULL, _END = "chr(0)", "chr(1)"
_ESCAPES = [(f"chr({byte})", f"chr(2) || chr({byte + 3})") for byte in (2, 1, 0)]


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key when sorted by the ``order`` columns, ascending with nulls first.

    The result has the keys, the ``order`` columns, and any ``aggregates`` over all of the key's rows.
    Every column taken from the row is part of the sort key, so the result is deterministic regardless of
    input order. This is a plain aggregation, so it also supports streaming DataFrames.

    Adjacent string columns are packed into one value for the shuffle to save per-field offsets and padding.
    Streaming inputs are not packed, because these columns make up the persisted state.
    """
    dtypes = dict(df.dtypes)
    packed_cols = []
    unpacked_cols = []
    for is_packable, group in groupby(
        order, lambda name: dtypes.get(name) == "string" and not df.isStreaming
    ):
        names = list(group)
        if is_packable and len(names) > 1:
            packed_cols.append(_pack_columns(names).alias(names[0]))
            unpacked_cols += [
                _unpack_column(f"_row.`{names[0]}`", position).alias(name)
                for position, name in enumerate(names, 1)
            ]
        else:
            packed_cols += names
            unpacked_cols += [f"_row.{name}" for name in names]
    return (
        df.withColumn("_row", F.struct(*packed_cols))
        .groupBy(*keys)
        .agg(
            F.max("_row").alias("_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, *unpacked_cols, *aggregates)
    )


def _pack_columns(names: Sequence[str]) -> Column:
    exprs = [f"`{name}`" for name in names]
    for raw, escaped in _ESCAPES:
        exprs = [f"replace({expr}, {raw}, {escaped})" for expr in exprs]
    terminated_fields = ", ".join(
        f"coalesce({expr} || {_END}, {_NULL})" for expr in exprs
    )
    return F.expr(f"concat({terminated_fields})")


def _unpack_column(packed_col: str, position: int) -> Column:
    terminated_fields = f"replace({packed_col}, {_NULL}, {_NULL} || {_END})"
    expr = f"nullif(substring_index(substring_index({terminated_fields}, {_END}, {position}), {_END}, -1), {_NULL})"
    for raw, escaped in reversed(_ESCAPES):
        expr = f"replace({expr}, {escaped}, {raw})"
    return F.expr(expr)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Return the first row for each key with all its columns. ``order`` may mix ascending and descending columns."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
