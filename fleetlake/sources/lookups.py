"""Point lookups on large Parquet tables without a full scan.

Rows are sorted by key and written in small pages. Parquet stores min/max statistics for each
page, so a pushed-down key filter skips pages that cannot match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

PAGE_ROWS = 2_000
MAX_LOOKUPS = 500


def sorted_writer(df: DataFrame, *keys: str) -> DataFrameWriter:
    """Return a writer that produces sorted files optimized for lookups on the first key."""
    return df.sortWithinPartitions(*keys).write.option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )


def key_pushdown_filter(column: str, keys_df: DataFrame) -> Column:
    """Build a pre-join filter on ``column`` that matches at least the values in the single-column ``keys_df``.

    Up to ``MAX_LOOKUPS`` distinct values are inlined as literals. Above that, the filter matches every row.
    """

    def build_or_tree(values: Sequence) -> Column:
        # Parquet would widen a long IN list to one range, and a linear chain of ORs would be too deep to plan.
        if len(values) > 1:
            return build_or_tree(values[::2]) | build_or_tree(values[1::2])
        return F.col(column).eqNullSafe(values[0]) if values else F.lit(False)

    values = [value for (value,) in keys_df.distinct().take(MAX_LOOKUPS + 1)]
    return build_or_tree(values) if len(values) <= MAX_LOOKUPS else F.lit(True)
