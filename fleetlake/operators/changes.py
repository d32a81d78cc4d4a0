"""Change detection between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def with_change_type(
    current: DataFrame, previous: DataFrame, key: str, changed: str = UPDATED
) -> DataFrame:
    """Add a ``change`` column marking each row as inserted, changed or unchanged, based on the columns of ``previous``.

    The key must be unique in both snapshots. Comparisons are null-safe, including on the key.
    """
    previous_by_key = previous.select(
        F.struct(key).alias("_key"), F.struct(*previous.columns).alias("_before")
    )
    change_type = (
        F.when(F.isnull("_before"), INSERTED)
        .when(F.struct(*previous.columns) != F.col("_before"), changed)
        .otherwise(UNCHANGED)
    )
    return current.join(previous_by_key, F.struct(key) == F.col("_key"), "left").select(
        *current.columns, change_type.alias("change")
    )
