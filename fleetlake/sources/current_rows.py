"""Incrementally maintain the latest raw row per plate or installer, allowing out-of-order loads."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.latest import latest_by
from fleetlake.sources.extracts import Extract
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import KeyedTable


class LatestRowsTable:
    """The ``<raw table>_latest`` table. It stores complete rows, so an older load never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, location: str | None, extract_cls: type[Extract]
    ):
        self._raw = extract_cls
        self._table = KeyedTable(spark, location, f"{extract_cls.name}_latest", ["key"])

    def read(self, keys_df: DataFrame | None = None) -> Extract:
        """Read all rows, or only those matching a single-column DataFrame of keys."""
        return self._raw(
            self._table.read()
            if keys_df is None
            else self._table.matching(keys_df.toDF("key"))
        )

    def replace(self, extract: Extract) -> Extract:
        """Overwrite the table with the extract's latest row per key and return the stored rows."""
        return self._raw(self._table.replace(self._latest(extract)))

    def merge(self, extract: Extract) -> DataFrame:
        """Upsert rows that are newer than the stored row for their key, and return every ``key`` in the load."""
        incoming_df = materialize(self._latest(extract))
        stored_df = materialize(self._table.matching(incoming_df))
        self._table.upsert(
            self._latest(self._raw(stored_df.unionByName(incoming_df))).subtract(
                stored_df
            )
        )
        return incoming_df.select("key")

    def _latest(self, extract: Extract) -> DataFrame:
        keyed_df = extract.having(extract.key).rows.withColumn(
            "key", extract.field(extract.key)
        )
        return latest_by(keyed_df, ["key"], extract.order())
