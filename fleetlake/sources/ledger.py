"""Append-only tables, stored as plain Parquet directories so both batch and streaming jobs can read them."""

import secrets
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.files import Folder
from fleetlake.sources.lookups import key_pushdown_filter, sorted_writer
from fleetlake.sources.scratch import new_run_folder


class Ledger:
    """An append-only table at ``<name>.parquet`` under ``location``, or under a new scratch directory if unset.

    ``day_column`` is an optional non-null date column used to partition the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        name: str,
        schema: StructType,
        day_column: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(
            spark, f"{location or new_run_folder(spark)}/{name}.parquet"
        )
        self._schema = schema
        self._day_column = day_column

    @property
    def exists(self) -> bool:
        """Whether the table directory exists, meaning an append has been started."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if nothing has been appended."""
        return self._scan([self._folder.path] if self._folder.exists() else [])

    def append_batch(self, df: DataFrame, batch_id: int, lookup_key: str) -> DataFrame:
        """Append a micro-batch to its own directory, sorted by ``lookup_key``, and return the stored rows.

        A replayed batch is written twice, so readers must tolerate duplicates.
        """
        path = f"{self._folder.path}/batch={batch_id}"
        sorted_writer(df, lookup_key).mode("append").parquet(path)
        return self._scan([path])

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not yet stored, using null-safe equality. Each key must map to a single date.

        The call is idempotent, and a retry completes an interrupted write. Large date partitions are split across
        tasks, while small ones produce one file. The scan of stored rows is pruned to the incoming dates or, for
        unpartitioned tables, to the incoming values of the first key.
        """
        if self._folder.exists():
            join_key = F.struct(*keys)
            if self._day_column:
                stored_df = self._read_days(self._days_in(df))
            else:
                stored_df = self.read().where(
                    key_pushdown_filter(keys[0], df.select(keys[0]))
                )
            df = df.join(
                stored_df.select(join_key.alias("_stored")),
                join_key == F.col("_stored"),
                "left_anti",
            )
        writer = sorted_writer(df, *keys)
        if self._day_column:
            writer = df.hint("rebalance", self._day_column).write.partitionBy(
                self._day_column
            )
        # With the default attempt ID, this commit would also publish output from a killed run's completed tasks.
        commit_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
        }
        writer.options(**commit_options).mode("append").parquet(self._folder.path)

    def _days_in(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates. The result is small, with at most one entry per calendar day."""
        return [day for (day,) in df.select(self._day_column).distinct().collect()]

    def _read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the others."""
        partitions = (f"{self._day_column}={day}" for day in days)
        return self._scan(
            [
                f"{self._folder.path}/{name}"
                for name in partitions
                if self._folder.has(name)
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        df = (
            reader.option("basePath", self._folder.path) if paths else reader
        ).parquet(*paths)
        return df.select(self._schema.names)
