"""Versioned tables with atomic writes.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new version directory instead, and becomes visible only once a small commit file is added to it::

    silver/dim_members/v000001/part-*.parquet, _commit.json     superseded
    silver/dim_members/v000002/part-*.parquet, _commit.json     current
    silver/dim_members/v000003/part-*.parquet                   uncommitted, ignored

Files are never deleted, so long-running readers keep a consistent snapshot. A table supports one writer
at a time. Columns whose names start with an underscore are internal metadata and are hidden from readers.
"""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetlake.operators.reshape import union_all
from fleetlake.sources.files import Folder
from fleetlake.sources.lookups import key_pushdown_filter, sorted_writer
from fleetlake.sources.scratch import new_run_folder

logger = logging.getLogger(__name__)

RETIRED = "_retired"
# Hex keys make up most of a table. zstd halves their size, while Spark's default codec does not compress them.
COMPRESSION = "zstd"

_COMMIT = "_commit.json"


class Versions:
    """Manages the version directories of one table or model under a layer's location.

    If no location is given, a new one is allocated in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, location: str | None, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, f"{location or new_run_folder(spark)}/{name}")
        self._taken = sorted(
            self._folder.names("v[0-9]*"), key=lambda version: int(version[1:])
        )
        self._head = {"live": [], "notes": {}}
        if latest_version := next(
            filter(self._is_committed, reversed(self._taken)), None
        ):
            self._head = self._commit_of(latest_version)

    @property
    def path(self) -> str:
        """The root directory containing all versions."""
        return self._folder.path

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._head["live"])

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata of the current version, such as the batches it contains."""
        return self._head["notes"]

    @property
    def version(self) -> str | None:
        """The name of the latest committed version."""
        return self._head["live"][-1] if self.exists else None

    def live_folders(self) -> list[str]:
        """Return the directories that make up the current snapshot, oldest first."""
        if not self.exists:
            raise FileNotFoundError(f"{self.name} has not been stored at {self.path}")
        return [f"{self.path}/{version}" for version in self._head["live"]]

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced directories older than the latest commit, which a retention job may delete."""
        older_versions = (
            self._taken[: self._taken.index(self._head["live"][-1])]
            if self.exists
            else []
        )
        return [
            f"{self.path}/{version}"
            for version in older_versions
            if version not in self._head["live"]
        ]

    def publish(
        self, write_fn: Callable[[str], None], *, keep: int = 0, **notes: Any
    ) -> None:
        """Write a new version with ``write_fn`` and commit it on top of the first ``keep`` live versions, if any."""
        version = self._next_version()
        self._taken.append(version)
        write_fn(f"{self.path}/{version}")
        head = {
            "live": [*self._head["live"][:keep], version],
            "notes": {**self.notes, **notes} if keep else notes,
        }
        self._folder.write_text(f"{version}/{_COMMIT}", json.dumps(head))
        self._head = head
        logger.info("Committed %s/%s", self.path, version)

    def _next_version(self) -> str:
        return f"v{int(self._taken[-1][1:]) + 1 if self._taken else 1:06d}"

    def _is_committed(self, version: str) -> bool:
        return self._folder.has(f"{version}/{_COMMIT}")

    def _commit_of(self, version: str) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{version}/{_COMMIT}"))


class Table(Versions):
    """A versioned Parquet table that is fully overwritten on each write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        name: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, name)
        self._partition_by = list(partition_by)

    @property
    def origin(self) -> str | None:
        """The version of the last full rebuild, ignoring incremental updates and compactions."""
        return self.notes.get("origin", self._taken[0]) if self.exists else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        (folder,) = self.live_folders()
        return self._scan(folder)

    def read_initial(self) -> DataFrame:
        """Read the table as of the last rebuild, or the oldest full snapshot retained since then."""
        retained = (
            version
            for version in self._taken
            if version >= self.origin and self._is_committed(version)
        )
        oldest = next(
            version
            for version in retained
            if self._commit_of(version)["live"] == [version]
        )
        return self._scan(f"{self.path}/{oldest}")

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self.publish(
            self._writer(df),
            **{
                "origin": self._next_version(),
                **notes,
                "schema": df.schema.jsonValue(),
            },
        )
        return self.read()

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        return partial(
            df.write.parquet,
            partitionBy=self._partition_by or None,
            compression=COMPRESSION,
        )

    def _scan(self, folder: str, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*StructType.fromJson(self.notes["schema"]), *extra_fields])
        return self.spark.read.schema(schema).parquet(folder).select(schema.names)


class KeyedTable(Table):
    """A merge-on-read table that also supports upserts by key.

    An upsert writes only a delta, so its cost scales with the batch rather than the table. Readers
    filter out superseded rows. After ``max_upserts`` upserts, the newest and smallest deltas are
    compacted together. The whole table is rewritten only once the deltas reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        name: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_upserts: int = 8,
    ):
        super().__init__(spark, location, name, partition_by)
        self.keys = list(keys)
        self._max_upserts = max_upserts

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the rows from the latest write of each key. Key comparison is null-safe.

        ``key_filter`` is a predicate on the key columns, pushed down to the scan of every live version.
        """
        if len(folders := self.live_folders()) == 1:
            return super().read().where(key_filter)
        return (
            self._last_writes(folders, key_filter)
            .where(F.isnull(RETIRED))
            .drop(RETIRED)
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df``, recording the key columns in the commit so readers can discover them."""
        return super().replace(df, **{**notes, "keys": self.keys})

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in ``df``. Evaluates ``df`` twice; small lookups read few Parquet pages."""
        key = F.struct(*self.keys)
        key_filter = key_pushdown_filter(self.keys[0], df.select(self.keys[0]))
        return self.read(key_filter).join(
            df.select(key.alias("_wanted")), key == F.col("_wanted"), "left_semi"
        )

    def upsert(
        self, df: DataFrame, retire: DataFrame | None = None, **notes: Any
    ) -> None:
        """Atomically delete the stored rows whose key is in ``df`` or ``retire``, and insert ``df``."""
        if not self.exists:
            self.replace(df, **notes)
            return
        tombstones = (df.limit(0) if retire is None else retire).select(
            *self.keys, F.lit(True).alias(RETIRED)
        )
        # Clear the source: the table no longer matches a full refresh from any single source.
        notes = {**notes, "keys": self.keys, "source": None}
        self.publish(
            self._writer(union_all([df, tombstones])),
            keep=len(self.live_folders()),
            **notes,
        )
        if len(self.live_folders()) > self._max_upserts:
            self._compact()

    def _compact(self) -> None:
        """Compact the newest versions, stopping at one that is over twice the combined size of those after it."""
        sizes = [self._folder.size(version) for version in self._head["live"]]
        keep = next(
            (
                i
                for i in range(len(sizes) - 2, 0, -1)
                if sizes[i - 1] > 2 * sum(sizes[i:])
            ),
            0,
        )
        if keep:
            self.publish(
                self._writer(
                    self._last_writes(self.live_folders()[keep:]).hint("rebalance")
                ),
                keep=keep,
            )
        else:
            self.replace(self.read().repartitionByRange(*self.keys), **self.notes)

    def _last_writes(
        self, folders: Sequence[str], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the rows from the latest write of each key in ``folders``, including tombstones."""
        base, *deltas = (
            self._scan(folder, StructField(RETIRED, BooleanType()))
            .where(key_filter)
            .withColumn("_write", F.lit(i))
            for i, folder in enumerate(folders)
        )
        key = F.struct(*self.keys)
        last_writes = (
            union_all(deltas)
            .groupBy(key.alias("_key"))
            .agg(F.max("_write").alias("_last_write"))
        )
        is_overwritten = (key == F.col("_key")) & (
            F.col("_write") < F.col("_last_write")
        )
        return (
            union_all([base, *deltas])
            .join(last_writes, is_overwritten, "left_anti")
            .drop("_write")
        )

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        return (
            super()._writer(df)
            if self._partition_by
            else sorted_writer(df, *self.keys).parquet
        )


def drop_hidden_columns(df: DataFrame) -> DataFrame:
    """Drop internal columns, whose names start with an underscore."""
    return df.select([name for name in df.columns if not name.startswith("_")])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the current snapshot of a ``Table`` or ``KeyedTable``, without its hidden columns."""
    table = Table(spark, location, name)
    return drop_hidden_columns(
        (
            KeyedTable(spark, location, name, table.notes["keys"])
            if "keys" in table.notes
            else table
        ).read()
    )


def is_stored(spark: SparkSession, location: str | None, name: str) -> bool:
    """Return whether ``location`` is set and contains a committed table called ``name``."""
    return bool(location) and Versions(spark, location, name).exists


def read_or_build(
    spark: SparkSession, location: str | None, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the stored table, falling back to ``build()`` if the location is unset or the table does not exist."""
    return (
        read_table(spark, location, name)
        if is_stored(spark, location, name)
        else build()
    )
