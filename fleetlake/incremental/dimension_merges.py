"""Incremental merges of raw batches into the stored member and tracker dimensions.

Each stored row keeps the raw columns that determine its recency in a hidden column. A batch can therefore be
compared with the table without rereading earlier raw rows, and merges are idempotent and order-independent.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import utc_day
from fleetlake.operators.changes import with_change_type
from fleetlake.operators.latest import latest_by
from fleetlake.silver.dimensions import (
    PROCESSED_AT,
    SOURCE_ROW,
    build_devices,
    build_members,
)
from fleetlake.sources.extracts import LOAD_TIME, Contracts, Extract, FleetLog
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import KeyedTable, Table

# Batch labels let a resumed run skip completed batches. Evicting a label only causes reprocessing.
_MAX_TRACKED_BATCHES = 1_000
_FIRST_SEEN_COLUMN = "data_primeira_aparicao"


class Batch(NamedTuple):
    """The raw rows of one period. The label includes a content digest, so new rows are not skipped as already merged."""

    label: str
    rows: Extract


def _digest(extract: Extract) -> Column:
    """Return the sum of the row hashes. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.sum(
        F.xxhash64(*extract.schema.names, *map(F.isnull, extract.schema.names)).cast(
            "decimal(20,0)"
        )
    )


def to_single_batch(extract: Extract) -> Batch:
    """Return the whole extract as a single batch, even if it is empty."""
    return Batch(f"all: {extract.rows.agg(_digest(extract)).first()[0]}", extract)


def split_into_batches(extract: Extract, period: str) -> list[Batch]:
    """Split the extract into one batch per ``month`` or ``year`` of load time, oldest first."""
    load_micros = F.unix_micros(LOAD_TIME)
    digest = _digest(extract)
    period_stats = extract.rows.groupBy(F.trunc(utc_day(LOAD_TIME), period)).agg(
        digest, F.min(load_micros), F.max(load_micros)
    )

    def is_loaded_between(min_micros: int, max_micros: int) -> Column:
        return F.col(LOAD_TIME).between(
            F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
        )

    return [
        Batch(
            f"{period_start}: {period_digest}",
            extract.where(is_loaded_between(min_micros, max_micros)),
        )
        for period_start, period_digest, min_micros, max_micros in sorted(
            period_stats.collect()
        )
    ]


def _upsert_batch(
    table: KeyedTable, label: str, updates: DataFrame, **aggregates: Column
) -> None:
    """Upsert the latest of each key's stored and incoming rows, skipping unchanged ones, and commit the batch label."""
    merged_labels = table.notes.get("batches", [])
    if label in merged_labels:
        return
    if table.exists:
        updates = materialize(updates)
        value_columns = [
            name
            for name in updates.columns
            if name not in (*table.keys, SOURCE_ROW, *aggregates)
        ]
        existing = materialize(table.matching(updates).select(updates.columns))
        latest = latest_by(
            existing.unionByName(updates),
            table.keys,
            [SOURCE_ROW, *value_columns],
            **aggregates,
        )
        updates = latest.select(updates.columns).subtract(existing)
    table.upsert(
        updates.withColumn(PROCESSED_AT, F.current_timestamp()),
        batches=[*merged_labels[-_MAX_TRACKED_BATCHES:], label],
    )


def merge_members(table: KeyedTable, batch: Batch) -> None:
    """Merge contract rows into a member table keyed on ``cpf``."""
    _upsert_batch(table, batch.label, build_members(batch.rows, mergeable=True))


def merge_devices(table: KeyedTable, batch: Batch) -> None:
    """Merge log rows into a tracker table keyed on ``imei``, keeping the earliest first-seen timestamp."""
    _upsert_batch(
        table,
        batch.label,
        build_devices(batch.rows, mergeable=True),
        **{_FIRST_SEEN_COLUMN: F.min(_FIRST_SEEN_COLUMN)},
    )


def dim_members_upsert(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    cutoff: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert new raw files into the stored member dimension, in monthly batches by load time.

    If the dimension does not exist, it is initialized from the rows loaded before ``cutoff``. After that, rows
    are merged regardless of age. An interrupted run resumes from the first unmerged month. Returns the members,
    each tagged with its ``change`` since the last full build.
    """
    table = KeyedTable(spark, silver_dir, "dim_members", ["cpf"])
    source = IncrementalSource(
        spark,
        Contracts,
        bronze_dir,
        Table(spark, silver_dir, f"{table.name}_intake"),
        table.origin,
    )
    for batch in (
        to_single_batch(source.new.loaded(before=cutoff)),
        *split_into_batches(source.new.loaded(since=cutoff), "month"),
    ):
        merge_members(table, batch)
    source.commit(table.origin)
    return with_change_type(
        *(
            df.drop(SOURCE_ROW, PROCESSED_AT)
            for df in (table.read(), table.read_initial())
        ),
        "cpf",
    )


def dim_devices_backfill(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Backfill the stored tracker dimension from archived log rows, in yearly batches, newest first.

    If the dimension does not exist, it is initialized from the rows loaded since ``cutoff``. After that, new raw
    files are merged regardless of age. An interrupted run resumes from the first unmerged year. Returns the
    trackers, each tagged with its ``change`` since the last full build.
    """
    table = KeyedTable(spark, silver_dir, "dim_devices", ["imei"])
    source = IncrementalSource(
        spark,
        FleetLog,
        bronze_dir,
        Table(spark, silver_dir, f"{table.name}_intake"),
        table.origin,
    )
    yearly_batches = split_into_batches(source.new.loaded(before=cutoff), "year")
    for batch in (
        to_single_batch(source.new.loaded(since=cutoff)),
        *reversed(yearly_batches),
    ):
        merge_devices(table, batch)
    source.commit(table.origin)
    initial_snapshot = table.read_initial().select("imei", _FIRST_SEEN_COLUMN)
    return with_change_type(
        table.read().drop(SOURCE_ROW, PROCESSED_AT),
        initial_snapshot,
        "imei",
        changed="backdated",
    )
