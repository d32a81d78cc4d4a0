"""Shared DataFrame helpers for the corpus operators: document keys, materialization, sampling and running totals."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.words import CHUNK_BYTES
from fleetlake.sources.scratch import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files immediately.

    Shuffle files can be as large as the corpus and would otherwise remain until the next garbage collection.
    Arrow batches are capped by bytes during the write, since the JVM and Python each hold off-heap copies.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    for name, value in _MATERIALIZE_CONF.items():
        conf.set(name, value)
    try:
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def key_hash(value: Column) -> Column:
    """Hash a value for use in a join key. The result is nullable, like all materialized columns, to avoid a cast.

    A cast in a join with materialized keys would make Spark reshuffle data already partitioned by the key.
    """
    return F.when(value.isNotNull(), F.xxhash64(value))


def document_key() -> Column:
    """Build the ``key`` column, which joins results back to their documents even with null or duplicate ids."""
    return F.struct("doc_id", key_hash(F.col("text")).alias("text_hash")).alias("key")


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def sanitize_utf8(column_name: str) -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD. Spark passes them through, but Arrow rejects them."""
    return F.make_valid_utf8(column_name).alias(column_name)


def fold_id(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest ``draw`` (a 64-bit hash), in ascending order.

    A prefilter keeps about ``2 * k`` rows before the sort, so the merge cost does not grow with
    the number of partitions. The input is evaluated twice.
    """
    fraction = min(1.0, (2 * k + 100) / max(df.count(), 1))
    return (
        df.where(F.col("draw") <= (fraction - 0.5) * 2.0**64).orderBy("draw").limit(k)
    )


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
) -> pa.Array:
    """Collect a deterministic sample of distinct, untruncated texts, limited to ``max_rows`` and ``max_bytes``.

    ``candidates`` holds the ``key`` and ``bytes`` of the eligible documents. Only the sampled
    texts are shuffled or collected.
    """
    sizes = candidates.where(F.col("bytes").between(1, max_bytes)).select(
        F.col("key.text_hash").alias("draw"), "bytes"
    )
    sampled_sizes = bottom_k_sample(settle(sizes.distinct()), max_rows)
    selected = sampled_sizes.withColumn(
        "spent", F.sum("bytes").over(Window.orderBy("draw"))
    ).where(F.col("spent") <= max_bytes)
    texts = docs.select(F.xxhash64("text").alias("draw"), "text").join(
        F.broadcast(selected), "draw", "left_semi"
    )
    sample = texts.dropDuplicates(["draw"]).select("draw", sanitize_utf8("text"))
    return sample.toArrow().sort_by("draw")["text"].combine_chunks()


def compute_partition_offsets(
    partitioned: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """For each partition id in ``_range``, sum each named value over all preceding partitions."""
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = (
        (F.sum(name).over(Window.orderBy("_range")) - F.col(name)).alias(name)
        for name in values
    )
    return F.broadcast(partition_totals.select("_range", *offsets))


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a running total of each named value, excluding the current row. ``order_by`` should have no ties.

    Rows are range-partitioned evenly, even if the leading sort columns are skewed. Each partition
    is summed independently, and only the partition totals are combined.
    """
    partitioned = settle(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(compute_partition_offsets(partitioned, values), "_range")
        .withColumns(
            {
                name: F.col(name) + F.sum(value).over(window) - value
                for name, value in values.items()
            }
        )
        .drop("_range")
    )
