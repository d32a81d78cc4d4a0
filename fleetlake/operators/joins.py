"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.reshape import union_all
from fleetlake.session import shuffle_partitions
from fleetlake.sources.scratch import materialize

COPIES_PER_BLOCK = 1024
ROWS_PER_BAND = 256
HIGH_FANOUT_THRESHOLD = 16


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension that has few rows per key. Null keys never match.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts a side if it is
    small enough, and otherwise shuffles and splits skewed partitions. Skew join optimization only
    applies when both sides are shuffled for the join and its output partitioning is not reused,
    which does not hold next to an aggregation on the same key. Adding a derived hash (``_lane``) to
    the join key guarantees both conditions. If the fact key is nullable, set ``spread_by`` to a
    high-cardinality column to salt the null keys. Otherwise null behaves like any other hot key.
    """
    key_hash = F.xxhash64(_cast_to_common_type(facts, dimension, key))
    fact_hash = (
        F.when(F.isnull(key), F.xxhash64(spread_by)).otherwise(key_hash)
        if spread_by
        else key_hash
    )
    return (
        facts.withColumn("_lane", fact_hash)
        .join(dimension.withColumn("_lane", key_hash), ["_lane", key], how)
        .drop("_lane")
    )


def _cast_to_common_type(left: DataFrame, right: DataFrame, name: str) -> Column:
    """Cast the column to the common type of both sides, since equal values of different types hash differently."""
    if left.schema[name].dataType == right.schema[name].dataType:
        return F.col(name)
    return F.col(name).cast(
        left.select(name).union(right.select(name)).schema[name].dataType
    )


def multiplying_join(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a left :func:`lookup_join`, salting keys with at least ``HIGH_FANOUT_THRESHOLD`` dimension rows.

    Facts with those keys are distributed across all partitions by ``spread_by``, a high-cardinality
    column, before they fan out. Only the dimension is counted to find them, and that count runs eagerly.
    """
    hot_keys = (
        dimension.groupBy(key).count().where(F.col("count") >= HIGH_FANOUT_THRESHOLD)
    )
    if hot_keys.isEmpty():
        return lookup_join(facts, dimension, key, spread_by=spread_by)
    hot_keys, num_partitions = materialize(hot_keys), shuffle_partitions(
        facts.sparkSession
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    sides_with_salts = (
        (facts, F.pmod(F.hash(spread_by), F.lit(num_partitions))),
        (dimension, all_salts),
    )
    salted_facts, replicated_dimension = (
        lookup_join(df, hot_keys, key, "left_semi")
        .withColumn("_salt", salt)
        .repartitionById(num_partitions, "_salt")
        for df, salt in sides_with_salts
    )
    remaining_facts = lookup_join(facts, hot_keys, key, "left_anti", spread_by)
    hot_key_matches = salted_facts.join(replicated_dimension, ["_salt", key]).drop(
        "_salt"
    )
    return lookup_join(
        remaining_facts, dimension, key, spread_by=spread_by
    ).unionByName(hot_key_matches)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Run a many-to-many inner join. The inputs must share no column name other than ``key``.

    Adaptive query execution splits joins by input size, so a few thousand rows that fan out to
    millions stay in one task. This join hashes each side of a hot key into bands of about
    ``rows_per_band`` distinct rows and distributes the band pairs across all partitions. Both inputs
    are evaluated twice, so they should be materialized or cheap to recompute.
    """
    sides = {"_row": left, "_column": right}
    tagged_keys = union_all(
        df.select(key, F.lit(True).alias(axis)) for axis, df in sides.items()
    )
    band_counts = (
        F.ceil(F.count(axis) / rows_per_band).alias(f"{axis}s") for axis in sides
    )
    hot_keys = materialize(
        tagged_keys.groupBy(key).agg(*band_counts).where("_rows * _columns > 1")
    )

    def partition_by_tile(axis: str, other_axis: str) -> DataFrame:
        df = sides[axis].where(F.isnotnull(key))
        band = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{axis}s", F.lit(1)))
        other_bands = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{other_axis}s", F.lit(1)) - 1)
        )
        return (
            lookup_join(df, hot_keys, key)
            .select(*df.columns, band.alias(axis), other_bands.alias(other_axis))
            .repartition(shuffle_partitions(df.sparkSession), key, *sides)
        )

    return (
        partition_by_tile("_row", "_column")
        .join(partition_by_tile("_column", "_row"), [key, *sides])
        .drop(*sides)
    )


def repeat_rows(df: DataFrame, count_col: str, spread_by: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col`` (at least once), then drop that column.

    This replaces a join with duplicate keys on the right side, which would write all the copies in one
    task. Copies are shuffled across all partitions as one row per block and only then exploded.
    Rows with a single copy are not shuffled. ``spread_by`` should be a high-cardinality column.
    """
    block_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_BLOCK))
    block_size = F.least(F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_BLOCK))
    repeated = (
        df.where(F.col(count_col) > 1)
        .withColumn("_start", F.explode(block_starts))
        .repartition(shuffle_partitions(df.sparkSession), spread_by, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size)))
        .drop("_start", "_copy")
    )
    return df.where(F.col(count_col) <= 1).unionByName(repeated).drop(count_col)
