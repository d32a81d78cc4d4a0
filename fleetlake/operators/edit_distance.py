"""An exact edit-distance similarity join that avoids comparing all pairs.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them unchanged, near
its original position (Li et al., "Pass-Join", 2011). Strings are bucketed by segment and compared within buckets.

Names often share a segment, such as a trade or a first name, which skews the buckets. Removing the shared
segment from two similar strings keeps them similar, so oversized buckets are split again on the remaining
characters until every bucket is small. Blocks that are already small are not split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import union_all
from fleetlake.sources.scratch import materialize

BUCKET_ROWS = 64


def find_similar_pairs(
    left: DataFrame, right: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all pairs of left and right strings in the same block that are within ``max_distance`` edits.

    Both inputs must have ``block`` and ``text`` columns and no duplicate rows. The result has ``block``,
    ``left``, ``right`` and ``distance``. A bucket is not split if either side has at most ``bucket_rows`` rows.
    """
    return _filter_by_distance(
        _candidate_pairs(
            left, right, max_distance, bucket_rows, longer_by=max_distance
        ),
        max_distance,
    )


def find_similar_pairs_within(
    texts: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Self-join as in :func:`find_similar_pairs`, returning each unordered pair once, including self-matches."""
    length_diff = F.length("left") - F.length("right")
    is_canonical_order = (length_diff > 0) | (
        (length_diff == 0) & (F.col("left") >= F.col("right"))
    )
    return _filter_by_distance(
        _candidate_pairs(texts, texts, max_distance, bucket_rows, longer_by=0).where(
            is_canonical_order
        ),
        max_distance,
    )


def _candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    bucket_rows: int,
    longer_by: int,
) -> DataFrame:
    """Return the pairs that share a bucket after oversized buckets have been split.

    Includes every similar pair whose right string is at most ``longer_by`` characters longer than the left.
    """
    sides = (
        left.select("block", "text", F.lit(True)),
        right.select("block", "text", F.lit(False)),
    )
    texts = union_all(side.toDF("block", "text", "is_left") for side in sides)
    blocks = _with_smaller_side_count(texts.withColumn("bucket", F.xxhash64("block")))
    is_oversized = F.col("smaller_side") > bucket_rows
    final_buckets = [blocks.where(~is_oversized)]

    length = F.length("text")
    candidate_lengths = F.sequence(
        F.greatest(length - max_distance, F.lit(0)), length + longer_by
    )
    rows_to_split = (
        blocks.where(is_oversized)
        .withColumn(
            "size",
            F.explode(
                F.when(F.col("is_left"), candidate_lengths).otherwise(F.array(length))
            ),
        )
        .withColumns({"bucket": F.xxhash64("block", "size"), "rest": F.col("text")})
    )
    # Splitting cannot prune any more candidates once at most max_distance characters remain.
    needs_split = is_oversized & (F.col("size") > max_distance)
    while not rows_to_split.isEmpty():
        segments = _with_smaller_side_count(_split_buckets(rows_to_split, max_distance))
        final_buckets.append(segments.where(~needs_split))
        rows_to_split = segments.where(needs_split)
    return _join_within_buckets(union_all(final_buckets))


def _with_smaller_side_count(df: DataFrame) -> DataFrame:
    """Materialize the buckets with rows on both sides, adding the smaller row count as ``smaller_side``."""
    smaller_side_count = F.least(
        F.count_if("is_left"), F.count_if(~F.col("is_left"))
    ).alias("smaller_side")
    bucket_counts = (
        df.groupBy("bucket").agg(smaller_side_count).where("smaller_side > 0")
    )
    return materialize(lookup_join(df, bucket_counts, "bucket", "inner"))


def _split_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each row to one bucket per segment and remove that segment from ``rest``.

    ``size`` is the length of ``rest`` on the right side. Left strings emit each segment at every feasible shift:
    the edits before a segment are bounded by the number of preceding segments, and likewise after it.
    """
    segment_idx = F.col("_part")
    start = F.col("_start")
    width = F.col("_width")
    segment_start, segment_end = (
        F.floor(F.col("size") * idx / (max_distance + 1)).cast("int")
        for idx in (segment_idx, segment_idx + 1)
    )
    length_diff = F.length("rest") - F.col("size")
    shifts = F.sequence(
        F.greatest(-segment_idx, length_diff - (max_distance - segment_idx)),
        F.least(segment_idx, length_diff + (max_distance - segment_idx)),
    )
    return (
        df.withColumn("_part", F.explode(F.lit(list(range(max_distance + 1)))))
        .withColumn(
            "_shift", F.explode(F.when(F.col("is_left"), shifts).otherwise(F.lit([0])))
        )
        .withColumns(
            {
                "_start": segment_start + F.col("_shift") + 1,
                "_width": segment_end - segment_start,
            }
        )
        .where((start >= 1) & (start + width - 1 <= F.length("rest")))
        .select(
            "block",
            "text",
            "is_left",
            (F.col("size") - width).alias("size"),
            F.xxhash64("bucket", segment_idx, F.substr("rest", start, width)).alias(
                "bucket"
            ),
            F.overlay("rest", F.lit(""), start, width).alias("rest"),
        )
    )


def _join_within_buckets(df: DataFrame) -> DataFrame:
    left = df.where("is_left").select("block", F.col("text").alias("left"), "bucket")
    right = df.where("NOT is_left").select(
        F.col("block").alias("_block"), F.col("text").alias("right"), "bucket"
    )
    return lookup_join(left, right, "bucket", "inner").where(
        F.col("block").eqNullSafe(F.col("_block"))
    )


def _filter_by_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    distance = F.levenshtein("left", "right", max_distance).alias("distance")
    return (
        pairs.select("block", "left", "right", distance)
        .where("distance >= 0")
        .distinct()
    )
