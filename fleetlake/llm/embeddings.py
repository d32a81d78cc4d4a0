"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is indexed by an ordered list of its nearest reference points (pivots). Similar vectors
share most of their pivots, so inverted lists over the pivots generate candidate pairs with several in
common. Each candidate is then verified by exact cosine similarity. See Tellez, Chávez and Navarro,
"Succinct Nearest Neighbor Search" (2013).

A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality,
they all match each other and never match a vector in another core. They are therefore counted rather
than compared, so a large cluster of near-duplicates, which is sure to contribute a pivot, has linear cost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil, comb, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.llm.frames import bottom_k_sample, settle
from fleetlake.llm.words import to_list_array
from fleetlake.operators.components import find_component_roots
from fleetlake.operators.joins import lookup_join
from fleetlake.session import shuffle_partitions

_MAX_SCORES_PER_BATCH = 1 << 22
# Cosine similarities to the pivots are computed in single precision.
_ROUNDING_MARGIN = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    nearest: int = 8,
    min_shared: int = 3,
    max_pivots: int = 8192,
    band_rows: int = 1024,
    max_list_rows: int = 8192,
) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns, for each row: ``vec_id``, ``n_links`` (the number of other rows it directly matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id).
    The threshold is inclusive, and there are no false positives. A pair is compared only if it shares
    ``min_shared`` of its ``nearest`` pivots, so a few pairs that barely meet the threshold are missed.

    The pivot count is about four times the square root of the number of distinct vectors, capped at
    ``max_pivots``. Pivots are chosen from a sample of twice that size, but all rows are indexed. If the
    average inverted list would exceed ``max_list_rows``, lists are keyed by two or three pivots. Every
    list is compared in bands of ``band_rows``. Neither setting affects the result, and no task emits pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match.
    Vectors of any dimension are compared in full, and different dimensions never match. Duplicate rows
    match each other. A row with a null id can match, but never supplies the component id and is not
    kept. Other columns are ignored, and empty input yields no rows.
    """
    if not 0 < threshold <= 1 or not 1 <= min_shared <= nearest:
        raise ValueError(
            "The threshold must be within (0, 1], and min_shared from 1 to nearest"
        )
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("draw"),
        F.xxhash64(F.size(vector), vector).alias("check"),
    )
    hashed_vectors = vectors.select(
        "vec_id", F.when(is_valid, digest).alias("digest"), vector
    )
    points = hashed_vectors.where(F.isnotnull("digest")).groupBy("digest", "embedding")
    points = points.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    points = settle(points.withColumn("point", F.monotonically_increasing_id()))

    num_points = points.count()
    pivots = choose_pivots(
        points, min(max_pivots, ceil(4 * sqrt(num_points))), threshold
    )
    nearest, min_shared = min(nearest, len(pivots)), min(min_shared, len(pivots))
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    index_input = points.select("point", "copies", "embedding")
    schema = StructType(
        [*index_input.schema, *StructType.fromDDL("order array<int>, in_core boolean")]
    )
    assign_pivots = partial(
        _assign_nearest_pivots,
        pivots=broadcast_pivots,
        nearest=nearest,
        threshold=threshold,
    )
    indexed_points = settle(index_input.mapInArrow(assign_pivots, schema))

    def estimate_list_rows(depth: int) -> float:
        return (
            num_points
            * comb(nearest - min_shared + depth, depth)
            / comb(len(pivots), depth)
        )

    depth = next(
        (
            depth
            for depth in range(1, min_shared)
            if estimate_list_rows(depth) <= max_list_rows
        ),
        min_shared,
    )
    tiles = _assign_tiles(
        indexed_points, nearest - min_shared + depth, depth, band_rows
    ).groupBy("list", "low", "high")
    tile_links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, threshold, min_shared),
        "point long, links long, root long",
    )
    return _summarize_links(
        hashed_vectors,
        points,
        settle(tile_links.unionByName(_find_core_links(indexed_points))),
    )


def choose_pivots(points: DataFrame, max_pivots: int, threshold: float) -> np.ndarray:
    """Sample up to ``max_pivots`` unit vectors that are at least twice the threshold angle apart.

    Without this spacing, a large cluster of near-duplicates would contribute many pivots, and its
    members would each be assigned a different subset of them.
    """
    sample = (
        bottom_k_sample(points.select("digest.draw", "embedding"), 2 * max_pivots)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1), np.float32)
    candidates = _normalize_vectors(
        sample, pc.mode(sample.value_lengths())[0]["mode"].as_py()
    ).astype(np.float32)
    num_selected = 1
    for candidate in candidates[1:]:
        if (
            num_selected < max_pivots
            and (candidates[:num_selected] @ candidate).max() < 2 * threshold**2 - 1
        ):
            candidates[num_selected] = candidate
            num_selected += 1
    return candidates[:num_selected].copy()


def _assign_tiles(
    indexed_points: DataFrame, prefix_length: int, depth: int, band_rows: int
) -> DataFrame:
    """Explode each point into its inverted lists, with one row per band pair (``low``, ``high``) it belongs to.

    A pair is compared in the list keyed by its ``depth`` smallest shared pivot ids. If it shares enough
    pivots, these are among the ``prefix_length`` smallest pivot ids of both points. In an oversized
    list, core points get separate bands, which are paired only with non-core bands.
    """
    with_sorted_pivots = indexed_points.withColumn("order", F.sort_array("order"))
    subsets = (
        F.array(*(F.col("order")[i] for i in indices))
        for indices in combinations(range(prefix_length), depth)
    )
    keys = (
        F.struct(F.size("embedding").alias("dimension"), subset.alias("pivots"))
        for subset in subsets
    )
    postings = with_sorted_pivots.withColumn("list", F.explode(F.array(*keys)))
    in_core = F.col("in_core")
    list_sizes = postings.groupBy("list").agg(
        F.count_if(~in_core).alias("outside"), F.count_if(in_core).alias("inside")
    )
    oversized_lists = settle(
        list_sizes.where(F.col("outside") + F.col("inside") > band_rows)
    )
    non_core_bands = F.greatest(F.ceil(F.col("outside") / band_rows), F.lit(1))
    core_bands = F.greatest(F.ceil(F.col("inside") / band_rows), F.lit(0))
    point_hash = F.xxhash64("point")
    return (
        lookup_join(postings, oversized_lists, "list")
        .withColumn(
            "band",
            F.when(
                in_core & (core_bands > 0),
                non_core_bands + F.pmod(point_hash, core_bands),
            ).otherwise(F.pmod(point_hash, non_core_bands)),
        )
        .withColumn(
            "crossing",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, non_core_bands).otherwise(
                        non_core_bands + core_bands
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("band", "crossing"), "high": F.greatest("band", "crossing")}
        )
        .drop("outside", "inside", "crossing")
        .repartition(
            shuffle_partitions(indexed_points.sparkSession), "list", "low", "high"
        )
    )


def _find_core_links(indexed_points: DataFrame) -> DataFrame:
    members = indexed_points.where("in_core").select(
        "point", "copies", F.col("order")[0].alias("pivot")
    )
    cores = members.groupBy("pivot").agg(
        F.sum("copies").alias("rows"), F.min("point").alias("root")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return lookup_join(members, cores, "pivot", "inner").select(
        "point", link_count, "root"
    )


def _summarize_links(
    hashed_vectors: DataFrame, points: DataFrame, links: DataFrame
) -> DataFrame:
    edges = (
        links.where("root < point")
        .select(F.col("point").alias("child"), F.col("root").alias("parent"))
        .distinct()
    )
    clustered = (
        points.select("point", "digest", "copies", "first_id")
        .join(
            links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .join(
            find_component_roots(edges).withColumnRenamed("child", "point"),
            "point",
            "left",
        )
        .withColumn("component", F.coalesce("parent", "point"))
    )
    labeled = lookup_join(
        clustered,
        clustered.groupBy("component").agg(F.min("first_id").alias("name")),
        "component",
    )
    component_id = F.coalesce("name", "vec_id").cast("long")
    return lookup_join(
        hashed_vectors.select("vec_id", "digest"), labeled, "digest", spread_by="vec_id"
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Build a float64 matrix, truncating or padding rows to ``dimension``. Exact scaling keeps their squares in range."""
    if (vectors.value_lengths().to_numpy() != dimension).any():
        vectors = pc.list_slice(vectors, 0, dimension, return_fixed_size_list=True)
    matrix = (
        vectors.flatten()
        .fill_null(0)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimension)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimension)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=0.5)


def _assign_nearest_pivots(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, nearest: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add ``order`` (each vector's nearest pivots by distance) and ``in_core`` (whether it is in the first's core)."""
    dimension = pivots.value.shape[1]
    core_threshold = sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(pivots.value.shape))
    for batch in (
        input_batch.slice(start, batch_size)
        for input_batch in batches
        for start in range(0, len(input_batch), batch_size)
    ):
        distances = (
            -_normalize_vectors(batch["embedding"], dimension).astype(np.float32)
            @ pivots.value.T
        )
        top_k = np.argpartition(distances, nearest - 1)[:, :nearest]
        ranked_pivots = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
        )
        in_core = (-distances.min(axis=1) >= core_threshold) & (
            batch["embedding"].value_lengths().to_numpy() == dimension
        )
        pivot_lists = to_list_array(
            ranked_pivots.astype(np.int32).ravel(), np.full(len(batch), nearest)
        )
        yield batch.append_column("order", pivot_lists).append_column(
            "in_core", pa.array(in_core)
        )


def _find_tile_links(tile: pa.Table, threshold: float, min_shared: int) -> pa.Table:
    """Compare two bands of an inverted list and return each matched point's link count and smallest connected point."""
    key, low, high = (tile[name][0].as_py() for name in ("list", "low", "high"))
    tile = tile.sort_by("point")
    points, copies, bands, in_core = (
        tile[name].to_numpy() for name in ("point", "copies", "band", "in_core")
    )
    pivot_ids = (
        tile["order"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left = np.flatnonzero(bands == low)
    right = np.flatnonzero(bands == high)

    # Pivot-by-point incidence matrix for the right band. Summing over a left point's pivots counts the shared ones.
    unique_pivots, pivot_indices = np.unique(pivot_ids, return_inverse=True)
    incidence = np.zeros((len(unique_pivots), len(right)), np.uint8)
    incidence[pivot_indices[right], np.arange(len(right))[:, None]] = 1
    shared_counts = incidence[pivot_indices[left]].sum(axis=1, dtype=np.uint8)
    is_lower_pivot = (pivot_ids[left] < max(key["pivots"])) & ~np.isin(
        pivot_ids[left], key["pivots"]
    )
    compared_elsewhere = (
        incidence[pivot_indices[left]] & is_lower_pivot[:, :, None]
    ).any(axis=1)
    candidates = (
        (shared_counts >= min_shared)
        & ~compared_elsewhere
        & ((left[:, None] < right) | (low != high))
    )
    candidates &= ~np.outer(in_core[left], in_core[right])

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks(), key["dimension"])
    squared_norms = (matrix * matrix).sum(axis=1)
    similarities = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    src, dst = np.nonzero(candidates & (similarities >= threshold))
    src, dst = left[src], right[dst]

    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {"point": points, "links": link_counts.astype(np.int64), "root": points[root]}
    ).filter(link_counts > 0)
