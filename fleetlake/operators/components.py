"""Connected components for entities linked by shared attributes.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), until every component is a star rooted at its smallest node.
The iteration count is logarithmic in the length of the longest chain, and the edge count never increases.
Each iteration is materialized to shared storage, so an executor failure loses at most that iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import unpivot_values, union_all
from fleetlake.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 500_000


def link_by_shared_attribute(
    df: DataFrame, node_col: str, attribute_col: str, max_holders: int | None = None
) -> DataFrame:
    """Build edges from each node (``child``) to the smallest node with the same attribute value (``parent``).

    This gives the same connectivity as linking all pairs, with one edge per node and value. Values shared
    by more than ``max_holders`` nodes are treated as placeholders and produce no edges.
    """
    df = df.select(F.col(node_col).alias("child"), attribute_col).dropna().distinct()
    shared_values = df.groupBy(attribute_col).agg(
        F.min("child").alias("parent"), F.count("*").alias("holders")
    )
    shared_values = shared_values.where(
        F.col("holders").between(2, max_holders)
        if max_holders
        else F.col("holders") >= 2
    )
    return (
        lookup_join(df, shared_values, attribute_col, "inner")
        .where("child != parent")
        .select("child", "parent")
    )


def find_component_roots(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each linked node (``child``) to the smallest node in its component (``parent``).

    In ``edges``, the parent must be the smaller node. Component roots get no row of their own.
    """
    converged_edges = []
    while True:
        edges = materialize(_contract_locally(edges, edges_in_memory))
        unconverged_parents = materialize(_find_unconverged_parents(edges))
        if unconverged_parents.isEmpty():
            return union_all([edges, *converged_edges])
        converged_edges.append(
            lookup_join(edges, unconverged_parents, "parent", "left_anti")
        )
        edges = _small_star(
            _large_star(lookup_join(edges, unconverged_parents, "parent", "left_semi"))
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, "parent").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and reattach its other parents to that parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _find_min_parents(edges), "child", "inner")
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parents whose star does not yet cover their entire component."""
    connecting_nodes = (
        edges.select(
            unpivot_values("role", "node", {"child": "child", "parent": "parent"})
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col("role") == "child").alias("is_child"),
        )
        .where("is_child AND edges > 1")
        .select(F.col("node").alias("child"))
    )
    return (
        lookup_join(edges, connecting_nodes, "child", "left_semi")
        .select("parent")
        .union(connecting_nodes)
        .distinct()
    )


def _contract_locally(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract the edges within each partition into stars, in chunks of bounded size.

    Converged components are set aside after each iteration. Once few edges remain, this resolves their
    chains in a single step, avoiding a long tail of iterations that do little work.
    """

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch[column] for column in ("child", "parent") for batch in batches]
        )
        nodes = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(children), nodes.take(root[children])],
            names=["child", "parent"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_in_memory):
                buffer.append(batch.slice(start, edges_in_memory))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_in_memory:
                    yield build_stars(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield build_stars(buffer)

    edges = edges.select("child", "parent")
    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
