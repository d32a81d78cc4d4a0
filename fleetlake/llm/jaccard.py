"""Exact similarity join on word shingles, using prefix filtering with multiple global orderings.

If two sets have a Jaccard similarity of at least t, their prefixes of length ``n - ceil(t n) + 1``
overlap under any global shingle ordering. The first ordering, rarest first, generates candidate pairs.
Only those whose prefixes also overlap under every other ordering are verified. See Rong et al.,
"Efficient and Scalable Processing of String Similarity Join" (2013).

Every ordering starts with the shingles that are unique to one document. Sets whose prefix contains only
unique shingles, as is the case for most documents, are therefore pruned before any pairs are generated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import pack_with_key, settle
from fleetlake.llm.shingles import HOT_SHINGLE_THRESHOLD, rank_shingles
from fleetlake.operators.components import find_component_roots
from fleetlake.operators.joins import lookup_join, tiled_join

SHINGLES_PER_BLOCK = 32_768


class JaccardJoin:
    """A self-join of ``docs`` (``doc_id``, ``text``) matching pairs with Jaccard similarity of at least ``percent``%.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A document's shingle set holds its
    distinct n-grams of ``width`` words, or a single shingle of all its words if it is shorter. Null or
    blank texts have an empty set and never match. Texts are never truncated, and the threshold is
    inclusive. Duplicate rows are treated like any other exact duplicates. A row with a null id can match,
    but never supplies the component id. Other columns are ignored, and empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        num_orderings: int = 3,
        crowded_from: int = HOT_SHINGLE_THRESHOLD,
    ):
        if not 0 < percent <= 100 or min(width, num_orderings) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and orders at least 1"
            )
        self._docs, self._percent = docs, percent
        self._prefixes = [f"prefix_{ordering}" for ordering in range(num_orderings)]
        self._members, shared_shingles = rank_shingles(docs, width, crowded_from)

        def order_tokens(ordering: int) -> Column:
            hashed_tokens = F.transform(
                "tokens", lambda token: F.hash(token, F.lit(ordering))
            )
            return F.sort_array(hashed_tokens) if ordering else F.col("tokens")

        # Prefix length remaining after the shingles unique to this set.
        prefix_length = (
            F.size("tokens") - F.ceil(F.col("size") * percent / 100) + 1
        ).cast("int")
        prefixes = {
            name: F.slice(order_tokens(ordering), 1, prefix_length)
            for ordering, name in enumerate(self._prefixes)
        }
        shingle_sets = shared_shingles.where(prefix_length > 0).dropDuplicates(
            ["fingerprint"]
        )
        self._sets = settle(
            shingle_sets.withColumns(
                {**prefixes, "node": F.monotonically_increasing_id()}
            )
        )

    def groups(self, shingles_per_block: int = SHINGLES_PER_BLOCK) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

        ``copy_of`` is the smallest id with an identical shingle set, and represents the row in ``pairs``.
        No edge between components is missed, but the pairs within a component are never enumerated,
        so the cost of a cluster of near-duplicates is linear in its size.
        """
        groups = self._groups(shingles_per_block)
        return groups.select("key.doc_id", "n_shingles", "component_id", "copy_of")

    def representatives(self) -> DataFrame:
        """Deduplicate ``docs`` to the row with the smallest id in each component, preserving all columns."""
        representative_keys = settle(
            self._groups(SHINGLES_PER_BLOCK)
            .select(F.col("leader").alias("key"))
            .distinct()
        )
        window = Window.partitionBy("key").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
        unique_docs = (
            pack_with_key(self._docs)
            .withColumn("repeat", F.row_number().over(window))
            .where("repeat = 1")
        )
        return unique_docs.join(representative_keys, "key", "left_semi").select("row.*")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: the smallest id of each (``doc_id``, ``other_id``) and ``jaccard``."""
        postings = self._postings(self._sets, "node")
        left, right = (
            postings.select("token", F.struct("*").alias(side))
            for side in ("one", "other")
        )
        candidates = tiled_join(left, right, "token").where(
            (F.col("one.node") < F.col("other.node")) & _passes_size_filter()
        )
        min_ids = self._members.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("doc_id")
        )
        contents = self._sets.join(min_ids, "fingerprint").select(
            "node", self._content("doc_id")
        )
        pair_contents = _join_pair_contents(
            candidates.select("one.node", "other.node"), contents
        )
        intersection_size = F.size(F.array_intersect("one.tokens", "other.tokens"))
        ids = F.array_sort(F.array("one.doc_id", "other.doc_id"))
        return pair_contents.where(self._linked(F.col("one"), F.col("other"))).select(
            ids[0].alias("doc_id"),
            ids[1].alias("other_id"),
            (
                intersection_size
                / (F.col("one.size") + F.col("other.size") - intersection_size)
            ).alias("jaccard"),
        )

    def _groups(self, shingles_per_block: int) -> DataFrame:
        """Return the members with ``copy_of``, ``component_id`` and ``leader`` (the component representative's key)."""
        roots = settle(find_component_roots(self._links_to_anchors()))
        cross_edges = settle(self._links_between(roots, shingles_per_block))
        if not cross_edges.isEmpty():
            roots = find_component_roots(roots.unionByName(cross_edges))

        first_row = F.min(
            F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
        ).alias("first")
        first_rows = (
            self._members.where(F.isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(first_row)
        )
        clustered = _with_component(
            self._sets.select("node", "fingerprint"), roots
        ).join(first_rows, "fingerprint")
        representatives = clustered.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        set_representatives = lookup_join(
            clustered, representatives, "component", "inner"
        ).select("fingerprint", "leader")
        representative_key = F.coalesce("leader.key", "first.key", "key")
        labeled = first_rows.join(set_representatives, "fingerprint", "left")
        return lookup_join(
            self._members, labeled, "fingerprint", spread_by="key"
        ).withColumns(
            {
                "copy_of": F.coalesce("first.key", "key").doc_id,
                "component_id": representative_key.doc_id,
                "leader": representative_key,
            }
        )

    def _links_to_anchors(self) -> DataFrame:
        """Compare each set with one anchor per prefix token: the set with that token and the fewest unique shingles.

        This recovers most of each component with only a few comparisons per set.
        """
        anchor_rank = F.shiftleft(F.col("size") - F.size("tokens"), 32) + F.hash(
            "fingerprint"
        )
        postings = self._postings(
            self._sets.withColumn("oddness", anchor_rank), "node", "oddness"
        )
        postings = postings.select(
            "token", F.struct("oddness", "node", "size", "reach").alias("one")
        )
        anchors = postings.groupBy("token").agg(
            F.min("one").alias("other"), F.count("*").alias("holders")
        )
        candidates = lookup_join(
            postings, anchors.where("holders > 1"), "token", "inner"
        )
        candidates = candidates.where(
            (F.col("one.node") != F.col("other.node")) & _passes_size_filter()
        )
        pair_contents = _join_pair_contents(
            candidates.select("one.node", "other.node"),
            self._sets.select("node", self._content("node")),
        )
        return _build_edges(
            pair_contents.where(self._linked(F.col("one"), F.col("other"))), "node"
        )

    def _links_between(self, roots: DataFrame, shingles_per_block: int) -> DataFrame:
        """Verify all remaining cross-component candidates. A single match is enough to link two blocks.

        Components are split into blocks of bounded size. Two blocks are compared if they share a prefix token.
        """
        nodes = _with_component(self._sets.select("node", "size"), roots)
        weights = nodes.groupBy("component").agg(F.sum("size").alias("weight"))
        block_index = F.pmod(
            F.xxhash64("node"), F.ceil(F.col("weight") / shingles_per_block)
        ).alias("part")
        node_blocks = lookup_join(nodes, weights, "component", "inner")
        node_blocks = settle(
            node_blocks.select(
                "node", "weight", F.struct("component", block_index).alias("block")
            )
        )

        postings = (
            self._postings(self._sets.join(node_blocks, "node"), "block", "weight")
            .groupBy("token", "block", "weight")
            .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
            .withColumn("rank", F.struct("weight", "block.component"))
        )
        rank_bounds = postings.groupBy("token").agg(
            F.min("rank").alias("lightest"), F.max("rank").alias("heaviest")
        )
        cross_postings = settle(
            lookup_join(
                postings, rank_bounds.where("lightest != heaviest"), "token", "inner"
            )
        )
        posting = F.struct("block", "rank", "size", "reach")
        candidates = tiled_join(
            cross_postings.where("rank != heaviest").select(
                "token", posting.alias("one")
            ),
            cross_postings.where("rank != lightest").select(
                "token", posting.alias("other")
            ),
            "token",
        ).where((F.col("one.rank") < F.col("other.rank")) & _passes_size_filter())
        candidates = settle(
            candidates.select(
                F.col("one.block").alias("one"), F.col("other.block").alias("other")
            ).distinct()
        )

        candidate_nodes = node_blocks.join(
            candidates.select(F.explode(F.array("one", "other")).alias("block")),
            "block",
            "left_semi",
        )
        contents = F.struct(
            "block.component", F.collect_list(self._content()).alias("sets")
        )
        pair_contents = _join_pair_contents(
            candidates,
            self._sets.join(candidate_nodes, "node").groupBy("block").agg(contents),
        )
        has_match = F.exists(
            "one.sets",
            lambda left: F.exists(
                "other.sets", lambda right: self._linked(left, right)
            ),
        )
        return _build_edges(pair_contents.where(has_match), "component").distinct()

    def _postings(self, shingle_sets: DataFrame, *columns: str) -> DataFrame:
        """Explode the first prefix into postings. ``reach`` is the largest matchable set size if no earlier token is shared."""
        exploded = shingle_sets.select(
            *columns,
            "size",
            F.size("tokens").alias("shared"),
            F.posexplode(self._prefixes[0]).alias("place", "token"),
        )
        max_overlap = (F.col("shared") - F.col("place")).cast("long")
        max_match_size = F.floor(
            max_overlap * (100 + self._percent) / self._percent
        ) - F.col("size")
        return exploded.select(*columns, "token", "size", max_match_size.alias("reach"))

    def _content(self, *columns: str) -> Column:
        return F.struct("size", "tokens", *self._prefixes, *columns)

    def _linked(self, left: Column, right: Column) -> Column:
        """Check whether two sets pass the size filter, every prefix filter, and then the exact Jaccard test."""

        def meets_threshold(overlap: Column) -> Column:
            return (
                overlap.cast("long") * (100 + self._percent)
                >= (left["size"] + right["size"]) * self._percent
            )

        sizes_compatible = meets_threshold(
            F.least(F.size(left["tokens"]), F.size(right["tokens"]))
        )
        passes_filters = reduce(
            and_,
            (F.arrays_overlap(left[name], right[name]) for name in self._prefixes),
            sizes_compatible,
        )
        return F.when(
            passes_filters,
            meets_threshold(F.size(F.array_intersect(left["tokens"], right["tokens"]))),
        ).otherwise(False)


def _passes_size_filter() -> Column:
    return (F.col("one.size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("one.reach")
    )


def _join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join both sides of each distinct id pair to ``contents`` (id, content), returning ``one`` and ``other``."""
    with_left = lookup_join(
        pairs.toDF("id", "other_id").distinct(),
        contents.toDF("id", "one"),
        "id",
        "inner",
    )
    return lookup_join(
        with_left, contents.toDF("other_id", "other"), "other_id", "inner"
    ).select("one", "other")


def _build_edges(matched_pairs: DataFrame, id_field: str) -> DataFrame:
    endpoints = (f"one.{id_field}", f"other.{id_field}")
    return matched_pairs.select(
        F.greatest(*endpoints).alias("child"), F.least(*endpoints).alias("parent")
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots.withColumnRenamed("child", "node"), "node", "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")
