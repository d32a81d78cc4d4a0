"""Synthetic documents for the corpus tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "key row score predicted held_out lang_pred found size count rank position offset start draw number group token "
    "tokens line lines fingerprint component_id n_links kept digest point page payload host path rule verdict target "
    "seed item_id repeat repeats bytes rank_0 _lane _range _row"
).split()


def prose(seed: object, words: int = 60, letters: str = string.ascii_lowercase) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with random ones."""
    words = text.split()
    for position in positions:
        words[position] = prose((seed, position), 1) + "x"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a placeholder string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
