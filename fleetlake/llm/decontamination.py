"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A seed is a hash of the words at a mask's 1 positions, so substitutions at its 0 positions do not affect it.
Documents and benchmark items are joined on seed, and the context of each hit is then compared word by word.
See Ma, Tromp and Li, "PatternHunter: faster and more sensitive homology search" (2002).

Two substitutions affect at most two of the four position classes modulo 4, and for any two remaining
classes one of the masks fits within 13 words. Every 13-word overlap with up to two substitutions is
therefore detected. Most overlaps with more substitutions are detected too.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.llm.frames import document_key, pack_with_key, sanitize_utf8, settle
from fleetlake.llm.words import Words, iter_chunks, hash_skipgrams, to_list_array
from fleetlake.operators.joins import lookup_join, tiled_join

MASKS = ("1100110011", "10101010101")
WINDOW = 13
# Additional seed mask for items shorter than the window.
SHORT_MASK = "111111"
MIN_MATCHES = 11
MAX_FILTER_SLOTS = 1 << 22

_PRECEDING_WORDS = 3
_SEED_SCHEMA = "seed long, bits long, position long, words long, context array<int>"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Find passages in ``docs`` (``doc_id``, ``text``) that match items in ``benchmark`` (``item_id``, ``text``).

    Returns one row per passage: ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (zero-based
    positions in the document), ``matched_words`` and ``item_words`` (the item's word count). Words are
    case-insensitive runs of letters and digits. A passage qualifies if ``min_matches`` of the 16 words
    around a hit match, or 85% of a short item.

    Items under six words never match, as they are indistinguishable from chance overlaps. Null or empty
    texts never match either. Texts are never truncated. Null ids are preserved, duplicate rows are
    reported once, other columns are ignored, and empty input yields no rows.
    """
    overlaps = _compute_overlaps(docs, benchmark, min_matches)
    return overlaps.select(
        "key.doc_id",
        "item_id",
        "first_word",
        "last_word",
        "matched_words",
        "item_words",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matching item count (``n_items``) for each row of ``docs``.

    ``item_id`` and ``matched_words`` describe the longest overlap, with ties broken by the smallest
    item id. Edge cases are handled as in ``find_overlaps``, except that duplicate rows are preserved.
    """
    overlaps_by_doc = _compute_overlaps(docs, benchmark, min_matches).groupBy("key")
    overlaps_by_doc = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("matched_words"), "item_id")).alias(
            "item_id"
        ),
        F.max("matched_words").alias("matched_words"),
    )
    return (
        lookup_join(docs.select(document_key()), overlaps_by_doc, "key")
        .select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            "n_items",
            "item_id",
            "matched_words",
        )
        .fillna(0, ["n_items", "matched_words"])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_overlaps`` reports a match, preserving all columns."""
    contaminated_keys = settle(
        _compute_overlaps(docs, benchmark, min_matches).select("key").distinct()
    )
    return lookup_join(
        pack_with_key(docs), contaminated_keys, "key", "left_anti"
    ).select("row.*")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_matches: int
) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    is_short = F.col("words") < WINDOW
    item_seeds = settle(
        _extract_seeds(items, MASKS).union(
            _extract_seeds(items, [SHORT_MASK]).where(is_short)
        )
    )
    num_seeds, has_short_items = item_seeds.agg(
        F.count("*"), F.bool_or(is_short)
    ).first()
    masks = [*MASKS, SHORT_MASK] if has_short_items else MASKS
    doc_seeds = _extract_seeds(
        docs.select(document_key(), "text"),
        masks,
        _build_bloom_filter(item_seeds, num_seeds),
    )
    joined = tiled_join(
        settle(doc_seeds.select("seed", "key", "position", "context").distinct()),
        item_seeds.select(
            "seed", F.struct("item_id", "position", "words", "context").alias("item")
        ),
        "seed",
    )

    match_flags = F.zip_with(
        "context",
        "item.context",
        lambda doc_hash, item_hash: (doc_hash == item_hash) & (doc_hash != 0),
    )
    match_positions = F.transform(
        match_flags,
        lambda is_match, i: F.when(is_match, F.col("position") - _PRECEDING_WORDS + i),
    )
    meets_threshold = F.size("matched") >= F.least(
        F.lit(min_matches), F.col("item.words") * 0.85
    )
    return (
        joined.withColumn("matched", F.array_compact(match_positions))
        .groupBy(
            "key",
            "item.item_id",
            "item.words",
            F.col("position") - F.col("item.position"),
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set("matched"))).alias("matched"),
            F.bool_or(meets_threshold).alias("counts"),
        )
        .where("counts")
        .select(
            "key",
            "item_id",
            F.array_min("matched").alias("first_word"),
            F.array_max("matched").alias("last_word"),
            F.size("matched").cast("long").alias("matched_words"),
            F.col("words").alias("item_words"),
        )
    )


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> Broadcast:
    """Broadcast a Bloom filter of ``seeds`` (at most ``MAX_FILTER_SLOTS`` slots) to prune non-matches before the join."""
    slots = np.zeros(min(1 << num_seeds.bit_length(), MAX_FILTER_SLOTS), np.int64)
    slot_bits = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(slots) - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    slots[slot_bits[0].to_numpy()] = slot_bits[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(slots)


def _extract_seeds(
    texts: DataFrame, masks: Sequence[str], wanted: Broadcast | None = None
) -> DataFrame:
    """Extract seeds tagged with the first column of ``texts``, optionally pruned by the Bloom filter ``wanted``."""
    schema = StructType([texts.schema[0], *StructType.fromDDL(_SEED_SCHEMA)])
    hash_batches = partial(_hash_seeds, masks=masks, wanted=wanted)
    return texts.withColumn("text", sanitize_utf8("text")).mapInArrow(
        hash_batches, schema
    )


def _hash_seeds(
    batches: Iterator[pa.RecordBatch], masks: Sequence[str], wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-_PRECEDING_WORDS, WINDOW)
    for chunk in iter_chunks(batches):
        words = Words.normalized(chunk["text"])
        hashes, starts = words.padded_hashes(WINDOW)
        is_word = hashes != 0
        for mask in masks:
            seeds = hash_skipgrams(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            ).view(np.int64)
            positions = np.flatnonzero(
                is_word[: 1 - len(mask)] & is_word[len(mask) - 1 :]
            )
            seeds = seeds[positions]
            bits = np.zeros(len(positions), np.int64)
            for shift in (40, 46, 52, 58):
                bits |= 1 << (seeds >> shift & 63)
                if wanted:
                    in_filter = (
                        wanted.value[seeds & (len(wanted.value) - 1)] & bits == bits
                    )
                    positions = positions[in_filter]
                    seeds = seeds[in_filter]
                    bits = bits[in_filter]
            row_indices = np.searchsorted(starts, positions, "right") - 1
            context = hashes.astype(np.int32)[positions[:, None] + context_offsets]
            yield pa.record_batch(
                {
                    chunk.schema.names[0]: chunk[0].take(row_indices),
                    "seed": seeds,
                    "bits": bits,
                    "position": positions - starts[row_indices],
                    "words": words.counts[row_indices],
                    "context": to_list_array(
                        context.ravel(), np.full(len(positions), len(context_offsets))
                    ),
                }
            )
