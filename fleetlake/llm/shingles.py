"""Extract the word shingles of a corpus and rank them by document frequency.

A shingle is identified by a 64-bit hash, and a shingle set by a 128-bit fingerprint. The shingles
of each chunk of documents are shuffled as arrays to hash buckets for counting. Only those shared
by at least two documents, a small fraction in most corpora, are shuffled back to their chunk.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from fleetlake.llm.frames import document_key, settle
from fleetlake.llm.words import (
    Words,
    iter_chunks,
    hash_skipgrams,
    to_list_array,
    counts_to_offsets,
)
from fleetlake.session import shuffle_partitions

SHINGLES_PER_BUCKET = 2_000_000
# Shingles in at least this many documents are salted across all buckets to avoid skew.
# At most MAX_HOT_SHINGLES of them are broadcast.
HOT_SHINGLE_THRESHOLD = 1_000
MAX_HOT_SHINGLES = 1_000_000

# A block holds one chunk's shingles for one bucket, with the index of the set each belongs to.
# One block per chunk also carries the fingerprints and sizes of the chunk's sets.
_SHINGLE_BLOCK_SCHEMA = "bucket int, chunk long, owners array<int>, shingles array<long>, fingerprints array<binary>, sizes array<int>"


def rank_shingles(
    docs: DataFrame, width: int, hot_threshold: int = HOT_SHINGLE_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of each document's shingle set, and the ranked shingles that the sets share.

    The first DataFrame has each row's ``key``, ``n_shingles`` and ``fingerprint`` (null for an empty
    set). The second has the ``fingerprint``, ``size`` and ``tokens`` of each set with a shared
    shingle, once per partition containing that set. A token is an integer id for a shared shingle.
    Rarer shingles have lower tokens, and ``tokens`` is sorted in ascending order.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key(), "text")
    schema = (
        StructType([texts.schema["key"]])
        .add("n_shingles", LongType())
        .add("fingerprint", BinaryType())
    )
    schema.add("repeated", ArrayType(LongType())).add("holders", ArrayType(LongType()))
    set_summaries = settle(
        texts.mapInArrow(partial(_summarize_sets, width=width), schema)
    )
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(set_summaries, hot_threshold)
    )
    total_shingles = set_summaries.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(shuffle_partitions(spark), ceil(total_shingles / SHINGLES_PER_BUCKET))
    shared_shingles = (
        docs.select("text")
        # Sort so that a retried task produces the same chunks regardless of input row order.
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(
            partial(
                _partition_shingles, width=width, buckets=buckets, crowded=hot_shingles
            ),
            _SHINGLE_BLOCK_SCHEMA,
        )
        .repartitionById(min(buckets, 16 * shuffle_partitions(spark)), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _rank_bucket(parcels, buckets, *hot_shingles.value),
            _SHINGLE_BLOCK_SCHEMA,
        )
        .groupBy("chunk")
        .applyInArrow(
            _assemble_sets, "fingerprint binary, size long, tokens array<long>"
        )
    )
    return set_summaries.select("key", "n_shingles", "fingerprint"), shared_shingles


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A non-empty text shorter than ``width`` words is one shingle."""
    words = Words.between_blanks(texts)
    hashes, starts = words.padded_hashes(width)
    shingles = hash_skipgrams(hashes, range(width)).view(np.int64)
    ends = starts + np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    is_first = np.ones(len(shingles), bool)
    for start, end in zip(starts, ends):
        shingles[start:end].sort()
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[starts] = True
    return [
        shingles[start:end][is_first[start:end]] for start, end in zip(starts, ends)
    ]


def _summarize_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and fingerprint. A chunk's first row also carries the chunk's frequent shingle counts."""
    for chunk in iter_chunks(batches):
        sets = _sets(chunk["text"], width)
        shingles, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
        is_frequent = doc_counts >= 3
        list_lengths = [is_frequent.sum()] + [0] * (len(sets) - 1)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "repeated": to_list_array(shingles[is_frequent], list_lengths),
                "holders": to_list_array(doc_counts[is_frequent], list_lengths),
            }
        )


def _find_hot_shingles(
    set_summaries: DataFrame, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles frequent enough to skew a bucket, and their approximate document frequencies."""
    chunk_counts = set_summaries.select(F.inline(F.arrays_zip("repeated", "holders")))
    min_count = max(
        hot_threshold,
        (chunk_counts.agg(F.sum("holders")).first()[0] or 0) / MAX_HOT_SHINGLES,
    )
    totals = chunk_counts.groupBy("repeated").agg(F.sum("holders").alias("holders"))
    hot_shingles = (
        totals.where(F.col("holders") >= min_count).toArrow().sort_by("repeated")
    )
    return hot_shingles["repeated"].to_numpy(), hot_shingles["holders"].to_numpy()


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _flatten_column(parcels: pa.Table, name: str) -> pa.Array:
    return parcels[name].combine_chunks().flatten()


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Partition each chunk's shingles into per-bucket blocks, deduplicating sets within the task."""
    seen_fingerprints: set[bytes] = set()
    for chunk_index, chunk in enumerate(iter_chunks(batches)):
        sets = {
            xxhash.xxh3_128_digest(shingle_set): shingle_set
            for shingle_set in _sets(chunk["text"], width)
            if len(shingle_set)
        }
        sets = {
            fingerprint: shingle_set
            for fingerprint, shingle_set in sets.items()
            if fingerprint not in seen_fingerprints
        }
        if not sets:
            continue
        seen_fingerprints.update(sets)
        shingles = np.concatenate(list(sets.values()))
        sizes = np.fromiter(map(len, sets.values()), np.int32)
        set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        salts = np.frombuffer(b"".join(sets), np.int64)[::2]
        bucket_ids = (
            np.where(
                _isin_sorted(shingles, crowded.value[0]),
                shingles ^ salts[set_indices],
                shingles,
            )
            % buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        used_buckets, counts = np.unique(bucket_ids, return_counts=True)
        metadata_lengths = len(sets) * (
            np.arange(len(used_buckets)) == salts[0] % len(used_buckets)
        )
        yield pa.record_batch(
            {
                "bucket": used_buckets.astype(np.int32),
                "chunk": np.full(
                    len(used_buckets),
                    TaskContext.get().partitionId() << 32 | chunk_index,
                ),
                "owners": to_list_array(set_indices[order], counts),
                "shingles": to_list_array(shingles[order], counts),
                "fingerprints": to_list_array(
                    pa.array(list(sets), pa.binary()), metadata_lengths
                ),
                "sizes": to_list_array(sizes, metadata_lengths),
            }
        )


def _rank_bucket(
    parcels: pa.Table, buckets: int, crowded: np.ndarray, hot_frequencies: np.ndarray
) -> pa.Table:
    """Filter one bucket's blocks to their shared shingles and replace each shingle with its token."""
    shingles = _flatten_column(parcels, "shingles").to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_duplicate = shingles[1:] == shingles[:-1]
    is_shared = (
        np.append(is_duplicate, False)
        | np.append(False, is_duplicate)
        | _isin_sorted(shingles, crowded)
    )
    distinct_shingles, set_counts = np.unique(shingles[is_shared], return_counts=True)

    shingle_ids = (
        len(crowded)
        + np.arange(len(distinct_shingles)) * buckets
        + parcels["bucket"][0].as_py()
    )
    frequencies = set_counts.copy()
    is_hot = _isin_sorted(distinct_shingles, crowded)
    shingle_ids[is_hot] = np.searchsorted(crowded, distinct_shingles[is_hot])
    frequencies[is_hot] = hot_frequencies[shingle_ids[is_hot]]
    tokens = np.zeros(len(shingles), np.int64)
    tokens[order[is_shared]] = np.repeat(
        (2 * np.log2(frequencies)).astype(np.int64) << 56 | shingle_ids, set_counts
    )

    shared_indices = np.flatnonzero(tokens)
    counts = np.diff(
        np.searchsorted(
            shared_indices,
            counts_to_offsets(pc.list_value_length(parcels["shingles"]).to_numpy()),
        )
    )
    set_indices = _flatten_column(parcels, "owners").take(shared_indices)
    updated_columns = {
        "owners": to_list_array(set_indices, counts),
        "shingles": to_list_array(tokens[shared_indices], counts),
    }
    has_data = (counts > 0) | (pc.list_value_length(parcels["sizes"]).to_numpy() > 0)
    return pa.table(
        {
            name: updated_columns.get(name, parcels[name])
            for name in parcels.column_names
        }
    ).filter(has_data)


def _assemble_sets(parcels: pa.Table) -> pa.Table:
    """Reassemble one chunk's sets from its ranked blocks, keeping those with at least one shared shingle."""
    set_indices, tokens, sizes = (
        _flatten_column(parcels, name).to_numpy()
        for name in ("owners", "shingles", "sizes")
    )
    counts = np.bincount(set_indices, minlength=len(sizes))
    token_lists = to_list_array(tokens[np.lexsort([tokens, set_indices])], counts)
    sets = pa.table(
        {
            "fingerprint": _flatten_column(parcels, "fingerprints"),
            "size": sizes.astype(np.int64),
            "tokens": token_lists,
        }
    )
    return sets.filter(counts > 0)
