"""Compression-based toxicity scoring: a window is suspect if the toxic dictionary compresses it better.

Toxic documents are mostly non-toxic text, so dictionaries trained on whole documents differ mainly
by noise. Instead, the toxic dictionary is trained on the windows that distinguish the toxic examples,
and the non-toxic dictionary on the most similar non-toxic windows (hard negatives). All held-out labelled
documents then calibrate the byte savings that flag a window, and the suspect windows that flag a document.

Each window is a single word, since every additional word adds about as much noise as there is signal.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import document_key, sanitize_utf8, sample_texts, settle
from fleetlake.llm.words import (
    Words,
    iter_chunks,
    hash_skipgrams,
    to_list_array,
    iter_slices,
)
from fleetlake.operators.joins import lookup_join

PASSAGE_WINDOWS = 200
THRESHOLDS = range(17)

_COMPRESSION_LEVEL = 7
_MAX_CACHED_WINDOWS = 400_000
_STEM_BYTES = range(4, 11)
# Zstandard leaves very short inputs uncompressed, regardless of the dictionary, unless compressible data follows.
_PADDING = bytes(48)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic dictionaries, the byte savings threshold for a suspect window, and the feature weights."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    weights: tuple[float, ...]

    @staticmethod
    def learn(
        docs_df: DataFrame, labels_df: DataFrame, **size_limits: int
    ) -> "ToxicityModel":
        """Fit a model with ``fit_and_score`` and return it for scoring other documents."""
        return fit_and_score(docs_df, labels_df, **size_limits)[0]

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``suspect_windows`` per row.

        The score is based on the passage with the most suspect windows, so a toxic passage counts
        regardless of its position or the document's length. Null or empty text is scored as having no
        suspect windows. Null ids and duplicate rows are preserved, other columns are ignored,
        and empty input produces empty output.
        """
        return _compute_scores(
            _compute_suspect_counts(docs_df, (self.toxic, self.ordinary)),
            self.threshold,
            self.weights,
        )


def fit_and_score(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 112 << 10,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``docs_df`` (``doc_id``, ``text``) using the 0/1 labels in ``labels_df`` (``doc_id``, ``toxic``).

    Returns the model and its scores for all of ``docs_df``. Calibration and scoring share one compression pass.

    The dictionaries are trained on at most ``sample_rows`` full texts and ``sample_bytes`` per class. The
    threshold and weights are calibrated on the remaining labelled documents, after removing duplicates
    and most near-duplicates. An id with conflicting labels is treated as toxic. Null labels, null ids and
    null or empty texts are excluded from training. Without examples of both classes, every document's
    score is the toxic base rate.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    doc_sizes_df = docs_df.select(
        "doc_id", document_key(), F.octet_length("text").alias("bytes")
    ).where("bytes > 0")
    labelled_df = settle(lookup_join(doc_sizes_df, doc_labels_df, "doc_id", "inner"))
    toxic, nontoxic = (
        _select_training_examples(
            sample_texts(
                docs_df,
                labelled_df.where(F.col("toxic") == label),
                sample_rows,
                sample_bytes,
            ),
            label,
        )
        for label in (True, False)
    )
    dictionaries = _train_dictionaries(
        toxic["text"].combine_chunks(),
        nontoxic["text"].combine_chunks(),
        dictionary_bytes,
    )

    counts_df = settle(_compute_suspect_counts(docs_df, dictionaries))
    train_df = docs_df.sparkSession.createDataFrame(
        pa.concat_tables([toxic, nontoxic]).drop_columns("text")
    )
    labelled_counts_df = lookup_join(
        counts_df.where("has_text"), doc_labels_df, "doc_id", "inner"
    )
    toxic_rate = labelled_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    threshold, weights = _calibrate(
        labelled_counts_df.join(F.broadcast(train_df), train_df.columns, "left_anti"),
        toxic_rate,
    )
    return ToxicityModel(*dictionaries, threshold, weights), _compute_scores(
        counts_df, threshold, weights
    )


def _compute_suspect_counts(
    docs_df: DataFrame, dictionaries: tuple[bytes, bytes]
) -> DataFrame:
    """Count suspect windows per text and threshold: the total (``suspects``) and the maximum in any passage (``peaks``)."""
    schema = "doc_id long, has_text boolean, family long, windows long, suspects array<long>, peaks array<long>"
    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    return texts_df.mapInArrow(
        partial(_count_suspects_in_batches, dictionaries=dictionaries), schema
    )


def _build_features(peak: Column) -> dict[str, Column]:
    """Build the features: an intercept, and the log-scaled count and density of suspect windows in the peak passage."""
    passage_length = F.least(F.col("windows") + 1, F.lit(PASSAGE_WINDOWS))
    return {
        "constant": F.lit(1.0),
        "number": F.log1p(peak),
        "density": F.log1p(100 * peak / passage_length),
    }


def _calibrate(
    holdout_df: DataFrame, toxic_rate: float
) -> tuple[int, tuple[float, ...]]:
    """Fit a logistic regression per threshold and return the threshold and weights with the lowest loss.

    Documents with identical features are aggregated in Spark, so the passage length bounds the rows collected.
    """
    deduplicated_df = holdout_df.groupBy("family", "toxic").agg(
        F.min(F.struct("windows", "peaks")).alias("one")
    )
    peaks_df = deduplicated_df.select(
        "toxic", "one.windows", F.posexplode("one.peaks").alias("threshold", "peak")
    )
    features = _build_features(F.col("peak"))
    group_cols = ["threshold", "toxic", *features]
    group_counts = (
        peaks_df.withColumns(features)
        .groupBy(*group_cols)
        .count()
        .orderBy(*group_cols)
        .toArrow()
    )
    if len(group_counts["toxic"].unique()) < 2:
        return THRESHOLDS[-1], (
            log((toxic_rate + 1e-9) / (1 - toxic_rate + 1e-9)),
            0.0,
            0.0,
        )

    def fit_at_threshold(threshold: int) -> tuple[float, int, tuple[float, ...]]:
        rows = group_counts.filter(pc.field("threshold") == threshold)
        labels = rows["toxic"].to_numpy().astype(int)
        counts = rows["count"].to_numpy()
        class_weights = (
            np.array([1 - toxic_rate, toxic_rate])
            * counts.sum()
            / np.bincount(labels, counts)
        )
        feature_matrix = np.column_stack([rows[name] for name in features])
        loss, weights = _fit_logistic_regression(
            feature_matrix, labels, counts * class_weights[labels]
        )
        return loss, threshold, tuple(weights.tolist())

    return min(map(fit_at_threshold, THRESHOLDS))[1:]


def _compute_scores(
    counts_df: DataFrame, threshold: int, weights: Sequence[float]
) -> DataFrame:
    features = _build_features(F.col("peaks")[threshold]).values()
    score = (
        1
        + F.tanh(
            sum(weight * feature for weight, feature in zip(weights, features)) / 2
        )
    ) / 2
    return counts_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("suspects")[threshold].alias("suspect_windows"),
    )


def _count_suspects_in_batches(
    batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes]
) -> Iterator[pa.RecordBatch]:
    compute_savings = _make_savings_scorer(*dictionaries)
    for chunk in iter_chunks(batches):
        words = Words.normalized(chunk["text"])
        savings = np.fromiter(
            map(compute_savings, words.data.split()), np.int32, len(words.starts)
        )
        doc_indices = np.repeat(np.arange(len(chunk)), words.counts)
        # Leave a one-passage gap between documents so that no passage spans two of them.
        positions = np.arange(len(doc_indices)) + doc_indices * PASSAGE_WINDOWS
        suspect_counts, peaks = np.zeros((2, len(THRESHOLDS), len(chunk)), np.int64)
        for threshold in THRESHOLDS:
            is_suspect = savings >= threshold
            savings = savings[is_suspect]
            doc_indices = doc_indices[is_suspect]
            positions = positions[is_suspect]
            suspect_counts[threshold] = np.bincount(doc_indices, minlength=len(chunk))
            passage_counts = np.searchsorted(
                positions, positions + PASSAGE_WINDOWS
            ) - np.arange(len(positions))
            np.maximum.at(peaks[threshold], doc_indices, passage_counts)
        list_lengths = np.full(len(chunk), len(THRESHOLDS))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "has_text": pc.not_equal(chunk["text"], ""),
                "family": _compute_minhashes(words),
                "windows": words.counts,
                "suspects": to_list_array(suspect_counts.T.ravel(), list_lengths),
                "peaks": to_list_array(peaks.T.ravel(), list_lengths),
            }
        )


def _encode_window(word: bytes) -> bytes:
    """Interleave a word's bytes with a running checksum so that it matches other words only on a shared prefix."""
    window = bytearray(2 * len(word) + 2)
    window[::2] = word + b" "
    window[1::2] = [total & 255 for total in accumulate(window[::2])]
    return bytes(window)


def _make_savings_scorer(
    toxic_dictionary: bytes, nontoxic_dictionary: bytes
) -> Callable[[bytes], int]:
    """Return a function that computes the bytes the toxic dictionary saves over the non-toxic one on a word's window."""
    compress_toxic, compress_nontoxic = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (toxic_dictionary, nontoxic_dictionary)
    )

    @lru_cache(_MAX_CACHED_WINDOWS)
    def compute_savings(word: bytes) -> int:
        window = _encode_window(word) + _PADDING
        return len(compress_nontoxic(window)) - len(compress_toxic(window))

    return compute_savings


def _tokenize_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    for row_slice in iter_slices(texts):
        words = Words.normalized(texts[row_slice])
        tokens = words.data.split()
        yield from (
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        )


def _compute_minhashes(words: Words) -> np.ndarray:
    """Return each text's minimum shingle hash, which is shared by its duplicates and most near-duplicates."""
    hashes, starts = words.padded_hashes(5)
    shingles = np.where(
        hashes != 0, hash_skipgrams(hashes, range(5)), np.iinfo(np.uint64).max
    )
    return np.minimum.reduceat(shingles, starts).view(np.int64)


def _select_training_examples(sample: pa.Array, is_toxic: bool) -> pa.Table:
    """Deduplicate texts by MinHash (``family``), so words in heavily duplicated texts do not appear discriminative.

    Every fourth MinHash group is held out, so that even small samples leave some data for calibration.
    """
    texts = sample.sort()
    minhashes, first_indices = np.unique(
        _compute_minhashes(Words.normalized(texts)), return_index=True
    )
    examples = pa.table(
        {
            "family": minhashes,
            "toxic": np.full(len(first_indices), is_toxic),
            "text": texts.take(first_indices),
        }
    )
    return examples.take(np.flatnonzero(np.arange(len(examples)) % 4))


def _train_dictionaries(
    toxic_texts: pa.Array, nontoxic_texts: pa.Array, dictionary_bytes: int
) -> tuple[bytes, bytes]:
    toxic_counts, nontoxic_counts = (
        Counter(
            word for words in _tokenize_texts(texts) for word in dict.fromkeys(words)
        )
        for texts in (toxic_texts, nontoxic_texts)
    )
    toxic_dictionary = _train_dictionary(
        _find_discriminative_words(toxic_counts, nontoxic_counts), dictionary_bytes
    )
    compute_savings = _make_savings_scorer(toxic_dictionary, b"")
    hard_negatives = sorted(
        nontoxic_counts,
        key=lambda word: (compute_savings(word), nontoxic_counts[word]),
        reverse=True,
    )
    return toxic_dictionary, _train_dictionary(hard_negatives, dictionary_bytes)


def _find_discriminative_words(
    toxic_counts: Counter, nontoxic_counts: Counter
) -> list[bytes]:
    """Return the words in toxic examples that have a prefix significantly rarer in non-toxic examples."""

    def get_stems(word: bytes) -> set[bytes]:
        return {(word + b" ")[:length] for length in _STEM_BYTES}

    toxic_stems = Counter(
        stem for word in toxic_counts.elements() for stem in get_stems(word)
    )
    nontoxic_stems = Counter(
        stem
        for word in nontoxic_counts.elements()
        for stem in get_stems(word)
        if stem in toxic_stems
    )
    toxic_prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + nontoxic_counts.total() + 2
    )

    def is_discriminative(stem: bytes) -> bool:
        n_toxic = toxic_stems[stem]
        n_nontoxic = nontoxic_stems[stem]
        if n_toxic / toxic_prior < 20 * n_nontoxic / (1 - toxic_prior):
            return False
        return n_toxic * log(n_toxic / (n_toxic + n_nontoxic) / toxic_prior) >= log(
            len(toxic_stems)
        )

    return [
        word
        for word, _ in toxic_counts.most_common()
        if any(map(is_discriminative, get_stems(word)))
    ]


def _train_dictionary(words: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a dictionary on as many leading words as fit, falling back to the raw samples if there are too few."""
    n_samples = sum(
        total <= dictionary_bytes
        for total in accumulate(2 * len(word) + 10 for word in words)
    )
    samples = [_encode_window(word) + _PADDING[:8] for word in words[:n_samples]]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes,
            samples,
            k=64,
            d=6,
            level=_COMPRESSION_LEVEL,
            split_point=1.0,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression using Newton's method with light L2 regularization, and return its loss and weights.

    In small samples, suspect windows can get a negative weight by chance. Such features are dropped and the model is refit.
    """
    weights = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(30):
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (sample_weights * (scores - labels)) + ridge @ weights
        )
    if weights[1:].min() < 0:
        return _fit_logistic_regression(
            features * (np.arange(len(weights)) != 1 + weights[1:].argmin()),
            labels,
            sample_weights,
        )
    return (
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights,
    )
