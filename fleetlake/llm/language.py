"""Language identification using rank-order n-gram profiles.

A profile ranks the most frequent character n-grams (of length one to three). Each document is
assigned the language whose profile is closest to its own. See Cavnar and Trenkle, "N-Gram-Based
Text Categorization" (1994).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import sanitize_utf8, settle
from fleetlake.llm.words import iter_chunks, iter_slices

UNDETERMINED = "und"
MIN_FIT = 0.4

_BLANK, _LETTER_BITS = ord(" "), 21


class RankTable(NamedTuple):
    """N-gram rank lookup: ``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1 if absent."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    language_size: int
    document_size: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each text."""
        predictions = []
        for row_slice in iter_slices(texts):
            normalized = _normalize_letters(texts[row_slice])
            has_letter = pc.match_substring_regex(normalized, r"\pL").to_pylist()
            predictions += [
                (
                    self._nearest(text)
                    if is_classifiable and self.languages
                    else (UNDETERMINED, 0.0)
                )
                for text, is_classifiable in zip(normalized.to_pylist(), has_letter)
            ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    def _nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.document_size]]
        ngram_indices = np.searchsorted(self.ngrams, profile)
        ranks = self.ranks[
            np.where(
                self.ngrams.take(ngram_indices, mode="clip") == profile,
                ngram_indices,
                0,
            )
        ]
        out_of_place = np.where(
            ranks < 0,
            self.language_size,
            np.abs(ranks - np.arange(len(profile))[:, None]),
        )
        distances = out_of_place.sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.language_size
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language profiles. ``coverage`` is the fraction of each language's n-gram occurrences in its profile."""

    table: RankTable
    coverage: dict[str, float]

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        language_size: int = 1000,
        document_size: int = 300,
        max_languages: int = 300,
    ) -> "LanguageProfiles":
        """Build a profile of each language's most frequent n-grams from all of ``examples`` (``text``, ``lang``).

        Rows with a null in either column are ignored; duplicate rows are counted every time.
        Frequency ties are broken by n-gram length, then by code point. Raises ``ValueError`` if
        there are more than ``max_languages`` languages, which bounds the size of the profiles.
        """
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
        counts = settle(
            examples.dropna(subset=["lang", "text"])
            .select(sanitize_utf8("lang"), sanitize_utf8("text"))
            .mapInArrow(_count_by_language, "lang string, ngram long, count long")
            .groupBy("lang", "ngram")
            .agg(F.sum("count").alias("count"))
        )
        ranked = counts.withColumn("rank", F.row_number().over(frequency_window)).where(
            F.col("rank") <= language_size
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        top_ngrams = (
            ranked.join(totals, "lang")
            .limit(max_languages * language_size + 1)
            .toArrow()
            .sort_by("rank")
        )
        languages, language_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > max_languages:
            raise ValueError(f"The examples name more than {max_languages} languages")
        # N-gram 0 never occurs in a text, so its row is the sentinel for out-of-vocabulary n-grams.
        ngrams, ngram_indices = np.unique(
            np.append(top_ngrams["ngram"].to_numpy(), 0), return_inverse=True
        )
        ranks = np.full(
            (len(ngrams), len(languages)), -1, np.min_scalar_type(-language_size)
        )
        ranks[ngram_indices[:-1], language_indices] = top_ngrams["rank"].to_numpy() - 1
        table = RankTable(
            tuple(languages),
            ngrams,
            ranks,
            language_size,
            min(document_size, language_size),
        )
        coverage = np.bincount(
            language_indices,
            top_ngrams["count"].to_numpy() / top_ngrams["total"].to_numpy(),
        )
        return cls(table, dict(zip(languages, coverage.tolist())))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` from 0 to 1 for each row.

        The score is 1 minus the out-of-place distance normalized by its maximum. Texts are never
        truncated. The result is ``und`` with score 0 if the text is null or has no letters, or if
        no language was learned. Ties are broken by language name. Duplicate rows are preserved,
        other columns are ignored, and empty input gives empty output.
        """
        return docs.select("doc_id", self._prediction().alias("found")).select(
            "doc_id", "found.*"
        )

    def accepted(
        self, docs: DataFrame, min_fit: float = MIN_FIT, languages: tuple[str, ...] = ()
    ) -> DataFrame:
        """Filter to rows that match a learned language (one of ``languages``, if given), keeping all columns.

        A text matches if it scores at least ``min_fit`` times its language's coverage. The threshold
        is scaled because languages with large alphabets score consistently lower. Gibberish and
        unrelated languages fall below it. If no language was learned, only texts without letters
        are rejected.
        """
        if not self.coverage:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        prediction = self._prediction()
        coverage = F.map_from_arrays(
            F.lit(list(self.coverage)), F.lit(list(self.coverage.values()))
        )
        meets_threshold = (
            prediction["score"] >= min_fit * coverage[prediction["lang_pred"]]
        )
        return docs.where(
            meets_threshold
            & prediction["lang_pred"].isin(*(languages or self.coverage))
        )

    def _prediction(self) -> Column:
        table = self.table
        return F.arrow_udf(
            lambda texts: table.predict(texts), "lang_pred string, score double"
        )(sanitize_utf8("text"))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a lowercase text and their counts.

    Each n-gram's code points are packed into one integer. The text is padded with a space at both
    ends, and each run of ASCII characters other than a-z is collapsed to a single space.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_letter = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_letter, code_points, _BLANK)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    code_points = np.append(code_points, [0, 0]).astype(np.int64)
    trigrams = (
        code_points[:-2] << _LETTER_BITS | code_points[1:-1]
    ) << _LETTER_BITS | code_points[2:]
    # Only the trigrams need sorting: each shorter n-gram is the prefix of a contiguous run of longer ones.
    levels = [np.unique(trigrams, return_counts=True)]
    for _ in range(2):
        prefixes = levels[0][0] >> _LETTER_BITS
        counts = levels[0][1]
        run_starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        levels.insert(0, (prefixes[run_starts], np.add.reduceat(counts, run_starts)))
    ngrams, counts = map(np.concatenate, zip(*levels))
    is_valid = (ngrams % (1 << _LETTER_BITS) != 0) & (ngrams != _BLANK)
    return ngrams[is_valid], counts[is_valid]


def _normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters and combining marks with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7f]", " ")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        normalized = _normalize_letters(chunk["text"])
        for language in chunk["lang"].unique().cast(pa.string()):
            ngrams, counts = count_ngrams(
                " ".join(
                    normalized.filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts,
                }
            )
