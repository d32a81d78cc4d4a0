"""Vectorized word tokenization and hashing for the operators' Arrow tasks, a few megabytes of text at a time."""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_LONG_WORD_BYTES = 64
# Matches a non-ASCII, non-word character, or captures a character from a script written without spaces.
_NON_ASCII_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, using the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_skipgrams(hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram at each word, given ascending relative ``positions``. The end of the input is zero-padded."""
    padded = np.concatenate([hashes, np.zeros(positions[-1], np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for position, factor in zip(
        positions,
        mix_bits(np.array(positions, np.uint64) + np.uint64(1)) | np.uint64(1),
    ):
        combined += padded[position : position + len(hashes)] * factor
    return mix_bits(combined)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array from flat ``values``, where ``counts`` gives the length of each row."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def iter_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of roughly ``chunk_bytes`` bytes each. Individual texts are never split."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-task memory usage."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]`` up to ``offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace, as ``WORD_PATTERN`` does, and lowercase A-Z. A null text has no words."""
        return cls._split(texts, string.whitespace)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
        spaced_texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_BREAK_PATTERN, r" \1 "
        )
        return cls._split(
            spaced_texts,
            "".join(char for char in map(chr, range(128)) if not char.isalnum()),
        )

    @classmethod
    def _split(cls, texts: pa.Array, separators: str) -> "Words":
        from_chars = separators + string.ascii_uppercase
        to_chars = " " * len(separators) + string.ascii_lowercase
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(
            bytes.maketrans(from_chars.encode(), to_chars.encode())
        )
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, counts_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = mix_bits(
            mix_bits(lengths.astype(np.uint64))
            ^ (uint64_view[self.starts] & masks[np.minimum(lengths, 8)])
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending_indices] + offset]
                & masks[np.minimum(lengths[pending_indices] - offset, 8)]
            )
            hashes[pending_indices] = mix_bits(hashes[pending_indices] ^ block)
            pending_indices = pending_indices[lengths[pending_indices] > offset + 8]
        for word_idx in pending_indices:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded word hashes and the start offset of each text.

        Each text is surrounded by ``padding`` zeros so that no window spans two texts.
        """
        shifts = padding * np.arange(1, len(self.offsets))
        padded = np.zeros(len(self.starts) + padding * len(self.offsets), np.uint64)
        padded[np.arange(len(self.starts)) + np.repeat(shifts, self.counts)] = (
            self.hashes()
        )
        return padded, self.offsets[:-1] + shifts
