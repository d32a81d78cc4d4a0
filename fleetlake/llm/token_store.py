"""On-disk storage for token ids, compressed per document with a shared dictionary.

Short documents compress poorly on their own, so the dictionary supplies the patterns common to
all documents. Each document can be read independently. A store is a folder containing:

- ``shards/``: files of little-endian unsigned token ids, with one zstandard frame per document;
- ``index/``: a Parquet table of ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``offset`` and ``length``;
- ``dictionary``: the zstandard dictionary;
- ``store.json``: the token id dtype and SHA-256 checksums of the dictionary and tokenizer. Written last.
"""

import hashlib
import json
import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.frames import (
    document_key,
    sanitize_utf8,
    sample_texts,
    settle,
    compute_partition_offsets,
)
from fleetlake.llm.shards import SHARD_BYTES, ShardWriter, locate
from fleetlake.llm.words import CHUNK_BYTES, Words, iter_chunks, counts_to_offsets
from fleetlake.session import shuffle_partitions
from fleetlake.sources.files import Folder

MAX_CACHED_WORDS = 1_300_000

_BINARY_TYPE = pa.large_binary()
_MAX_CACHED_WORD_BYTES = 40
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
# Matches a UTF-8 run of the letters above or A-Z, with an optional trailing period or comma.
_PLAIN_WORD_PATTERN = re.compile(rb"((?:[A-Za-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++)([.,]?)")
_PROBE_TEXT = f"{_LOWERCASE_LETTERS} It's  A\tTest, Café. OK\n\nof 12 34 .\r\n' s \u0301e \x0bÉté\x0c(x) ; y ".encode()


class WordCache:
    """Token id cache for short words, backed by flat arrays that use far less memory than Python objects.

    Lookups compare the full word to guard against hash collisions. The cache is cleared once it holds ``max_words``.
    """

    def __init__(self, max_words: int = MAX_CACHED_WORDS):
        self._max_words = max_words
        self._clear()

    def find(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, or null on a cache miss."""
        if not len(self._words):
            return pa.nulls(len(words), _BINARY_TYPE)
        indices = self._places.take(
            np.searchsorted(self._hashes, self._hash(words)), mode="clip"
        )
        return pc.if_else(
            pc.equal(self._words.take(indices), words), self._ids.take(indices), None
        )

    def add(self, words: pa.Array, token_ids: pa.Array) -> None:
        """Cache the token ids for ``words``, which must be distinct and not already cached."""
        if len(self._words) >= self._max_words:
            self._clear()
        hashes = self._hash(words)
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        insert_positions = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[cacheable])
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + np.arange(len(cacheable))
        )
        self._words = pa.concat_arrays(
            [self._words, words.take(cacheable)], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays(
            [self._ids, token_ids.take(cacheable)], pa.system_memory_pool()
        )

    def _clear(self) -> None:
        self._hashes = self._places = np.zeros(0, np.uint32)
        self._words = self._ids = pa.array([], _BINARY_TYPE)

    @staticmethod
    def _hash(words: pa.Array) -> np.ndarray:
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        (data,) = _concat_by_offsets(words, [0, len(words)])
        return (
            Words(data + bytes(8), offsets[:-1], offsets[1:], np.array([0, len(words)]))
            .hashes()
            .astype(np.uint32)
        )


class Encoder:
    """Encodes text as packed token ids, with a per-word cache.

    Text is encoded word by word only if a probe confirms that the tokenizer drops whitespace,
    ignores case and splits letters from punctuation. Otherwise, whole texts go to the tokenizer.
    Most uncached words contain only letters. These go directly to the tokenizer's model, using
    precomputed normalization and pre-tokenization for each letter, which takes a quarter of the time.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._spelling = {
            ord(letter): self._spell(letter) for letter in _LOWERCASE_LETTERS
        }
        self._model = self._tokenizer.model
        self._cache = WordCache()
        self._marks = {
            punctuation: self._ids(punctuation) for punctuation in (b"", b".", b",")
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_matches = self._ids(_PROBE_TEXT) == b"".join(
            self._new_ids(_PROBE_TEXT.split())
        )
        self._by_word = probe_matches and all(
            re.fullmatch(r"[<\[]\S*", content) for content in added_tokens
        )

    def encode(self, text: str | None) -> bytes:
        """Return the token ids of the full text followed by the end id. Null is treated as empty."""
        return self.encode_all(pa.array([text], pa.large_string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as :meth:`encode` does, but with batched word lookups, which is much faster."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            return [
                self._ids(text) + self._end
                for text in texts.cast(_BINARY_TYPE).to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.cast(_BINARY_TYPE).dictionary_encode()
        ids = self._cache.find(words.dictionary)
        if ids.null_count:
            uncached_words = words.dictionary.filter(ids.is_null())
            new_ids = pa.array(
                self._new_ids(uncached_words.to_numpy(zero_copy_only=False)),
                _BINARY_TYPE,
            )
            self._cache.add(uncached_words, new_ids)
            ids = pc.replace_with_mask(ids, ids.is_null(), new_ids)
        return [
            encoded + self._end
            for encoded in _concat_by_offsets(
                ids.take(words.indices), word_lists.offsets
            )
        ]

    def _new_ids(self, words: Sequence[bytes]) -> list[bytes]:
        parts = [
            match and (match[1].lower(), match[2])
            for match in map(_PLAIN_WORD_PATTERN.fullmatch, words)
        ]
        stems = list({part[0] for part in parts if part})
        cached_ids = self._cache.find(pa.array(stems, _BINARY_TYPE)).to_numpy(
            zero_copy_only=False
        )
        ids = {
            stem: cached or self._letter_ids(stem)
            for stem, cached in zip(stems, cached_ids)
        }
        return [
            ids[part[0]] + self._marks[part[1]] if part else self._ids(word)
            for word, part in zip(words, parts)
        ]

    def _letter_ids(self, letters: bytes) -> bytes:
        tokens = self._model.tokenize(letters.decode().translate(self._spelling))
        return np.array([token.id for token in tokens], self.id_type).tobytes()

    def _spell(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _ids(self, text: bytes) -> bytes:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            self.id_type,
        ).tobytes()


def _concat_by_offsets(values: pa.Array, offsets: Sequence[int]) -> list[bytes]:
    """Concatenate the values between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, values), pa.scalar(b"", _BINARY_TYPE)
    ).to_pylist()


def file_order() -> list[Column]:
    """Return sort keys that preserve the row order of the source files, e.g. for a stored curriculum."""
    return [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


class TokenStore:
    """Reads and writes a token store at the given path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str,
        end_id: int,
        order_by: Sequence[Column] = (),
        sample_rows: int = 4_000,
        sample_bytes: int = 4 << 20,
        dictionary_bytes: int = 64 << 10,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenStore":
        """Tokenize each row of ``docs_df`` (``doc_id``, ``text``), append ``end_id``, and write sorted by ``order_by``.

        The default order is ascending ``doc_id``, nulls last, with ties broken by a hash of the text.
        Null or empty text encodes to just the end id, and text is never truncated.
        Duplicate rows are preserved, other columns are ignored, and empty input produces
        an empty store. The dictionary is trained on at most ``sample_rows`` documents and
        ``sample_bytes`` of text; it is empty if there are too few samples. The folder must be new or empty.
        """
        if self._folder.names("*"):
            raise FileExistsError(f"{self._folder.path} is not empty")
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        encoder = Encoder(definition, end_id)
        candidates_df = docs_df.select(
            document_key(), F.octet_length("text").alias("bytes")
        )
        sample = sample_texts(docs_df, candidates_df, sample_rows, sample_bytes)
        dictionary = _train_dictionary(encoder.encode_all(sample), dictionary_bytes)

        order_by = order_by or [
            F.isnull("doc_id"),
            F.col("doc_id"),
            F.xxhash64("text"),
            F.spark_partition_id(),
        ]
        sort_keys = {f"rank_{i}": column for i, column in enumerate(order_by)}
        keyed_df = docs_df.select(
            F.col("doc_id").cast("long"),
            "text",
            *(key.alias(name) for name, key in sort_keys.items()),
        )
        shared = self._spark.sparkContext.broadcast(
            {"definition": definition, "dictionary": dictionary}
        )
        write_partition = partial(
            _write_shards,
            shared=shared,
            end_id=end_id,
            folder=self._shards,
            shard_bytes=shard_bytes,
        )
        written_df = settle(
            keyed_df.repartitionByRange(shuffle_partitions(self._spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", sanitize_utf8("text"))
            .mapInArrow(
                write_partition,
                "doc_id long, _range int, n_tokens long, shard string, offset long, length long, at long",
            )
        )
        index_df = written_df.join(
            compute_partition_offsets(written_df, {"base": F.col("n_tokens")}), "_range"
        )
        index_df = index_df.withColumn("start", F.col("base") + F.col("at"))
        index_df.select(
            "doc_id", "start", "n_tokens", "shard", "offset", "length"
        ).write.parquet(self._index)

        fs, path = locate(f"{self._folder.uri}/dictionary")
        with fs.open_output_stream(path) as stream:
            stream.write(dictionary)
        checksums = {
            "dictionary_sha256": _sha256(dictionary),
            "tokenizer_sha256": _sha256(definition.encode()),
        }
        self._folder.write_text(
            "store.json",
            json.dumps({"id_type": encoder.id_type, "end_id": end_id, **checksums}),
        )
        return self

    def index(self) -> DataFrame:
        """Return each document's location. ``start`` is the total token count of all preceding documents."""
        return self._spark.read.parquet(self._index)

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for all documents, or for the given rows of ``index``.

        ``ids`` holds little-endian unsigned 32-bit integers. Only the requested documents' bytes are
        read. A dictionary checksum mismatch or a corrupt frame raises an error.
        """
        metadata = json.loads(self._folder.read_text("store.json"))
        fs, path = locate(f"{self._folder.uri}/dictionary")
        with fs.open_input_stream(path) as stream:
            dictionary = stream.read()
        if _sha256(dictionary) != metadata["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary of {self._folder.path} is not the one that it was written with"
            )
        read_partition = partial(
            _read_documents,
            folder=self._shards,
            dictionary=dictionary,
            id_type=metadata["id_type"],
        )
        return (
            (self.index() if index_df is None else index_df)
            .repartitionByRange(shuffle_partitions(self._spark), "start")
            .sortWithinPartitions("start")
            .mapInArrow(read_partition, "doc_id long, start long, ids binary")
        )

    @property
    def _shards(self) -> str:
        return f"{self._folder.uri}/shards"

    @property
    def _index(self) -> str:
        return f"{self._folder.path}/index"


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _train_dictionary(samples: list[bytes], dictionary_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    folder: str,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"], end_id)
    encoder = shared.value["encoder"]
    # Release memory that the allocators still hold from this worker's earlier tasks.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    dictionary = zstandard.ZstdCompressionDict(shared.value["dictionary"])
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, write_dict_id=False
    )
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    token_offset = 0
    with ShardWriter(folder, ".zst", shard_bytes) as writer:
        for chunk in iter_chunks(batches):
            encoded_docs = encoder.encode_all(chunk["text"])
            frames = [compressor.compress(ids) for ids in encoded_docs]
            shards, offsets = zip(*map(writer.append, frames))
            token_counts = (
                np.array([len(ids) for ids in encoded_docs])
                // np.dtype(encoder.id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "_range": pa.repeat(partition_id, len(frames)),
                    "n_tokens": token_counts,
                    "shard": list(shards),
                    "offset": list(offsets),
                    "length": [len(frame) for frame in frames],
                    "at": token_offset + np.cumsum(token_counts) - token_counts,
                }
            )
            token_offset += token_counts.sum()


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    fs, path = locate(folder)
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for entries in (run for batch in batches for run in _split_contiguous_runs(batch)):
        offsets, lengths = entries["offset"].to_numpy(), entries["length"].to_numpy()
        with fs.open_input_file(f"{path}/{entries['shard'][0]}") as shard:
            data = memoryview(shard.read_at(lengths.sum(), offsets[0]))
        frames = (
            data[offset : offset + length]
            for offset, length in zip(offsets - offsets[0], lengths)
        )
        ids = [
            np.frombuffer(decompressor.decompress(frame), id_type)
            .astype("<u4")
            .tobytes()
            for frame in frames
        ]
        yield pa.record_batch(
            {"doc_id": entries["doc_id"], "start": entries["start"], "ids": ids}
        )


def _split_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into contiguous runs within a shard, so each can be fetched in one bounded read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    shard_ids = entries["shard"].dictionary_encode().indices.to_numpy()
    continues_run = (
        (np.diff(shard_ids) == 0)
        & (np.diff(offsets) == lengths[:-1])
        & (np.diff(offsets // CHUNK_BYTES) == 0)
    )
    boundaries = [0, *(np.flatnonzero(~continues_run) + 1).tolist(), len(entries)]
    return (
        entries[start:end]
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )
