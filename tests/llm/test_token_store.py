"""Test write/read round trips through the token store."""

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fleetlake.llm import jobs
from fleetlake.llm.frames import settle
from fleetlake.llm.token_store import Encoder, TokenStore, WordCache
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns, make_documents

pytestmark = pytest.mark.usefixtures("side_by_side")

TOKENIZERS = [jobs.TOKENIZER, "byte_bpe_50k.json"]


def tokenizer_file(name: str = jobs.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = jobs.TOKENIZER, end_id: int = 1
) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_per_word_encoding_matches_full_text_encoding(name):
    symbols = [
        *"aB'st1.,é\u0301ΣΑİß字😀\0\x1c\x85\xa0 \t\n\x0b\r   ",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [prose(i, i % 9, symbols) for i in range(2_000)]
    texts += [prose(i, 5, "aeTHnßàçéñöøÿÉ.,") for i in range(2_000)]
    encoder = Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), end_id=70_000
    )
    assert [encoder.encode(text) for text in texts] == reference_token_ids(
        texts, name, 70_000
    )
    assert encoder.encode_all(pa.array([None, *texts])[:3_000]) == reference_token_ids(
        [None, *texts][:3_000], name, 70_000
    )


def test_word_cache_resets_when_full_and_skips_long_words():
    cache = WordCache(2)
    words = pa.array([b"", b"a", b"a\0", b"b" * 41], pa.large_binary())
    cache.add(words[:2], words[1:3])
    assert cache.find(words).to_pylist() == [b"a", b"a\0", None, None]
    cache.add(words[2:], words[:2])
    assert cache.find(words).to_pylist() == [None, None, b"", None]


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = session.conf.get(config_key)
    texts = session.range(0, 2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert (
        max(collect_rows(settle(sizes))) < (5 << 20,)
        and session.conf.get(config_key) == original_limit
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name):
    rows = [(-1, None), (0, ""), (1, "same"), (1, "same"), (2, prose("long", 100_000))]
    rows += [*((i, prose(i)) for i in range(3, 200)), (None, "last")]
    docs = with_clashing_columns(make_documents(spark, reversed(rows)))
    store = TokenStore(spark, f"{tmp_path}/a store").write(
        docs, tokenizer_file(name), 1, shard_bytes=10_000
    )
    ids = reference_token_ids([text for _, text in rows], name)
    starts = accumulate((len(token_bytes) // 4 for token_bytes in ids), initial=0)
    assert collect_rows(store.read().orderBy("start")) == list(
        zip((doc_id for doc_id, _ in rows), starts, ids)
    )
    assert len(list(Path(tmp_path, "a store/shards").iterdir())) > 6
    subset = store.read(store.index().where("doc_id IN (7, 8, 150)"))
    assert collect_by_key(subset, "doc_id", "ids") == {
        doc_id: ids[doc_id + 2] for doc_id in (7, 8, 150)
    }


def test_document_is_readable_without_spark_and_dictionary_improves_compression(
    spark, tmp_path
):
    texts = [f"{prose(i, 3)} {prose(i % 7, 30)}" for i in range(500)]
    index = (
        TokenStore(spark, str(tmp_path))
        .write(documents(spark, texts), tokenizer_file(), 1)
        .index()
    )
    shard, offset, length = collect_by_key(
        index, "doc_id", "shard", "offset", "length"
    )[123]
    dictionary = zstandard.ZstdCompressionDict((tmp_path / "dictionary").read_bytes())
    frame = (tmp_path / "shards" / shard).read_bytes()[offset : offset + length]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    id_type = json.loads((tmp_path / "store.json").read_text())["id_type"]
    assert (
        np.frombuffer(decompressed, id_type).astype("<u4").tobytes()
        == reference_token_ids(texts)[123]
    )
    assert length < len(zstandard.compress(decompressed)) / 2


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, map(prose, range(50)))
    store = TokenStore(spark, str(tmp_path)).write(docs, tokenizer_file(), 1)
    with pytest.raises(FileExistsError):
        store.write(docs, tokenizer_file(), 1)
    # Corrupt the files deliberately. The first write simulates an orphaned shard left by a failed task.
    shard = next((tmp_path / "shards").iterdir())
    (tmp_path / "shards" / "part-000000-0000-lost.zst").write_bytes(b"unfinished")
    assert len(store.read().collect()) == 50
    shard.write_bytes(shard.read_bytes()[:-20] + bytes(20))
    with pytest.raises(Exception, match="decompression error"):
        store.read().collect()
    (tmp_path / "dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_handles_empty_input(spark, tmp_path):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(documents(spark, []), tokenizer_file(), 1)
        .read()
        .count()
        == 0
    )


def test_job_matches_reference_offsets_counts_and_checksums(spark, medium_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                jobs.read_table(spark, medium_dir, "documents").select("doc_id", "text")
            )
        )
    )
    ids = reference_token_ids(texts)
    counts = [len(token_bytes) // 4 for token_bytes in ids]
    expected = list(
        zip(doc_ids, accumulate(counts, initial=0), counts, map(zlib.crc32, ids))
    )
    assert sorted(collect_rows(jobs.token_export(spark, medium_dir))) == expected
