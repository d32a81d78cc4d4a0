"""Test the corpus pipeline end to end, from documents to stored token IDs."""

from itertools import accumulate

import pytest

import corpus_pipeline
from fleetlake.llm.token_store import TokenStore
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import replace_words, prose, with_clashing_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

LETTERS = "aeilmnrst"
BENCHMARK_ITEM = prose("item", 30, LETTERS)


def write_corpus(spark, folder, rows) -> str:
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    with_clashing_columns(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [(i, prose(i, 100, LETTERS), "aa", "abc"[i % 3]) for i in range(60)]
    clean += [
        (None, prose("no id", 100, LETTERS), None, None),
        (60, prose("long", 100_000, LETTERS), "aa", "a"),
    ]
    unknown_language = [
        (70, None, "aa", "a"),
        (71, "", "aa", "a"),
        (72, "123 456", "aa", "a"),
        (73, "αβγ δεζ", None, "a"),
    ]
    duplicates = [
        clean[0],
        (80, clean[1][1], "aa", "b"),
        (81, replace_words(clean[2][1], [50]), "aa", "b"),
    ]
    contaminated = [
        (
            90,
            f"{prose('leak', 100, LETTERS)} {replace_words(BENCHMARK_ITEM, [7, 19])}",
            "aa",
            "c",
        )
    ]
    folder = write_corpus(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, results[-1], folder).write.parquet(f"{folder}/{name}")
        results.append(spark.read.parquet(f"{folder}/{name}"))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    for result, expected in zip(
        results[1:], [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert_same_rows(
            collect_rows(result.select("doc_id", "text", "lang", "source")), expected
        )

    files = sorted(str(path) for path in (tmp_path / "mixing").glob("*.parquet"))
    mixed_ids = [
        doc_id
        for path in files
        for (doc_id,) in collect_rows(spark.read.parquet(path).select("doc_id"))
    ]
    assert len(mixed_ids) > len(set(mixed_ids)) and set(mixed_ids) == {
        row[0] for row in clean
    }
    exported_rows = collect_rows(results[-1].orderBy("start"))
    doc_ids, starts, counts, _ = map(list, zip(*exported_rows))
    assert doc_ids == mixed_ids and starts == list(accumulate(counts[:-1], initial=0))

    assert (
        collect_rows(
            corpus_pipeline.run(spark, folder, f"{folder}/store").orderBy("start")
        )
        == exported_rows
    )
    assert TokenStore(spark, f"{folder}/store").index().count() == len(exported_rows)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
