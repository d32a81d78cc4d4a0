"""Test detection of injected benchmark passages, with and without word substitutions."""

import re
from itertools import combinations

import pytest

from fleetlake.llm import jobs
from fleetlake.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    with_clashing_columns,
    make_documents,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_ITEM = prose("item", 40)


def benchmark_table(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def embed_passage(passage: str, seed: object = 0) -> str:
    return f"{prose((seed, 'before'), 20)} {passage} {prose((seed, 'after'), 20)}"


def test_detects_13_gram_with_up_to_two_substitutions(spark):
    window = " ".join(BENCHMARK_ITEM.split()[10:23])
    substitutions = [
        positions for count in (0, 1, 2) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        (
            embed_passage(replace_words(window, positions), positions)
            for positions in substitutions
        ),
    )
    actual = collect_by_key(
        flag_contaminated(docs, benchmark_table(spark, [(7, BENCHMARK_ITEM)])),
        "doc_id",
        "item_id",
        "matched_words",
    )
    assert actual == {
        i: (7, 13 - len(positions)) for i, positions in enumerate(substitutions)
    }


def test_finds_overlap_spans_and_ignores_near_misses(spark):
    words = BENCHMARK_ITEM.split()
    short_item = prose("short", 7)
    texts = [
        embed_passage(BENCHMARK_ITEM),
        ",\n".join(words).upper() + "!",
        embed_passage(replace_words(BENCHMARK_ITEM, range(2, 40, 5))),
        f"{BENCHMARK_ITEM} and again {BENCHMARK_ITEM}",
        embed_passage(short_item),
        embed_passage(" ".join(words[:10])),
        embed_passage(" ".join(reversed(words))),
        embed_passage(replace_words(BENCHMARK_ITEM, range(0, 40, 2))),
        embed_passage("far too short an item"),
        " ".join(words[:8]),
        " ".join(words[8:16]),
    ]
    benchmark = benchmark_table(
        spark, [(1, BENCHMARK_ITEM), (2, short_item), (3, "far too short an item")]
    )
    full_matches = [
        (0, 1, 20, 59, 40, 40),
        (1, 1, 0, 39, 40, 40),
        (3, 1, 0, 39, 40, 40),
        (3, 1, 42, 81, 40, 40),
    ]
    expected = [*full_matches, (2, 1, 20, 59, 32, 40), (4, 2, 20, 26, 7, 7)]
    assert_same_rows(
        collect_rows(find_overlaps(documents(spark, texts).coalesce(1), benchmark)),
        expected,
    )


def test_handles_edge_case_rows(spark):
    contaminated = embed_passage(BENCHMARK_ITEM)
    long_text = prose("long", 400_000)
    clean = [
        (1, None),
        (2, ""),
        (3, long_text),
        (5, "the same id with a clean text"),
        (None, "clean"),
        (None, "clean"),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                *clean,
                (4, f"{long_text} {BENCHMARK_ITEM}"),
                (5, contaminated),
                (5, contaminated),
                (None, contaminated),
            ],
        )
    )
    benchmark = with_clashing_columns(
        benchmark_table(
            spark,
            [
                (9, BENCHMARK_ITEM),
                (9, BENCHMARK_ITEM),
                (8, BENCHMARK_ITEM),
                (1, None),
                (None, ""),
            ],
        )
    )
    expected = [(doc_id, False, 0, None, 0) for doc_id, _ in clean]
    expected += [(doc_id, True, 2, 8, 40) for doc_id in (4, 5, 5, None)]
    assert_same_rows(collect_rows(flag_contaminated(docs, benchmark)), expected)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert_same_rows(collect_rows(decontaminated.select("doc_id", "text")), clean)


def test_detects_passage_shared_by_a_third_of_documents(spark):
    docs = documents(
        spark,
        (prose(i) if i % 3 else embed_passage(BENCHMARK_ITEM, i) for i in range(3_000)),
    )
    actual = collect_by_key(
        flag_contaminated(docs, benchmark_table(spark, [(None, BENCHMARK_ITEM)])),
        "doc_id",
        "contaminated",
    )
    assert actual == {i: i % 3 == 0 for i in range(3_000)}


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [BENCHMARK_ITEM]), benchmark_table(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark_table(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )


def test_job_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            collect_by_key(
                jobs.read_table(spark, medium_dir, "benchmark"), "item_id", "text"
            ).values(),
        )
    )
    texts = collect_by_key(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            jobs.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
