"""Test the Jaccard similarity join against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest

from fleetlake.llm import jobs, spec_sql
from fleetlake.llm.jaccard import JaccardJoin
from fleetlake.llm.words import WORD_PATTERN
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    reference_components,
    with_clashing_columns,
    make_documents,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def make_overlapping_texts(seed: int) -> list[str]:
    """Generate near-duplicate clusters and chains around the threshold, and short texts dominated by one passage."""
    rng = random.Random(seed)
    passage = prose("passage", 50)
    texts = []
    for cluster_id in range(12):
        text = prose((seed, cluster_id), rng.randint(20, 150))
        for copy_index in range(rng.randint(1, 25)):
            positions = rng.sample(range(len(text.split())), rng.randint(0, 4))
            texts.append(replace_words(text, positions, rng.randint(0, 3)))
            text = texts[-1] if cluster_id % 3 == 0 and copy_index % 2 else text
    texts += [
        f"{prose((seed, 'own', i), rng.randint(1, 25))} {passage}" for i in range(60)
    ]
    texts += [
        prose((seed, "few letters", i), rng.randint(1, 9), "a") for i in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "width", "percent", "orders"),
    [(1, 5, 75, 3), (2, 5, 75, 1), (3, 2, 90, 5)],
)
def test_groups_and_pairs_match_brute_force(spark, seed, width, percent, orders):
    texts = make_overlapping_texts(seed)
    shingle_sets = [shingles(text, width) for text in texts]
    links = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = reference_components(
        range(len(shingle_sets)), (link[:2] for link in links)
    )

    join = JaccardJoin(documents(spark, texts), width, percent, orders, crowded_from=20)
    assert collect_by_key(
        join.groups(shingles_per_block=300),
        "doc_id",
        "n_shingles",
        "component_id",
        "copy_of",
    ) == {
        i: (len(shingle_set), components[i], shingle_sets.index(shingle_set))
        for i, shingle_set in enumerate(shingle_sets)
    }
    deduplicated_links = [
        link
        for link in links
        if all(shingle_sets.index(shingle_sets[i]) == i for i in link[:2])
    ]
    assert_same_rows(collect_rows(join.pairs()), deduplicated_links)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = prose("at", 104).split()
    below_threshold = prose("below", 104).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    actual = collect_by_key(
        JaccardJoin(documents(spark, texts)).groups(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == {0: (100, 0), 1: (75, 0), 2: (100, 2), 3: (74, 3)}


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 300_000)
    text = prose("text")
    rows = [
        *[(1, None), (2, ""), (3, " \n\t"), (3, " \n\t")],
        *[(4, "One two"), (5, "one\tTWO\n"), (6, "one two three"), (7, "É"), (8, "é")],
        *[
            (None, text),
            (10, text),
            (10, text),
            (None, "alone"),
            (4, "the same id with another text"),
        ],
        *[(11, long_text), (12, long_text + " end"), (13, long_text[:500_000])],
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    join = JaccardJoin(docs)
    components = [1, 2, 3, 3, 4, 4, 6, 7, 8, 10, 10, 10, None, 4, 11, 11, 13]
    expected = [
        (doc_id, len(shingles(text, 5)), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert_same_rows(collect_rows(join.groups().drop("copy_of")), expected)
    representatives = join.representatives()
    assert representatives.columns == docs.columns
    expected_representatives = [
        rows[i] for i in (0, 1, 2, 4, 6, 7, 8, 10, 12, 13, 14, 16)
    ]
    assert_same_rows(
        collect_rows(representatives.select("doc_id", "text")), expected_representatives
    )


def test_handles_large_groups_of_exact_and_near_duplicates(spark):
    exact_text = prose("exact", 100)
    near_text = prose("near", 100)
    texts = [
        [exact_text, replace_words(near_text, [i % 100], i), prose(i, 20)][i % 3]
        for i in range(9_000)
    ]
    actual = collect_by_key(
        JaccardJoin(documents(spark, texts)).groups(), "doc_id", "component_id"
    )
    assert actual == {i: i if i % 3 == 2 else i % 3 for i in range(9_000)}


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.groups().count() == join.pairs().count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.jaccard_groups(spark, medium_dir), spec_sql.SHINGLE_GROUPS, medium_dir
    )
