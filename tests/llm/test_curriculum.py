"""Test curriculum targets against exact arithmetic, and document order against the weight schedules."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.curriculum import Curriculum, assign_by_name, assign_round_robin
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_clashing_columns

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_documents_with_source(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, source string, text string")


def redistributed_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 2 * sizes[name]]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = Fraction(2 * sizes[name])
            remaining -= targets[name]
            del weights[name]


def assert_meets_targets(shares) -> None:
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in shares:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    targets = redistributed_targets(sizes)
    for row in shares:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source], rel=1e-12
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_size[name] / 2
        for name in sizes
    )


def test_job_meets_source_targets(spark, medium_dir):
    shares = jobs.curriculum_mix(spark, medium_dir).collect()
    texts = collect_rows(
        jobs.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        [row[:2] for row in shares],
        [(doc_id, len(text.encode().split())) for doc_id, text in texts],
    )
    assert_meets_targets(shares)


def test_job_totals_are_within_one_percent_of_targets(spark, medium_dir):
    totals = (
        jobs.curriculum_mix(spark, medium_dir)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    assert all(
        words == pytest.approx(target, rel=0.01)
        for _, target, words in collect_rows(totals)
    )


@pytest.mark.parametrize("budget", [0.5, 1.5])
def test_partial_epoch_compensates_for_long_document_at_cutoff(spark, budget):
    # Each source's last epoch should contribute 110 words: one long and one short document, regardless of order.
    sizes = [10, 10, 100, 100]
    docs = make_documents_with_source(
        spark, ((i, str(i // 4), prose(i, sizes[i % 4])) for i in range(160))
    )
    shares = Curriculum(docs, assign_round_robin((1, 1)), budget, max_epochs=2).shares()
    assert {
        words for _, words in collect_rows(shares.groupBy("source").agg(F.sum("taken")))
    } == {220 * budget}
    assert {
        len(positions) for (positions,) in collect_rows(shares.select("positions"))
    } == {budget - 0.5, budget + 0.5}


def test_document_order_follows_schedules(spark):
    docs = make_documents_with_source(
        spark, ((i, "ab"[i % 2], prose(i, 10)) for i in range(4_000))
    )
    curriculum = Curriculum(docs, assign_by_name({"a": (1, 0)}, others=(0, 1)))
    order = [
        source for (source,) in collect_rows(curriculum.documents().select("source"))
    ]
    quarter_counts = [
        order[start : start + 1_000].count("a") for start in range(0, 4_000, 1_000)
    ]
    assert quarter_counts == pytest.approx([875, 625, 375, 125], abs=2)
    positions = [
        positions[0]
        for (positions,) in collect_rows(curriculum.shares().select("positions"))
    ]
    assert positions == pytest.approx(
        [end - 5 for end in accumulate([10] * 4_000)], abs=10
    )


def test_source_is_excluded_while_weight_is_zero(spark):
    docs = make_documents_with_source(
        spark, ((i, "abc"[i % 3], prose(i, 10)) for i in range(900))
    )
    schedule = assign_by_name({"a": (0, 0, 4), "c": (0, 0, 0)}, others=(1, 1, 1))
    order = [
        source
        for (source,) in collect_rows(
            Curriculum(docs, schedule, budget=0.5).documents().select("source")
        )
    ]
    assert Counter(order) == {"a": 225, "b": 225} and order.index("a") >= 112


def test_handles_edge_case_rows_deterministically(spark):
    rows = [
        (1, "a", None),
        (2, "empty", " \n"),
        (3, "é", prose("long", 200_000)),
        (None, None, prose("null")),
    ]
    rows += [(4, "Z", "equal rows")] * 3_000 + [
        (5, "a", prose(i, i)) for i in range(1, 60)
    ]
    rows += [(i, "~", prose(i, 2_000)) for i in range(6, 100)]
    docs = with_clashing_columns(make_documents_with_source(spark, rows)).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit("v"))
    )
    curriculum = jobs.build_curriculum(docs)
    shares = curriculum.shares().collect()
    assert len(shares) == len(rows)
    assert_meets_targets(shares)
    assert Counter(
        map(repr, jobs.build_curriculum(docs.repartition(5)).shares().collect())
    ) == Counter(map(repr, shares))
    mixed = curriculum.documents()
    assert mixed.columns == docs.columns
    assert_same_rows(
        collect_rows(mixed.select("doc_id")),
        [(row.doc_id,) for row in shares for _ in row.positions],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    curriculum = jobs.build_curriculum(make_documents_with_source(spark, rows))
    assert (
        collect_rows(curriculum.shares()) == [(1, 0, 0, 0.0, 0, None, [])][: len(rows)]
    )
    assert curriculum.documents().count() == 0


@pytest.mark.parametrize("schedules", [[(1,)], [(1, 1), (1, 1, 1)], [(1, -1)], []])
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="Schedules need"):
        assign_round_robin(*schedules)
