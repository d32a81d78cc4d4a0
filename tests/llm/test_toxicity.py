"""Test toxicity scoring on synthetic and held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.frames import fold_id
from fleetlake.llm.toxicity import ToxicityModel, fit_and_score
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns, make_documents

pytestmark = pytest.mark.usefixtures("side_by_side")

# Made-up words that stand in for real insults.
INSULTS = ("grobnak", "zuffle", "snarkwit", "blorpish")
VOCABULARY = prose("vocabulary", 2_000).split()


def make_synthetic_text(seed: object, insults: int = 0, words: int = 150) -> str:
    rng = random.Random(repr(seed))
    tokens = rng.choices(VOCABULARY, k=words) + rng.choices(INSULTS, k=insults)
    return " ".join(rng.sample(tokens, len(tokens)))


def label_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(i, make_synthetic_text(i, 3 * (i % 5 == 0))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "..."), (None, "no id"), *[rows[0]] * 200]
    labels = [(i, int(i % 5 == 0)) for i in range(403)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.learn(
        *map(
            with_clashing_columns,
            (make_documents(spark, rows), label_table(spark, labels)),
        )
    )


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark, (make_synthetic_text(("unseen", i), 3 * (i % 2)) for i in range(100))
    )
    assert collect_by_key(model.score(docs), "doc_id", "predicted") == {
        i: i % 2 for i in range(100)
    }


def test_detects_unseen_insult_variants(spark, model):
    text = f"{make_synthetic_text('forms')} GROBNAKS, Snarkwitted! blorpishly"
    assert collect_rows(
        model.score(documents(spark, [text])).select("predicted", "suspect_windows")
    ) == [(1, 3)]


def test_handles_edge_case_rows(spark, model):
    long_text = make_synthetic_text("long", words=400_000)
    toxic_text = make_synthetic_text("toxic", 4)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {toxic_text}"),
        (None, toxic_text),
        (5, toxic_text),
        (5, toxic_text),
    ]
    rows.append((6, "z" * 1_000_000))
    scores = collect_rows(
        model.score(with_clashing_columns(make_documents(spark, rows)))
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in scores
    )
    expected = [(1, 0), (2, 0), (3, 0), (4, 1), (None, 1), (5, 1), (5, 1), (6, 0)]
    assert_same_rows(
        [(doc_id, predicted) for doc_id, _, predicted, _ in scores], expected
    )
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)],
)
def test_falls_back_to_class_prior_with_too_few_examples(spark, labels, share):
    docs = documents(spark, ["some words", "other words", None])
    scores = collect_by_key(
        ToxicityModel.learn(docs, label_table(spark, labels)).score(docs),
        "doc_id",
        "score",
    )
    assert scores == pytest.approx(dict.fromkeys(range(3), share), abs=1e-6)


def test_out_of_sample_labels_calibrate_scores(spark):
    # Only the texts too long for the training sample show whether two insults make a document toxic.
    texts = [make_synthetic_text(i, 6 * (i % 2), words=60) for i in range(200)]
    texts += [
        make_synthetic_text(i, 2, words=60) + " " * 50_000 for i in range(200, 240)
    ]
    docs = documents(spark, texts)
    for label in (0, 1):
        labels = {i: i % 2 if i < 200 else label for i in range(240)}
        model, scores = fit_and_score(
            docs, label_table(spark, list(labels.items())), sample_bytes=50_000
        )
        assert collect_by_key(scores, "doc_id", "predicted") == labels
        assert_same_rows(collect_rows(model.score(docs)), collect_rows(scores))


def test_suspect_window_weights_are_non_negative_on_small_training_set(
    spark, small_dir
):
    docs, labels = (
        jobs.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    assert (
        min(ToxicityModel.learn(docs, labels.where(fold_id(5) != 0)).weights[1:]) >= 0
    )


def test_held_out_f1_score(spark, large_dir):
    scored = jobs.toxicity_scores(spark, large_dir).join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id"
    )
    f1 = (
        2
        * F.sum(F.col("predicted") * F.col("toxic"))
        / F.sum(F.col("predicted") + F.col("toxic"))
    )
    assert scored.where("held_out").agg(f1).first()[0] >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    flipped = F.when(fold_id(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = jobs.read_table(spark, medium_dir, "labels")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            collect_rows(jobs.toxicity_scores(spark, folder))
            for folder in (str(tmp_path), medium_dir)
        )
    )
