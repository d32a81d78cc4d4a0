"""Test language identification against a reference implementation and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.frames import fold_id
from fleetlake.llm.language import LanguageProfiles
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns, make_documents

pytestmark = pytest.mark.usefixtures("side_by_side")

ALPHABETS = {"aa": "aeilmnrst", "bb": "aoubdgknñ", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, prose(i, 80, letters))
        for lang, letters in ALPHABETS.items()
        for i in range(10)
    ]
    return spark.createDataFrame(
        [*rows, (None, "unlabelled"), ("dd", None), ("ee", "")],
        "lang string, text string",
    )


def reference_profile(text: str, size: int) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def test_distances_match_reference_implementation(spark):
    training_texts = {
        lang: prose(lang, 400, letters) for lang, letters in ALPHABETS.items()
    }
    profiles = {
        lang: reference_profile(text, 200) for lang, text in training_texts.items()
    }
    texts = [
        prose(i, 1 + 3 * i, letters) for letters in ALPHABETS.values() for i in range(8)
    ]
    texts += ["A", "Salt, 12 MINES — ñandú!", "xyz"]

    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = reference_profile(text, 50)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 200
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (200 * len(doc_profile))

    model = LanguageProfiles.learn(
        spark.createDataFrame(training_texts.items(), "lang string, text string"),
        200,
        50,
    )
    expected = [(i, *predict_language(text)) for i, text in enumerate(texts)]
    assert_same_rows(collect_rows(model.identify(documents(spark, texts))), expected)


def test_handles_edge_case_rows(spark, examples):
    text = prose("text", 30, ALPHABETS["aa"])
    mixed_language_text = (
        prose("start", 5_000, ALPHABETS["aa"])
        + " "
        + prose("rest", 400_000, ALPHABETS["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 %§ ²"),
        (4, mixed_language_text),
        (None, text),
        (5, text),
        (5, text),
        (6, "αβγ δεζ"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    profiles = LanguageProfiles.learn(with_clashing_columns(examples))
    assert profiles.table.languages == ("aa", "bb", "cc")
    predictions = profiles.identify(docs).select(
        "doc_id", "lang_pred", F.col("score") > 0
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    identified = [
        (4, "cc", True),
        (None, "aa", True),
        (5, "aa", True),
        (5, "aa", True),
        (6, "aa", False),
    ]
    assert_same_rows(collect_rows(predictions), undetermined + identified)
    assert profiles.accepted(docs).columns == docs.columns
    assert_same_rows(
        collect_rows(profiles.accepted(docs).select("doc_id")),
        [(4,), (None,), (5,), (5,)],
    )
    assert collect_rows(
        profiles.accepted(docs, languages=("cc",)).select("doc_id")
    ) == [(4,)]


def test_rejects_gibberish_but_accepts_language_with_large_alphabet(spark, examples):
    ideographs = "".join(chr(0x4E00 + i) * (1 + 400 // (i + 1)) for i in range(3_000))
    cjk_examples = spark.createDataFrame(
        [("ff", prose("many", 20_000, ideographs))], examples.schema
    )
    texts = [
        prose("known", 100, ALPHABETS["aa"]),
        prose("unseen", 100, ideographs),
        prose("gibberish", 100),
    ]
    accepted = LanguageProfiles.learn(examples.union(cjk_examples)).accepted(
        documents(spark, texts)
    )
    assert collect_by_key(accepted, "doc_id", "text").keys() == {0, 1}


def test_handles_empty_training_set_or_input(spark, examples):
    docs = documents(spark, ["words", "42"])
    empty_model = LanguageProfiles.learn(examples.limit(0))
    assert collect_by_key(
        empty_model.identify(docs), "doc_id", "lang_pred", "score"
    ) == {0: ("und", 0), 1: ("und", 0)}
    assert collect_rows(empty_model.accepted(docs)) == [(0, "words")]
    assert LanguageProfiles.learn(examples).identify(docs.limit(0)).count() == 0


def test_rejects_too_many_languages(examples):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.learn(examples, max_languages=2)


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = jobs.read_table(spark, medium_dir, "documents")
    predictions = jobs.language_predictions(spark, medium_dir)
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert (
        predictions.join(docs, "doc_id")
        .where("held_out")
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.99
    )
    relabelled = docs.withColumn(
        "lang", F.when(fold_id(3) == 1, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_rows(jobs.language_predictions(spark, str(tmp_path))),
        collect_rows(predictions),
    )
