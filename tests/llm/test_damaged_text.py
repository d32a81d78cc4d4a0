"""Test that invalid UTF-8 bytes, as found in crawled text columns, are treated as U+FFFD."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import jobs
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

# Synthetic data: a lead byte with no continuation byte, a byte that is never valid in UTF-8, and a truncated character.
INVALID_UTF8 = b" caf\xc3( \xff \xe2\x82"
TEXT_COLUMNS = (
    ("documents", "doc_id", "text"),
    ("benchmark", "item_id", "text"),
    ("pages", "page_id", "url"),
)


def copy_corpus_with_suffix(spark, source_dir: str, folder, suffix: bytes) -> str:
    """Copy the corpus to `folder`, appending `suffix` to about a third of the texts and URLs."""
    for table, key, column in TEXT_COLUMNS:
        suffix_col = F.when(
            F.hash(key) % 3 == 0, F.lit(suffix).cast("string")
        ).otherwise("")
        df = jobs.read_table(spark, source_dir, table).withColumn(
            column, F.concat(column, suffix_col)
        )
        df.write.parquet(f"{folder}/{table}.parquet")
    jobs.read_table(spark, source_dir, "labels").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def damaged_dir(spark, small_dir, tmp_path_factory) -> str:
    folder = copy_corpus_with_suffix(
        spark, small_dir, tmp_path_factory.mktemp("damaged"), INVALID_UTF8
    )
    assert (
        not jobs.read_table(spark, folder, "documents")
        .where(~F.is_valid_utf8("text"))
        .isEmpty()
    )
    return folder


@pytest.fixture(scope="module")
def mended_dir(spark, small_dir, tmp_path_factory) -> str:
    suffix = INVALID_UTF8.decode(errors="replace").encode()
    return copy_corpus_with_suffix(
        spark, small_dir, tmp_path_factory.mktemp("mended"), suffix
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.jaccard_groups,
        jobs.benchmark_contamination,
        jobs.language_predictions,
        jobs.url_verdicts,
        jobs.token_export,
        jobs.page_archive,
    ],
)
def test_job_output_matches_for_invalid_and_sanitized_utf8(
    spark, damaged_dir, mended_dir, job
):
    assert_same_rows(
        collect_rows(job(spark, damaged_dir)), collect_rows(job(spark, mended_dir))
    )


def test_line_removal_matches_for_invalid_and_sanitized_utf8(
    spark, damaged_dir, mended_dir
):
    invalid, sanitized = (
        jobs.template_line_removal(spark, folder).drop("text")
        for folder in (damaged_dir, mended_dir)
    )
    assert_same_rows(collect_rows(invalid), collect_rows(sanitized))


def test_pipeline_keeps_documents_with_invalid_utf8(spark, damaged_dir):
    assert (
        not corpus_pipeline.run(spark, damaged_dir)
        .where(F.hash("doc_id") % 3 == 0)
        .isEmpty()
    )
