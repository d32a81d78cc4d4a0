"""Pipeline that turns raw documents into a training stream of token ids.

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is
checkpointed as Parquet in the shared directory and read back for the next stage, so losing an
executor only reruns tasks of the current stage. All stages but the last preserve their input
columns. See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.frames import settle
from fleetlake.llm.jaccard import JaccardJoin
from fleetlake.llm.jobs import read_table, store_tokens, build_curriculum
from fleetlake.llm.language import LanguageProfiles
from fleetlake.llm.token_store import file_order


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Null texts, empty texts and texts without letters are dropped. Rows with a null label are only
    excluded from fitting, and duplicate rows are preserved.
    """
    return LanguageProfiles.learn(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact and near duplicates.

    Texts without words never match other documents, but identical rows are still deduplicated.
    """
    return JaccardJoin(docs).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text or a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, according to its source's target, and sort into training order.

    Null is treated as a separate source. Texts without words are dropped.
    """
    return build_curriculum(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write every row as token ids in input file order, and return a report covering all rows.

    An upsampled document is written once per occurrence. A null text is encoded as just the end token id.
    """
    return store_tokens(docs, store_dir, order=file_order())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus. The token store is written to ``store_dir``, or the shared directory by default."""
    *transform_stages, (_, export_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return export_stage(spark, docs, sf_dir, store_dir)
