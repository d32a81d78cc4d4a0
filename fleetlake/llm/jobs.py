"""Jobs that run the LLM data operators with production settings on full tables of a corpus directory.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``,
each stored as ``<name>.parquet``. Jobs that write files create a run directory under the shared
scratch directory if no output directory is given.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.curriculum import Curriculum, assign_round_robin
from fleetlake.llm.decontamination import flag_contaminated
from fleetlake.llm.embeddings import find_near_duplicate_vectors
from fleetlake.llm.frames import fold_id, settle
from fleetlake.llm.jaccard import JaccardJoin
from fleetlake.llm.language import LanguageProfiles
from fleetlake.llm.line_templates import LineTemplates
from fleetlake.llm.token_store import TokenStore
from fleetlake.llm.toxicity import fit_and_score
from fleetlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from fleetlake.llm.warc import read_archives, write_archives
from fleetlake.operators.joins import lookup_join
from fleetlake.sources.scratch import new_run_folder

# Sampling weights at the start, middle and end of training, averaging 5, 2 and 1.
# Lower-weighted sources get a larger share as training progresses.
SCHEDULES = ((6, 5, 4), (1, 2.5, 2), (0, 1, 2))
MIX_BUDGET, MAX_EPOCHS = 1.5, 2

SITES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Gambling, pharmacy, adult, spam and tracking hosts, plus non-content pages.
BLOCKED_PATTERNS = (
    *(
        "||casino-",
        "-casino.",
        "||poker-",
        "-bets.",
        "-pills.",
        "||adult-",
        "||porn.",
        "||spam-",
        "||ads-",
        "||ads.",
    ),
    *("/wp-admin/", "/login^", "/cart^", "^sessionid=", ".exe|"),
)

TOKENIZER, END_ID = "word_bpe_49k.json", 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum that assigns ``SCHEDULES`` to the sources round-robin."""
    return Curriculum(docs, assign_round_robin(*SCHEDULES), MIX_BUDGET, MAX_EPOCHS)


def store_tokens(
    docs: DataFrame,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write a token store, read it back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    store = TokenStore(
        docs.sparkSession, store_dir or new_run_folder(docs.sparkSession)
    )
    stored_tokens = store.write(docs, tokenizer_file, END_ID, order).read()
    n_tokens = (F.length("ids") / 4).cast("long")
    return stored_tokens.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with dictionaries fitted on labelled documents. One fifth is ``held_out``."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = fold_id(5) == 0
    _, scores = fit_and_score(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "suspect_windows"
    )


def jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return (
        JaccardJoin(read_table(spark, corpus_dir, "documents")).groups().drop("copy_of")
    )


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and their positions."""
    return build_curriculum(read_table(spark, corpus_dir, "documents")).shares()


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching benchmark item."""
    return flag_contaminated(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def template_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in at least five documents."""
    return LineTemplates(read_table(spark, corpus_dir, "documents")).cleaned()


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on two thirds of the corpus. The rest is ``held_out``."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = fold_id(3) == 1
    predictions = LanguageProfiles.learn(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page by ``SITES``. Pages with no site rule are allowed unless they match ``BLOCKED_PATTERNS``."""

    def create_literal_df(
        rows: Sequence[Sequence[str]], *column_names: str
    ) -> DataFrame:
        literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return (
            spark.range(0, 1, numPartitions=1)
            .select(F.inline(literals))
            .toDF(*column_names)
        )

    site_rules = build_site_rules(create_literal_df(SITES, "host", "path", "verdict"))
    pattern_rules = build_pattern_rules(
        create_literal_df(
            [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS], "pattern", "verdict"
        )
    )
    return classify_urls(
        read_table(spark, corpus_dir, "pages"), site_rules.unionByName(pattern_rules)
    ).drop("pattern")


def token_export(
    spark: SparkSession,
    corpus_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as token ids, ordered by document id, and summarize each from the written files."""
    return store_tokens(
        read_table(spark, corpus_dir, "documents"), store_dir, tokenizer_dir
    )


def page_archive(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC with deduplicated payloads, and summarize each from the written files.

    A revisit record is resolved to its original response: it reports that response's payload size
    and digest, and ``refers_to`` holds that response's page id.
    """
    archive_dir = archive_dir or new_run_folder(spark)
    write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long")
    digest = F.substring_index("payload_digest", ":", -1)
    summary = F.struct(
        "page_id", size.alias("payload_bytes"), digest.alias("payload_digest")
    ).alias("own")
    records = settle(
        read_archives(spark, archive_dir).select(
            "record_id", "refers_to", "record_type", summary
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .select("record_id", "own")
        .toDF("refers_to", "original")
    )
    return (
        lookup_join(records, responses, "refers_to", spread_by="record_id")
        .withColumns(
            {
                "full": F.coalesce("original", "own"),
                "refers_to": F.col("original.page_id"),
            }
        )
        .select(
            "own.page_id",
            "full.payload_bytes",
            "full.payload_digest",
            "record_type",
            "refers_to",
        )
    )
