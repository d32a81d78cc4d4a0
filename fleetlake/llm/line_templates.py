"""Remove boilerplate lines whose template recurs across documents, using only built-in Spark functions.

Lines are routed through a fixed-depth parse tree, first by token count and then by leading tokens,
as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017). Drain merges
the lines of a leaf sequentially. This version aggregates token frequencies per position instead,
so templates do not depend on row order and no leaf has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import document_key, settle
from fleetlake.llm.words import WORD_PATTERN
from fleetlake.operators.joins import lookup_join

VARIABLE_PLACEHOLDER = "<*>"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_TOKEN_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


class LineTemplates:
    """Finds the line templates that occur in at least ``min_documents`` of ``docs`` (``doc_id``, ``text``).

    Tokens containing a digit are masked as variable fields. The first ``depth`` tokens select the
    leaf. If a line shares at least ``min_similarity`` of its tokens with other lines in its leaf,
    and more than just the leading ones, tokens that are much rarer in the leaf are masked too. A
    line that shares fewer, or would keep less than a third of its tokens literal, is its own
    template. This still detects exact duplicates without conflating distinct rows of numbers.

    Identical texts count as one document, so duplicate rows do not inflate template counts.
    Duplicate rows and null ids are preserved. The ``min_documents`` threshold is inclusive. Blank
    lines are never dropped. Texts and lines are never truncated, a null text stays null, other
    columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = 5,
        depth: int = 2,
        min_similarity: float = 0.6,
    ):
        if min_documents < 2 or depth < 0 or not 0 < min_similarity <= 1:
            raise ValueError(
                "min_documents must be at least 2, depth at least 0, and similarity within (0, 1]"
            )
        self._texts = docs.select(document_key(), "text")
        lines = self._texts.select(
            "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        lines = lines.where(F.col("line").rlike(WORD_PATTERN)).withColumn(
            "line_id", F.xxhash64("line")
        )
        line_leaves = settle(
            lines.select(
                "key",
                "number",
                "line_id",
                _leaf_key(F.col("line"), depth).alias("leaf"),
            )
        )

        # Skip leaves with too few lines for a recurring template, or with one distinct line (nothing to generalize).
        is_candidate = (F.count("*") >= min_documents) & (
            F.min("line_id") < F.max("line_id")
        )
        candidate_leaves = (
            line_leaves.groupBy("leaf")
            .agg(is_candidate.alias("is_mixed"))
            .where("is_mixed")
        )
        candidate_lines = lookup_join(
            line_leaves.select("line_id", "leaf").distinct(),
            candidate_leaves,
            "leaf",
            "left_semi",
        )
        candidate_lines = (
            lines.select("line_id", "line")
            .dropDuplicates(["line_id"])
            .join(candidate_lines, "line_id")
        )
        self._general = settle(
            _infer_templates(settle(candidate_lines), depth, min_similarity)
        )

        template_ids = self._general.select(
            "line_id", F.xxhash64("template").alias("template_id")
        )
        self._lines = lines
        self._placed = lookup_join(line_leaves, template_ids, "line_id").withColumn(
            "template_id", F.coalesce("template_id", "line_id")
        )
        doc_counts = self._placed.groupBy("template_id").agg(
            F.count_distinct("key.text_hash").alias("documents")
        )
        self._recurring = settle(doc_counts.where(F.col("documents") >= min_documents))

    def templates(self) -> DataFrame:
        """Return each recurring ``template``, with ``<*>`` for variable fields, and its number of ``documents``."""
        candidates = self._general.select("template").union(self._lines.select("line"))
        with_ids = candidates.withColumn("template_id", F.xxhash64("template"))
        return (
            lookup_join(with_ids, self._recurring, "template_id", "inner")
            .select("template", "documents")
            .distinct()
        )

    def cleaned(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text`` with boilerplate lines removed, ``n_lines`` and ``n_dropped``."""
        lines_to_drop = lookup_join(
            self._placed, self._recurring, "template_id", "left_semi"
        )
        lines_to_drop = settle(
            lines_to_drop.groupBy("key").agg(F.collect_set("number").alias("dropped"))
        )
        split_docs = lookup_join(self._texts, lines_to_drop, "key").withColumn(
            "lines", F.split("text", "\n")
        )
        drop_mask = _to_dense_array(
            F.col("dropped"),
            F.array_repeat(F.lit(True), F.size("dropped")),
            F.size("lines"),
        )
        cleaned_text = F.array_join(
            F.zip_with(
                "lines", drop_mask, lambda line, drop: F.when(drop.isNull(), line)
            ),
            "\n",
        )
        return split_docs.select(
            "key.doc_id",
            F.when(F.isnull("dropped"), F.col("text"))
            .otherwise(cleaned_text)
            .alias("text"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )


def _tokenize(line: Column) -> Column:
    masked = F.when(
        line.rlike("[0-9]"),
        F.regexp_replace(line, _TOKEN_WITH_DIGIT, VARIABLE_PLACEHOLDER),
    ).otherwise(line)
    return F.regexp_extract_all(masked, F.lit(WORD_PATTERN), 0)


def _leaf_key(line: Column, depth: int) -> Column:
    prefix = F.regexp_extract(
        line, f"^(?:{_WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{0,{depth}}}", 0
    )
    return F.xxhash64(F.regexp_count(line, F.lit(WORD_PATTERN)), _tokenize(prefix))


def _infer_templates(lines: DataFrame, depth: int, min_similarity: float) -> DataFrame:
    """Infer a ``template`` for each distinct line (``line_id``, ``line``, ``leaf``) similar to others in its leaf."""
    tokenized = lines.select(
        "line_id", "leaf", _tokenize(F.col("line")).alias("tokens")
    )
    line_tokens = tokenized.select(
        "line_id", "leaf", F.posexplode("tokens").alias("place", "token")
    )
    line_tokens = line_tokens.select(
        F.xxhash64("leaf", "place", "token").alias("cell"), "line_id", "place"
    )
    shared_counts = settle(
        line_tokens.groupBy("cell").agg(F.count("*").alias("votes")).where("votes > 1")
    )
    counts_by_line = (
        lookup_join(line_tokens, shared_counts, "cell", "inner")
        .repartition("line_id")
        .groupBy("line_id")
    )
    counts_by_line = counts_by_line.agg(
        F.collect_list(F.struct("place", "votes")).alias("shared")
    )

    n_tokens = F.size("tokens")
    min_shared = F.greatest(
        F.ceil(F.round(n_tokens * min_similarity, 9)),
        F.least(n_tokens, F.lit(depth + 1)),
    ).cast("int")
    # All lines of a template share its constant tokens, so the lowest of the top min_shared token counts
    # estimates the template's support (its number of lines).
    template_support = F.array_repeat(
        F.get(F.sort_array("shared.votes", asc=False), min_shared - 1), F.size("shared")
    )
    keep_mask = _to_dense_array(
        F.col("shared.place"),
        F.zip_with(
            "shared.votes", template_support, lambda count, support: 2 * count > support
        ),
        n_tokens,
    )
    return (
        tokenized.join(counts_by_line, "line_id")
        .where(F.size("shared") >= min_shared)
        .withColumn(
            "tokens",
            F.zip_with(
                "tokens",
                keep_mask,
                lambda token, keep: F.when(keep, token).otherwise(VARIABLE_PLACEHOLDER),
            ),
        )
        .where(3 * F.size(F.array_remove("tokens", VARIABLE_PLACEHOLDER)) >= n_tokens)
        .select("line_id", F.array_join("tokens", " ").alias("template"))
    )


def _to_dense_array(indices: Column, values: Column, length: Column) -> Column:
    """Build an array with ``values`` at ``indices`` and nulls elsewhere.

    Zipping with the result avoids a lookup inside a lambda, where Spark may recompute the array for each element.
    """
    missing_indices = F.array_except(F.sequence(F.lit(0), length - 1), indices)
    entries = F.zip_with(
        F.concat(indices, missing_indices),
        values,
        lambda index, value: F.struct(index, value.alias("value")),
    )
    return F.sort_array(entries)["value"]
