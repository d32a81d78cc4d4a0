"""Substring matching against a keyword dictionary without a nested-loop join.

The dictionary must have ``keyword`` and ``label`` columns, with no nulls or duplicate rows.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join

MAX_INLINE_ENTRIES = 1000

_HITS_TYPE = "array<struct<keyword:string,label:string>>"


def with_keyword_hits(
    df: DataFrame,
    text_col: str,
    dictionary: DataFrame,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add a ``hits`` column with the dictionary entries whose keyword is a substring of ``text_col``.

    Hits are sorted most specific first: longest keyword, then smallest label, then smallest
    keyword. An empty keyword matches every string, and null text yields null hits.

    A dictionary of up to ``max_inline_entries`` rows is inlined as a literal to avoid shuffling
    the input. A larger one is joined on substrings of the distinct text values.
    """
    sorted_dictionary = dictionary.orderBy(
        F.length("keyword").desc(), "label", "keyword"
    )
    entries = sorted_dictionary.select("keyword", "label").take(max_inline_entries + 1)
    if len(entries) > max_inline_entries:
        df = lookup_join(
            df,
            _hits_by_substring(df.select(text_col).distinct(), text_col, dictionary),
            text_col,
        )
        hits = F.coalesce("hits", F.array().cast(_HITS_TYPE))
    else:
        inlined_entries = F.from_json(
            F.lit(json.dumps([entry.asDict() for entry in entries])), _HITS_TYPE
        )
        hits = F.filter(
            inlined_entries, lambda entry: F.col(text_col).contains(entry["keyword"])
        )
    return df.withColumn("hits", F.when(F.isnotnull(text_col), hits))


def _hits_by_substring(
    texts: DataFrame, text_col: str, dictionary: DataFrame
) -> DataFrame:
    """Explode each string into all substrings of each keyword length and join them to the dictionary."""
    keyword_lengths = dictionary.agg(F.collect_set(F.length("keyword"))).first()[0]
    last_start = F.length(text_col) - F.col("_length") + 1
    substrings = (
        texts.withColumn("_length", F.explode(F.lit(keyword_lengths)))
        .where(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(text_col, F.substr(text_col, "_start", "_length").alias("_piece"))
    )
    entries = dictionary.select(
        F.col("keyword").alias("_piece"),
        F.struct(-F.length("keyword"), "label", "keyword").alias("_entry"),
    )
    sorted_entries = F.sort_array(F.collect_set("_entry"))
    hits = F.transform(
        sorted_entries, lambda entry: F.struct(entry["keyword"], entry["label"])
    ).cast(_HITS_TYPE)
    return (
        lookup_join(substrings, entries, "_piece", "inner")
        .groupBy(text_col)
        .agg(hits.alias("hits"))
    )
