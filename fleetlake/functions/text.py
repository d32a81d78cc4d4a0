"""Normalization of manually entered text. Each function takes a column or column name and propagates nulls."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only strips the ASCII space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Regex equivalent of WHITE_SPACE. An explicit character class is several times slower.
ANY_SPACE = r"\p{IsWhite_Space}"

# Whitespace and ASCII punctuation, except apostrophe, backtick and "=".
WORD_DELIMITERS = ANY_SPACE + r'!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~'


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean(text: Column | str) -> Column:
    """Trim and uppercase text, for comparing statuses, states and names."""
    return F.upper(trimmed(text))


def lowered(text: Column | str) -> Column:
    """Trim and lowercase text, for email addresses."""
    return F.lower(trimmed(text))


def title(text: Column | str) -> Column:
    """Trim text and convert it to title case.

    Unlike ``initcap``, this also capitalizes after punctuation: ``embu-guaçu`` becomes ``Embu-Guaçu``.
    """
    segments = F.regexp_extract_all(
        lowered(text),
        F.lit(f"[^{WORD_DELIMITERS}]++[{WORD_DELIMITERS}]?|[{WORD_DELIMITERS}]"),
        0,
    )
    return F.array_join(F.transform(segments, _capitalize), "")


def _capitalize(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))


def digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, as a string to preserve leading zeros."""
    return F.regexp_replace(text, "[^0-9]+", "")


def token(text: Column | str) -> Column:
    """Uppercase text and keep only A-Z and 0-9, so that ``r-440`` matches ``R 440``."""
    return F.regexp_replace(F.upper(text), "[^A-Z0-9]+", "")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Uppercase text and extract the distinct ASCII alphanumeric tokens of at least ``min_length`` characters."""
    return F.array_distinct(
        F.regexp_extract_all(F.upper(text), F.lit(f"[A-Z0-9]{{{min_length},}}"), 0)
    )


def plate_key(text: Column | str) -> Column:
    """Normalize a license plate by trimming, uppercasing and removing hyphens."""
    return F.replace(clean(text), F.lit("-"))


def person_name(text: Column | str) -> Column:
    """Normalize a name to title case, keeping only Latin letters and single spaces."""
    return title(
        F.regexp_replace(F.regexp_replace(text, "[^A-Za-zÀ-ÿ ]+", ""), " {2,}", " ")
    )


def model_name(text: Column | str) -> Column:
    """Format a vehicle model for display: replace hyphens and dots with spaces, then trim and uppercase."""
    return clean(F.translate(text, "-.", "  "))


def map_values(text: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up the text in ``mapping``; null if the key is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)),
        as_column(text),
    )


def is_non_empty(text: Column | str) -> Column:
    """True if the text is neither null nor empty."""
    return as_column(text) != ""


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))
