"""Parse Brazilian-format spreadsheet strings into typed values.

Each value is validated against a regex before casting. A plain cast would accept formats the sources
do not intend (``1e3``, ``2024-03-05``) and incur the cost of an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.text import ANY_SPACE, as_column, trimmed

MONEY_TYPE = "decimal(38,9)"

_PADDING_PATTERN = f"{ANY_SPACE}*+"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_DAY_MONTH_YEAR_PATTERN = rf"\A{_PADDING_PATTERN}([0-9]{{1,2}})/([0-9]{{1,2}})/(?!0000)([0-9]{{4}}){_PADDING_PATTERN}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})? UTC\z"


def parse_money(text: Column | str) -> Column:
    """Parse an amount such as ``R$ 1.234,50`` as an exact decimal; null if invalid or on overflow."""
    number = trimmed(F.translate(F.replace(text, F.lit("R$")), ",.", "."))
    return F.regexp_substr(number, F.lit(_NUMBER_PATTERN)).try_cast(MONEY_TYPE)


def parse_date(text: Column | str) -> Column:
    """Parse a day/month/year date with a four-digit year; null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN),
        F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_stamp(text: Column | str) -> Column:
    """``2025-01-31 23:59:59.123456 UTC`` as a timestamp; null unless it names a real time."""
    return F.regexp_substr(text, F.lit(_TIMESTAMP_PATTERN)).try_cast("timestamp")


def parse_year(text: Column | str) -> Column:
    """Parse a year of one to four digits as an integer; null if invalid."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,4}\z")).cast("int")
