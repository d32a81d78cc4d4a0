"""The CSV dialect used to exchange tables with other systems.

Files are UTF-8 and each has a header. Fields are quoted where needed, with embedded quotes doubled. An
unquoted empty field is null and a quoted one is an empty string. Whitespace is preserved. Amounts use a
decimal point, with no thousands separators or scientific notation. Timestamps are in UTC.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # With the default value, the reader drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS] 'UTC'",
    "timeZone": "UTC",
}
# Plain notation at full precision. By default, Spark writes zero as 0E-9.
_PLAIN_NUMBER_FORMAT = "0." + 38 * "#"


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory, with file names in partition order."""
    decimal_cols = (
        column.name for column in df.schema if isinstance(column.dataType, DecimalType)
    )
    formatted = {
        name: F.call_function("format_number", name, F.lit(_PLAIN_NUMBER_FORMAT))
        for name in decimal_cols
    }
    df.withColumns(formatted).write.options(
        **_DIALECT, nullValue="", emptyValue='""', lineSep="\n"
    ).csv(path)


def read_options() -> dict[str, str]:
    """Return reader options that fail fast on a header mismatch or malformed record."""
    return {
        **_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Unquoted empty fields are always null. A sentinel that never occurs keeps quoted ones as empty strings.
        "nullValue": uuid.uuid4().hex,
    }


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, as inference would parse ``2025-01`` as a timestamp.

    Fields may contain line breaks, so files are read in parallel but are not splittable.
    """
    return spark.read.schema(schema).options(**read_options()).csv(path)
