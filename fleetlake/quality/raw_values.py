"""Validation and profiling of raw columns, before cleaning turns invalid values into nulls or skews counts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake import vocabulary as V
from fleetlake.functions.measures import total
from fleetlake.functions.parsing import parse_money
from fleetlake.functions.text import clean, digits, is_non_empty, plate_key, trimmed
from fleetlake.operators.reshape import union_all, with_empty_groups
from fleetlake.session import run_concurrently
from fleetlake.sources.extracts import (
    RAW_TABLES,
    Contracts,
    Extract,
    FleetLog,
    Installers,
)
from fleetlake.sources.tables import Table

# Old plates (ABC1234) and Mercosur plates (ABC1D23).
PLATE_PATTERN = r"\A[A-Z]{3}[0-9][A-Z0-9][0-9]{2}\z"
TAX_NUMBER_DIGITS = (11, 14)
IMEI_DIGITS = 15


def _is_plate(column: str) -> Column:
    return plate_key(column).rlike(PLATE_PATTERN)


def _is_money(column: str) -> Column:
    return parse_money(column).isNotNull()


def _is_installation_status(column: str) -> Column:
    status = clean(column)
    return status.isin(V.PENDING, V.INSTALLED, V.REMOVED) | status.contains(
        V.ALREADY_EQUIPPED
    )


# Validation predicates for non-blank values, keyed by table and raw column.
VALIDATION_RULES: dict[type[Extract], dict[str, Callable[[str], Column]]] = {
    Contracts: {
        "cpf": lambda column: F.length(digits(column)).isin(*TAX_NUMBER_DIGITS),
        "placa": _is_plate,
        "valor_fipe": _is_money,
    },
    FleetLog: {
        "placa": _is_plate,
        "imei_aparelho": lambda column: F.length(digits(column)) == IMEI_DIGITS,
        "valor_instalacao": _is_money,
        "status_envio": lambda column: clean(column).isin(
            V.PENDING, V.SENT, V.DELIVERED, V.NO_SHIPPING
        ),
        "status_instalacao": _is_installation_status,
        "termo_assinado": lambda column: clean(column).isin(V.YES, V.NO),
    },
    Installers: {"valor_leves": _is_money, "valor_pesados": _is_money},
}


def validate(extract: Extract, audit_dir: str | None = None) -> DataFrame:
    """Write a table's invalid rows with their ``failed_columns`` and return validation counts per column.

    Invalid values are counted from the audit table, so only the much cheaper blank count rescans the
    raw table.
    """
    checks = VALIDATION_RULES[type(extract)]
    non_blank = {column: is_non_empty(trimmed(column)) for column in checks}
    failures = F.concat_ws(
        ",",
        *(
            F.when(non_blank[name] & ~check(name), name)
            for name, check in checks.items()
        ),
    )
    table = Table(extract.rows.sparkSession, audit_dir, f"{extract.name}_invalid_rows")
    invalid_counts = (
        table.replace(
            extract.rows.where(is_non_empty(failures)).withColumn(
                "failed_columns", F.split(failures, ",")
            )
        )
        .select(F.explode("failed_columns").alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("invalid_rows"))
    )
    return (
        extract.rows.agg(
            F.count("*").alias("rows"),
            *(F.count_if(non_blank[name]).alias(name) for name in checks),
        )
        .unpivot("rows", list(checks), "column_name", "filled")
        .join(invalid_counts, "column_name", "left")
        .fillna({"invalid_rows": 0})
        .select(
            F.lit(extract.name).alias("source_table"),
            "column_name",
            (F.col("rows") - F.col("filled")).alias("blank_rows"),
            (F.col("filled") - F.col("invalid_rows")).alias("valid_rows"),
            "invalid_rows",
        )
    )


def bronze_value_validation(
    spark: SparkSession, bronze_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Count the blank, valid and invalid identifiers, amounts and statuses, and write the invalid rows.

    Cleaning silently turns an invalid value into a null or a separate group. This job reports how often that
    happens for each validated column, across all raw rows.
    """

    def validate_table(extract_cls: type[Extract]) -> DataFrame:
        return validate(extract_cls.read(spark, bronze_dir), audit_dir)

    return union_all(
        run_concurrently(
            spark, *(partial(validate_table, cls) for cls in VALIDATION_RULES)
        )
    )


def _unpivot_text_columns(extract: Extract) -> DataFrame:
    """Unpivot string columns to one row per value, tagged with its source table and column name."""
    columns = [field.name for field in extract.schema if field.dataType == StringType()]
    unpivoted = extract.rows.unpivot([], columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    return with_empty_groups(unpivoted, "column_name", columns).withColumn(
        "source_table", F.lit(extract.name)
    )


def bronze_column_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Profile every raw string column: missing values, distinct counts before and after cleaning, and max length.

    Values are pre-aggregated so that each distinct raw value is cleaned only once.
    """
    group_keys = ("source_table", "column_name")
    return (
        union_all(
            _unpivot_text_columns(extract_cls.read(spark, bronze_dir))
            for extract_cls in RAW_TABLES
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*group_keys, clean("value").alias("cleaned"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("value").alias("spellings"),
            F.max(F.length("value")).alias("length"),
        )
        .groupBy(*group_keys)
        .agg(
            total("rows").alias("row_count"),
            total("rows", where=F.isnull("cleaned")).alias("null_count"),
            total("rows", where=F.col("cleaned") == "").alias("empty_count"),
            F.sum("spellings").alias("distinct_raw"),
            F.count("cleaned").alias("distinct_clean"),
            F.max("length").cast("long").alias("max_length"),
        )
    )
