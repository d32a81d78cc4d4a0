"""Date validation: report unparseable date strings and fail on them in strict mode."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import total
from fleetlake.functions.parsing import parse_date
from fleetlake.sources.extracts import LOAD_TIME, Contracts, Extract, FleetLog
from fleetlake.sources.tables import Table

logger = logging.getLogger(__name__)

BIRTH_DATE = "dt_nascimento"
CONTRACT_DATE = "dt_contrato"
LOG_DATES = ("dt_envio", "dt_entrega", "dt_instalacao")


class UnreadableDatesError(ValueError):
    """Raised when unparseable date strings are found in strict mode."""


def find_unreadable_dates(extract: Extract, columns: Sequence[str]) -> DataFrame:
    """Return each distinct unparseable date in the given raw columns, with its count and first and last load times.

    Cardinality is low, so values are aggregated first and each is parsed only once.
    """
    invalid_count = F.when(parse_date("raw_value").isNull(), F.count("*"))
    return (
        extract.rows.unpivot(LOAD_TIME, list(columns), "column_name", "raw_value")
        .where(F.isnotnull("raw_value"))
        .groupBy(F.lit(extract.name).alias("source_table"), "column_name", "raw_value")
        .agg(
            invalid_count.alias("row_count"),
            F.min(LOAD_TIME).alias("first_seen"),
            F.max(LOAD_TIME).alias("last_seen"),
        )
        .where("row_count > 0")
    )


def report_unreadable_dates(
    invalid_dates_df: DataFrame, report_table: Table, strict: bool = False
) -> DataFrame:
    """Write the unparseable dates to the report table. If there are any, log a warning, or raise when ``strict``."""
    report_df = report_table.replace(invalid_dates_df)
    if invalid_count := report_df.agg(total("row_count")).first()[0]:
        message = f"{invalid_count} date values cannot be read; they are listed in {report_table.path}"
        if strict:
            raise UnreadableDatesError(message)
        logger.warning(message)
    return report_df


def strict_date_gate(
    spark: SparkSession,
    bronze_dir: str,
    audit_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find every date string that would fail strict parsing.

    The warehouse parses these dates as null. All rows are checked, including superseded ones, and the
    results are stored. With ``strict``, any unparseable date raises :class:`UnreadableDatesError`;
    silver jobs in strict mode call this before replacing a table.
    """
    contract_errors_df = find_unreadable_dates(
        Contracts.read(spark, bronze_dir), [BIRTH_DATE, CONTRACT_DATE]
    )
    log_errors_df = find_unreadable_dates(FleetLog.read(spark, bronze_dir), LOG_DATES)
    return report_unreadable_dates(
        contract_errors_df.unionByName(log_errors_df),
        Table(spark, audit_dir, "unreadable_dates"),
        strict,
    )
