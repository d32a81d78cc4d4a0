"""Load delivered CSV files line by line, so that a malformed line or file never fails a load.

Every data line is either accepted or quarantined with the first rejection reason that applies:

``header``  its file targets an unknown table, or line 1 is missing or is not that table's header;
``format``  its quoting is malformed, or it has the wrong number of fields;
``type``    its load timestamp or year cannot be parsed.

Spark's CSV parser silently repairs malformed quoting, so the lines are matched against a regex
instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampType

from fleetlake.functions.measures import total
from fleetlake.functions.parsing import parse_stamp, parse_year
from fleetlake.functions.text import is_non_empty, map_values
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.reshape import union_all
from fleetlake.session import run_concurrently
from fleetlake.sources.extracts import (
    LOAD_TIME,
    RAW_TABLES,
    BrandKeywords,
    Contracts,
    DeliveredLines,
    Extract,
    FleetLog,
    Installers,
)
from fleetlake.sources.intake import IncrementalSource
from fleetlake.sources.ledger import Ledger
from fleetlake.sources.lookups import key_pushdown_filter
from fleetlake.sources.scratch import cached, materialize
from fleetlake.sources.tables import KeyedTable, Table

REJECTION_REASONS = ("header", "format", "type")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Possessive quantifiers keep matching linear and avoid a stack overflow on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def deduplicate_lines(delivered: DeliveredLines) -> DataFrame:
    """Deduplicate lines, adding an occurrence count (``copies``) and whether the file's header is valid."""
    expected_header = map_values(
        "origem",
        {extract.name: ",".join(extract.schema.names) for extract in RAW_TABLES},
    )
    is_valid_header = F.col("texto").isin(
        expected_header, F.concat(F.lit(_BYTE_ORDER_MARK), expected_header)
    )
    file_key = F.struct("id_arquivo", "origem").alias("file")
    valid_files = delivered.rows.where(
        (F.col("num_linha") == 1) & is_valid_header
    ).select(file_key, F.lit(True).alias("header_ok"))
    lines = delivered.rows.groupBy(*DeliveredLines.schema.names).agg(
        F.count("*").alias("copies")
    )
    return lookup_join(
        lines.select("*", file_key), valid_files.distinct(), "file"
    ).fillna({"header_ok": False})


def _split(line_col: str) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )


def _unquote_field(position: Column | int) -> Column:
    """Return the unquoted value at ``position`` in ``fields``, or null for an empty field without quotes."""
    field = F.get("fields", position)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def _cast_fields(extract: type[Extract]) -> dict[str, Column]:
    """Map each column in the table's schema to its typed value from ``fields``."""
    parsers = {TimestampType(): parse_stamp, IntegerType(): parse_year}
    return {
        column.name: parsers.get(column.dataType, lambda text: text)(
            _unquote_field(position)
        )
        for position, column in enumerate(extract.schema)
    }


def _get_column_position(column: str) -> Column:
    """Return the column's index in the line's target table, or null if the table has no such column."""
    positions = {
        extract.name: extract.schema.names.index(column)
        for extract in RAW_TABLES
        if column in extract.schema.names
    }
    return map_values("origem", positions)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and a rejection ``reason`` (null if accepted) to the output of :func:`deduplicate_lines`."""
    is_well_formed = F.concat_ws(",", "fields") == F.col("texto")
    expected_field_count = map_values(
        "origem", {extract.name: len(extract.schema) for extract in RAW_TABLES}
    )
    timestamp_position = _get_column_position(LOAD_TIME)
    year = _unquote_field(_get_column_position("ano_de_fabricacao"))
    reason = (
        F.when(~F.col("header_ok"), "header")
        .when(~is_well_formed | (F.size("fields") != expected_field_count), "format")
        .when(
            timestamp_position.isNotNull()
            & parse_stamp(_unquote_field(timestamp_position)).isNull(),
            "type",
        )
        .when(is_non_empty(year) & parse_year(year).isNull(), "type")
    )
    return lines.withColumn("fields", _split("texto")).withColumn("reason", reason)


def read_affected_files(source: IncrementalSource) -> DeliveredLines:
    """Read every file with newly landed lines in full, since validating a line requires its file's header."""
    if source.new is source.all:
        return source.all
    file_key = F.struct("id_arquivo", "origem").alias("file")
    affected_files = materialize(source.new.rows.select(file_key).distinct())
    candidate_lines = source.all.rows.where(
        key_pushdown_filter("id_arquivo", affected_files.select("file.id_arquivo"))
    )
    return DeliveredLines(
        lookup_join(
            candidate_lines.select("*", file_key), affected_files, "file", "left_semi"
        ).drop("file")
    )


def load_deliveries(
    spark: SparkSession,
    landing_dir: str,
    extract: type[Extract],
    bronze_dir: str | None,
) -> DataFrame:
    """Append one table's accepted records to bronze and its rejected lines to quarantine.

    Only files with newly landed lines are read. Both tables are keyed by source file and line
    number, so the load is idempotent. Returns the bronze table.
    """
    key = DeliveredLines.line_key
    table = Ledger(
        spark,
        bronze_dir,
        extract.name,
        StructType([*DeliveredLines.schema[: len(key)], *extract.schema]),
    )
    checkpoint = Table(spark, bronze_dir, f"{extract.name}_intake")
    source = IncrementalSource(
        spark,
        DeliveredLines,
        landing_dir,
        checkpoint,
        extract.name if table.exists else None,
    )
    lines = deduplicate_lines(
        read_affected_files(source).where(F.col("origem") == extract.name)
    ).where("num_linha > 1")
    rejected_text = F.when(F.isnotnull("reason"), F.col("texto")).alias("texto")
    validated = validate_lines(lines).select(*key, "reason", rejected_text, "fields")
    accepted = validated.where(F.isnull("reason")).select(
        *key, *(value.alias(name) for name, value in _cast_fields(extract).items())
    )
    rejected = validated.where(F.isnotnull("reason")).drop("fields")
    quarantine = Ledger(
        spark, bronze_dir, f"{extract.name}_quarantine", rejected.schema
    )
    with cached(validated):
        run_concurrently(
            spark,
            lambda: table.append_new(accepted, key),
            lambda: quarantine.append_new(rejected, key),
        )
    source.commit(extract.name)
    return table.read()


def bronze_load_members(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load the delivered contract files into bronze, quarantining invalid files and lines."""
    return load_deliveries(spark, landing_dir, Contracts, bronze_dir)


def bronze_load_fleet_log(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load the delivered logistics files into bronze, quarantining invalid files and lines."""
    return load_deliveries(spark, landing_dir, FleetLog, bronze_dir)


def bronze_load_installers(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load the delivered installer lists into bronze, quarantining invalid files and lines."""
    return load_deliveries(spark, landing_dir, Installers, bronze_dir)


def bronze_load_brand_keywords(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load the delivered keyword dictionaries into bronze, quarantining invalid files and lines."""
    return load_deliveries(spark, landing_dir, BrandKeywords, bronze_dir)


def bronze_load_manifest(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Upsert each delivered file's header status and resent, rejected and accepted line counts.

    One row per file and target table. Each data line is counted once, as accepted or by rejection reason, so
    the sender can be told exactly what was rejected. Only files with newly landed lines are recomputed.
    """
    table = KeyedTable(spark, bronze_dir, "load_manifest", ["id_arquivo", "origem"])
    source = IncrementalSource(
        spark,
        DeliveredLines,
        landing_dir,
        Table(spark, bronze_dir, f"{table.name}_intake"),
        table.origin,
    )
    is_data = F.col("num_linha") > 1
    manifest = (
        validate_lines(deduplicate_lines(read_affected_files(source)))
        .groupBy("id_arquivo", "origem", "header_ok")
        .agg(
            total(F.col("copies") - 1).alias("resent_lines"),
            F.count_if(is_data).alias("data_lines"),
            *(
                F.count_if(is_data & (F.col("reason") == reason)).alias(
                    f"rejected_{reason}"
                )
                for reason in REJECTION_REASONS
            ),
            F.count_if(is_data & F.isnull("reason")).alias("accepted"),
        )
    )
    table.upsert(manifest)
    source.commit(table.origin)
    return table.read()


def run_bronze_loads(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load all four raw tables, update the manifest, and return each table's row count."""

    def load_and_count(extract: type[Extract]) -> DataFrame:
        bronze_df = load_deliveries(spark, landing_dir, extract, bronze_dir)
        return bronze_df.agg(
            F.lit(extract.name).alias("table_name"), F.count("*").alias("row_count")
        )

    load_tasks = (partial(load_and_count, extract) for extract in RAW_TABLES)
    *counts, _ = run_concurrently(
        spark,
        *load_tasks,
        partial(bronze_load_manifest, spark, landing_dir, bronze_dir),
    )
    return union_all(counts)
