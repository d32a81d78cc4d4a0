"""CSV exports of the silver and gold layers.

A table's files are always published directly under ``<export_dir>/<name>/``. A new export is written to
``_staging`` and validated against its source table before being moved into place. The previous export is
archived under ``_earlier`` for retention cleanup.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import total
from fleetlake.gold.marts import PORTFOLIO, sort_for_display
from fleetlake.operators.reshape import union_all
from fleetlake.plans.refresh import MARTS, if_stored, store_gold, store_silver
from fleetlake.session import run_concurrently
from fleetlake.sources.csv_files import read_csv, write_csv
from fleetlake.sources.files import Folder
from fleetlake.sources.scratch import new_run_folder


class ExportMismatchError(RuntimeError):
    """Raised when the exported files do not match the source table."""


def verify_copy(rows: DataFrame, copy_df: DataFrame, name: str) -> None:
    """Raise unless both DataFrames contain the same rows, including duplicates.

    Compares sums of row hashes to avoid shuffling the rows. Spark's hash skips nulls, so each
    column's null flag is hashed too.
    """
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes_df = rows.select(row_hash.alias("digest")).union(
        copy_df.select(-row_hash)
    )
    if signed_hashes_df.agg(F.sum("digest")).first()[0]:
        raise ExportMismatchError(f"The CSV files of {name} differ from the table")


def export_csv(rows: DataFrame, export_dir: str | None, name: str) -> DataFrame:
    """Write, verify and publish a DataFrame as CSV, preserving row order. Return the data read from the export."""
    spark = rows.sparkSession
    export_root = Folder(spark, export_dir or new_run_folder(spark))
    run_path = f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    write_csv(rows, f"{export_root.path}/_staging/{run_path}")
    verify_copy(
        rows,
        read_csv(spark, f"{export_root.path}/_staging/{run_path}", rows.schema),
        name,
    )
    if export_root.has(name):
        export_root.rename(name, f"_earlier/{run_path}")
    export_root.rename(f"_staging/{run_path}", name)
    return read_csv(spark, f"{export_root.path}/{name}", rows.schema)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str | None
) -> dict[str, DataFrame]:
    """Export the tables concurrently, with marts in display order, and return the data read from each export."""
    ordered_dfs = {
        name: sort_for_display(name, df) if name in MARTS else df
        for name, df in tables.items()
    }
    tasks = (
        partial(export_csv, df, export_dir, name) for name, df in ordered_dfs.items()
    )
    return dict(zip(tables, run_concurrently(spark, *tasks)))


def export_silver_csv(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the dimension and fact tables as CSV, and count the rows, nulls and empty strings in each export.

    Missing silver tables are built first.
    """

    def profile_table(name: str, rows: DataFrame) -> DataFrame:
        null_count = sum(F.isnull(column).cast("int") for column in rows.columns)
        empty_count = sum(
            F.col(column).eqNullSafe("").cast("int")
            for column, dtype in rows.dtypes
            if dtype == "string"
        )
        return rows.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(null_count).alias("null_cells"),
            total(empty_count).alias("empty_cells"),
        )

    exported_dfs = export_tables(
        spark, store_silver(spark, bronze_dir, silver_dir, reuse=if_stored), export_dir
    )
    return union_all(profile_table(name, df) for name, df in exported_dfs.items())


def export_gold_csv(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the three marts as sorted CSV files for the dashboard, and return the portfolio read from its export.

    Missing tables are built first.
    """
    exported_dfs = export_tables(
        spark,
        store_gold(spark, bronze_dir, silver_dir, gold_dir, if_stored),
        export_dir,
    )
    return sort_for_display(PORTFOLIO, exported_dfs[PORTFOLIO])
