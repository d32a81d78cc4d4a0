"""Helpers for comparing a job's column names, types and rows against its reference SQL query."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.extracts import RAW_TABLES, DeliveredLines

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(bronze_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each raw table and any other Parquet file in ``bronze_dir``."""
    connection = duckdb.connect()
    for table in (*RAW_TABLES, DeliveredLines):
        path = Path(bronze_dir, f"{table.name}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT {', '.join(table.schema.names)} FROM '{files}'"
        )
    for file in filter(Path.is_file, Path(bronze_dir).glob("*.parquet")):
        connection.execute(f"CREATE VIEW IF NOT EXISTS {file.stem} AS FROM '{file}'")
    return connection


def sql_rows(sql: str, bronze_dir: str) -> list[tuple]:
    """Run a query against the raw tables in ``bronze_dir`` and return its rows."""
    with connect_duckdb(bronze_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the session or system time zone."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a column value, or a tuple for multiple columns, asserting that keys are unique."""
    rows = collect_rows(df.select(key, *columns))
    values = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12)
        return left == right and isinstance(left, datetime) == isinstance(
            right, datetime
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, bronze_dir: str) -> list[tuple]:
    """Assert that a result's schema and rows match a query over the same raw tables, and return the rows."""
    with connect_duckdb(bronze_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        rows = collect_rows(result)
        assert_same_rows(rows, expected.fetchall())
    return rows


def rows_scanned(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan "):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def bytes_shuffled(df: DataFrame) -> int:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of ``df``."""
    counts = (
        df.select(F.spark_partition_id(), F.hash("*"))
        .toArrow()[0]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(counts) / sum(counts)
