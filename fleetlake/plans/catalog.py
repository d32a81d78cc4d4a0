"""Catalog views over the stored tables, so that Spark SQL and the dashboard can query a layer as a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.sources.files import Folder
from fleetlake.sources.tables import RETIRED, Versions


def _list_stored_tables(spark: SparkSession, layer_dir: str) -> list[Versions]:
    tables = (
        Versions(spark, layer_dir, name) for name in Folder(spark, layer_dir).names("*")
    )
    return [table for table in tables if table.exists]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _current_rows_sql(table: Versions) -> str:
    """Build a merge-on-read query over a table's live folders. Each upsert replaces earlier rows with the same key."""
    schema = StructType.fromJson(table.notes["schema"])
    dtypes = {
        _quote_identifier(column.name): column.dataType.simpleString()
        for column in schema
        if column.name[0] != "_"
    }
    select_list = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    join_condition = " AND ".join(
        f"old.{key} <=> new.{key}"
        for key in map(_quote_identifier, table.notes.get("keys", ()))
    )
    query = f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in dtypes.items())} WHERE false"
    for index, folder in enumerate(table.live_folders()):
        # An empty partitioned write produces no data files for Spark to infer the schema from.
        if Folder(table.spark, folder).names("[^_.]*"):
            folder_sql = (
                f"SELECT {select_list} FROM parquet.{_quote_identifier(folder)}"
            )
            unchanged_sql = f"SELECT * FROM ({query}) old ANTI JOIN ({folder_sql}) new ON {join_condition}"
            query = (
                f"{unchanged_sql} UNION ALL {folder_sql} WHERE {RETIRED} IS NULL"
                if index
                else folder_sql
            )
    return query


def register_table(
    spark: SparkSession, layer_dir: str, database: str, name: str
) -> None:
    """Create or update the view ``<database>.<name>`` over the current version of a stored table."""
    table = Versions(spark, Folder(spark, layer_dir).uri, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    # ALTER VIEW keeps the view available throughout, whereas CREATE OR REPLACE drops it first.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {_current_rows_sql(table)}"
    )


def register_layer(spark: SparkSession, layer_dir: str, database: str) -> DataFrame:
    """Register a view in ``database`` for the current version of each table in a layer, and list the views.

    A refresh does this automatically when given the database. After any other write, such as a merge, the views
    keep pointing to the previous versions until this job runs.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for table in _list_stored_tables(spark, layer_dir):
        if "schema" in table.notes:
            register_table(spark, layer_dir, database, table.name)
    return (
        spark.sql(f"SHOW VIEWS IN {_quote_identifier(database)}")
        .where("NOT isTemporary")
        .drop("isTemporary")
    )


def superseded_versions(spark: SparkSession, layer_dir: str) -> DataFrame:
    """List the folders in a layer that no current table version references, for retention cleanup."""
    folders = [
        (table.name, folder)
        for table in _list_stored_tables(spark, layer_dir)
        for folder in table.superseded_folders()
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
