"""Ingest delivered CSV files as numbered lines for the bronze loaders to validate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.sources.extracts import DeliveredLines
from fleetlake.sources.ledger import Ledger
from fleetlake.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, files_dir: str) -> DeliveredLines:
    """Read ``<files_dir>/<raw table>/*.csv`` as lines with a file id and line number.

    Large files are split into blocks across tasks, so a line number is the position within its block plus the
    line count of all preceding blocks. The file id is a hash of name and content, so a resent file keeps its
    id and a corrected file gets a new one. Lines end in LF or CRLF, and a file's byte order mark is dropped.
    """
    path_parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    file_cols = (
        F.element_at(path_parts, index).alias(name)
        for index, name in ((-2, "origem"), (-1, "file_name"))
    )
    raw_lines = spark.read.text(
        files_dir,
        lineSep="\n",
        pathGlobFilter="*.[cC][sS][vV]",
        recursiveFileLookup=True,
    )
    lines = materialize(
        raw_lines.select(
            F.struct(*file_cols, "_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("texto"),
        )
    )
    file_window = Window.partitionBy("block.origem", "block.file_name")
    block_offsets = (
        lines.groupBy("block")
        .agg(
            F.count("*").alias("lines"),
            F.max("place").alias("last_place"),
            F.sum(F.xxhash64("texto").cast("decimal(20,0)")).alias("content"),
        )
        .select(
            "block",
            F.xxhash64(
                "block.origem", "block.file_name", F.sum("content").over(file_window)
            ).alias("id_arquivo"),
            (
                F.sum("lines").over(file_window.orderBy("block.file_block_start"))
                - F.col("last_place")
            ).alias("shift"),
        )
    )
    numbered = lookup_join(lines, block_offsets, "block", "inner").withColumn(
        "num_linha", F.col("place") + F.col("shift")
    )
    return DeliveredLines(
        numbered.select(
            "id_arquivo", "num_linha", "block.origem", "texto", "block.file_name"
        )
    )


def land_files(
    spark: SparkSession, files_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Append the lines of newly delivered CSV files to the landing table and return the full table.

    Expects one directory per raw table, such as ``base_frota/2025-06-01.csv``. Landing the same files again
    is a no-op.
    """
    lines = read_numbered_lines(spark, files_dir).rows
    landing_table = Ledger(spark, landing_dir, DeliveredLines.name, lines.schema)
    landing_table.append_new(lines, DeliveredLines.line_key)
    return landing_table.read().select(
        "origem", "file_name", "num_linha", "texto", "id_arquivo"
    )
