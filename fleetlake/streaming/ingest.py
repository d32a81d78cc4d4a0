"""Streaming ingestion of the logistics log into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.dates import utc_day
from fleetlake.functions.text import empty_as_null
from fleetlake.sources.extracts import LOAD_TIME, FleetLog
from fleetlake.sources.ledger import Ledger
from fleetlake.sources.scratch import new_run_folder
from fleetlake.streaming.runner import run_stream


def stream_log_ingest(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate log rows and append them to a bronze table partitioned by load day.

    Duplicates share a load time, so a batch is checked only against the partitions for its own days.
    Deduplicating against the table catches duplicates however late they arrive, even with a new
    checkpoint. Other jobs can use ``state_dir`` as their bronze location. Returns daily counts of
    stored rows, distinct loads and distinct plates.
    """
    state_dir = state_dir or new_run_folder(spark)
    log = FleetLog.stream(spark, landing_dir, files_per_batch).rows.withColumn(
        "load_day", utc_day(LOAD_TIME)
    )
    table = Ledger(spark, state_dir, FleetLog.name, log.schema, day_column="load_day")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        table.append_new(batch.distinct(), FleetLog.schema.names)

    run_stream(log, ingest_batch, f"{state_dir}/_checkpoints/log_ingest", interval)
    return (
        table.read()
        .groupBy("load_day")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(LOAD_TIME).alias("loads"),
            F.count_distinct(empty_as_null(FleetLog.field("placa"))).alias("plates"),
        )
    )
