"""Incremental ingestion: track which files of a raw table have been loaded into a target table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.extracts import Extract
from fleetlake.sources.files import list_files
from fleetlake.sources.tables import Table


class IncrementalSource:
    """One run's view of a raw table: ``all`` rows, and the ``new`` rows from files not listed in ``manifest``.

    Files are identified by path, size and modification time, and ingested files are not reopened. The manifest
    is valid only for the ``origin`` it was committed with, so a rebuilt target table reingests everything.
    Files are also reingested if a run stops before :meth:`commit`, so processing must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        src: type[Extract],
        source_dir: str,
        manifest: Table,
        origin: str | None,
    ):
        self._record = manifest
        # List files before reading, so a file that arrives in between is not marked as ingested without being read.
        self._files = list_files(spark, src.locate(spark, source_dir))
        self.all = self.new = src.read(spark, source_dir)
        if manifest.exists and manifest.notes["of"] == origin:
            new_files_df = self._files.exceptAll(manifest.read())
            self.new = self.all.where(
                F.col("_metadata.file_path").isin(
                    [file.path for file in new_files_df.collect()]
                )
            )
            self._files = new_files_df.union(manifest.read())

    def commit(self, origin: str) -> None:
        """Mark all of this run's files as ingested in the manifest."""
        self._record.replace(self._files.hint("rebalance"), of=origin)
