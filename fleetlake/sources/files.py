"""Small-file utilities built on the Hadoop FileSystem API, so they support any location Spark can read."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of all files under the paths without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), "length", "modificationTime"
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata hash that changes whenever a file under the paths is added, removed or rewritten."""
    return str(
        list_files(spark, *paths)
        .agg(F.sum(F.xxhash64("*").cast("decimal(20,0)")))
        .first()[0]
    )


class Folder:
    """A directory on any Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of any session's working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern)) or []
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a relative path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry to another relative path, which must not already exist."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a temporary file and rename, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
