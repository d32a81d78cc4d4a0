"""Binary files that tasks write and read as streams, on any storage that Arrow can reach."""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

SHARD_BYTES = 256 << 20


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a full address as Hadoop writes it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


class ShardWriter:
    """Appends one task's records to files of about ``shard_bytes`` each.

    No two attempts of a task use the same name, so a retried or speculative task harms no other's
    files. A file counts only if the rows that name it were committed with its task.
    """

    def __init__(self, folder: str, suffix: str, shard_bytes: int):
        self._files, self._folder = locate(folder)
        self._pattern = f"part-{TaskContext.get().partitionId():06d}-{{:04d}}-{uuid.uuid4().hex}{suffix}"
        self._shard_bytes, self._shards = shard_bytes, 0
        self._name, self._offset = "", 0
        self._stream: pa.NativeFile | None = None

    def __enter__(self) -> "ShardWriter":
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def append(self, record: bytes) -> tuple[str, int]:
        """Write a record, never across two files, and return the name of its file and its offset there."""
        if self._stream is None or self._offset >= self._shard_bytes:
            self._close()
            self._name, self._offset = self._pattern.format(self._shards), 0
            self._shards += 1
            self._files.create_dir(self._folder)
            self._stream = self._files.open_output_stream(
                f"{self._folder}/{self._name}", None, buffer_size=1 << 20
            )
        self._stream.write(record)
        self._offset += len(record)
        return self._name, self._offset - len(record)

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()
