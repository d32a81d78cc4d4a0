"""Fault injection that fails a run after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from fleetlake.sources.files import Folder


class CommitFailureInjector:
    """Intercepts commit file writes and fails them for the tables a test specifies."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._commits_left: dict[str, int] = {}
        original_write_text = Folder.write_text

        def write_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.path in self._commits_left:
                if not self._commits_left[folder.path]:
                    raise OSError("stopped for the test")
                self._commits_left[folder.path] -= 1
            original_write_text(folder, name, text)

        monkeypatch.setattr(Folder, "write_text", write_or_fail)

    @contextmanager
    def of(self, table_path: str, after: int = 0) -> Iterator[None]:
        """Allow ``after`` commits to the table, fail the next, and assert that the block raises that error."""
        self._commits_left[table_path] = after
        with pytest.raises(Exception, match="stopped for the test"):
            yield
        del self._commits_left[table_path]
