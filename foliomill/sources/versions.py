"""Versioned output folders with atomic commits."""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from foliomill.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Versions:
    """A folder of numbered versions, each visible to readers once its commit marker exists.

    A writer populates a new subfolder and writes the marker last, so readers never see partial
    output. Nothing is renamed, which makes this safe on object stores, and nothing is deleted.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self.root}/version={version}"

    def begin(self) -> int:
        """Reserve a version number not used by any earlier attempt, committed or not."""
        version = max(self._started(), default=-1) + 1
        filesystem.make_folder(self.spark, self.folder(version))
        return version

    def commit(self, version: int) -> None:
        """Commit ``version`` by writing its marker file."""
        filesystem.write_text(
            self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}", ""
        )

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the folder of a new version, and commit it if the block exits without an error."""
        version = self.begin()
        yield self.folder(version)
        self.commit(version)

    def is_committed(self, version: int) -> bool:
        """Return whether ``version`` has a commit marker."""
        return filesystem.exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [version for version in self._started() if self.is_committed(version)]

    def newest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next(filter(self.is_committed, reversed(self._started())), -1)

    def current(self, table: str) -> str:
        """Return the path of ``table`` in the latest committed version that contains it."""
        for version in reversed(self._started()):
            path = f"{self.folder(version)}/{table}"
            if self.is_committed(version) and filesystem.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"no table {table!r} has been published in {self.root}")

    def superseded(self, keep: Collection[int] = ()) -> list[str]:
        """Return the folders of older versions, committed or not, excluding those in ``keep``.

        The cutoff is the highest version in ``keep``, or by default the latest committed version.
        """
        latest = max(keep) if keep else self.newest()
        return [self.folder(v) for v in self._started() if v < latest and v not in keep]

    def _started(self) -> list[int]:
        names = filesystem.list_child_names(self.spark, self.root)
        matches = (re.fullmatch(r"version=([0-9]+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)
