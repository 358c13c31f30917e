"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Directories created by this process. No others are ever deleted.
_made_here: set[str] = set()


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        # Fetch the paths as a single string to avoid one Py4J call per array element.
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def publish(self, staging_dir: str, target: str) -> None:
        """Publish a completed staging directory with a single rename. `target` must not already exist."""
        staged_paths = [
            self._qualified(staging_dir),
            *self.glob(f"{staging_dir}/*=*/*=*"),
        ]
        self._rename(staging_dir, target)
        _made_here.update(
            self._qualified(target) + path.removeprefix(staged_paths[0])
            for path in staged_paths
        )

    def discard(self, path: str, trash_dir: str) -> None:
        """Delete a directory if this process published it; otherwise move it to `trash_dir` for its owner to review."""
        qualified_path = self._qualified(path)
        if qualified_path in _made_here:
            self._fs.delete(self._path(path), True)
            _made_here.remove(qualified_path)
        else:
            self._rename(path, f"{trash_dir}/{uuid.uuid4().hex}")

    @contextmanager
    def staging(self, sibling_path: str) -> Iterator[str]:
        """Yield a unique hidden staging path next to `sibling_path`. Delete it and any unpublished contents on exit."""
        staging_dir = posixpath.join(
            posixpath.dirname(sibling_path), f"_staging-{uuid.uuid4().hex}"
        )
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def _qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(
                f"{target} exists; is another job writing the same table?"
            )
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
