"""File operations on any filesystem that Spark can access.

Jobs list, check and rename files through the Hadoop FileSystem API, using the session's configuration.
Tasks that need a file's raw bytes use `karyoflow.storage.task_files`.
"""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

Paths = str | os.PathLike | Iterable[str | os.PathLike]


class Files:
    """Filesystem metadata operations. Content access is limited to a file's leading bytes."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(os.fspath(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves identically on every node."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def settings(self, pattern: str) -> dict[str, str]:
        """Return the Hadoop configuration entries whose keys match a regular expression."""
        entries = self._strings(
            self._configuration.getValByRegex(pattern).entrySet().toArray()
        )
        return dict(entry.split("=", 1) for entry in entries)

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file for format detection."""
        filesystem, hadoop_path = self._resolve(path)
        with closing(filesystem.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def is_folder(self, path: str) -> bool:
        """Check whether an existing path is a directory."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.getFileStatus(hadoop_path).isDirectory()

    def children(self, folder: str) -> dict[str, str]:
        """Map non-hidden entry names to full paths, sorted by name. A missing directory returns an empty dict."""
        filesystem, hadoop_path = self._resolve(folder)
        paths = (
            self._paths(filesystem.listStatus(hadoop_path))
            if filesystem.exists(hadoop_path)
            else []
        )
        paths_by_name = {posixpath.basename(path): path for path in paths}
        return {
            name: path
            for name, path in paths_by_name.items()
            if not name.startswith(("_", "."))
        }

    def match(self, patterns: Paths) -> list[str]:
        """Expand paths or glob patterns to fully qualified paths. Raises `FileNotFoundError` if any has no match."""
        matches = []
        for pattern in (
            [patterns] if isinstance(patterns, str | os.PathLike) else patterns
        ):
            filesystem, hadoop_path = self._resolve(pattern)
            if filesystem.exists(hadoop_path):
                matches.append(filesystem.makeQualified(hadoop_path).toString())
            elif statuses := filesystem.globStatus(hadoop_path):
                matches += self._paths(statuses)
            else:
                raise FileNotFoundError(pattern)
        return list(dict.fromkeys(matches))

    def _paths(self, statuses) -> list[str]:
        return sorted(
            self._strings(
                getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
            )
        )

    def _strings(self, java_array) -> list[str]:
        # Concatenate in the JVM to keep the number of Py4J calls constant, regardless of array length.
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return list(filter(None, joined.split("\0")))

    def make_folder(self, folder: str) -> None:
        """Create a directory and any missing parents."""
        filesystem, hadoop_path = self._resolve(folder)
        filesystem.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories. The file must not already exist."""
        filesystem, hadoop_path = self._resolve(path)
        filesystem.create(hadoop_path, False).close()

    def refuse_existing(self, paths: Iterable[str]) -> None:
        """Raise `FileExistsError` if any of the paths already exists."""
        for path in paths:
            if self.exists(path):
                raise FileExistsError(f"refusing to overwrite {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self.refuse_existing([target])
        filesystem, hadoop_path = self._resolve(target)
        filesystem.mkdirs(hadoop_path.getParent())
        if not filesystem.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory, and delete it and any remaining contents on exit."""
        staging_dir = self.qualify(f"{parent}/_staging-{uuid.uuid4().hex}")
        filesystem, hadoop_path = self._resolve(staging_dir)
        filesystem.mkdirs(hadoop_path)
        try:
            yield staging_dir
        finally:
            filesystem.delete(hadoop_path, True)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary directory that is deleted when the Spark application exits."""
        temp_dir = self.qualify(f"{parent}/karyoflow-{uuid.uuid4().hex}")
        filesystem, hadoop_path = self._resolve(temp_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return temp_dir
