"""File access from Python tasks, using the Spark session's filesystem configuration.

Python workers have no JVM, so they read and write raw bytes through Arrow. The configuration Arrow needs to
resolve the same files as Hadoop is captured from the session on the driver and serialized with the task.
"""

import io
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, BinaryIO

import pyarrow.fs
from pyspark.sql import SparkSession

from karyoflow.storage.files import Files

# Maps Hadoop S3A configuration keys to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_PATH = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?(?=/))?(.*)", re.DOTALL)
_READ_BUFFER = 1 << 20


@dataclass(frozen=True)
class TaskFiles:
    """A serializable snapshot of the session's filesystem configuration, for file access within tasks."""

    working_folder: str
    settings: Mapping[str, str] = field(repr=False)

    def locate(self, path: str) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path of a file's physical location.

        A path without a scheme uses the default filesystem, and ``viewfs`` mount points are resolved.
        """
        scheme, authority, fs_path = _PATH.fullmatch(path).groups("")
        default_scheme, default_authority, working_dir = _PATH.fullmatch(
            self.working_folder
        ).groups("")
        if scheme in ("", default_scheme):
            scheme = default_scheme
            authority = authority or default_authority
        fs_path = (
            fs_path
            if fs_path.startswith("/")
            else f"{working_dir.rstrip('/')}/{fs_path}"
        )
        if scheme != "viewfs":
            return scheme, authority, fs_path
        mount = fs_path
        while mount:
            if target := self.settings.get(
                f"fs.viewfs.mounttable.{authority or 'default'}.link.{mount}"
            ):
                return self.locate(target.rstrip("/") + fs_path.removeprefix(mount))
            mount = mount.rpartition("/")[0]
        raise FileNotFoundError(f"no mount point holds {path}")

    def s3_options(self, bucket: str) -> dict[str, Any]:
        """Return the Arrow S3 options for a bucket. Per-bucket settings override global ones."""
        options = {
            option: self.settings.get(f"fs.s3a.bucket.{bucket}.{name}")
            or self.settings.get(f"fs.s3a.{name}")
            for name, option in _S3_OPTIONS.items()
        }
        return {option: value for option, value in options.items() if value}

    def resolve(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the Arrow filesystem for a path, and the path within that filesystem."""
        scheme, authority, fs_path = self.locate(path)
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), fs_path
        if scheme == "hdfs":
            return (
                pyarrow.fs.HadoopFileSystem(
                    f"hdfs://{authority}", 0, extra_conf=dict(self.settings)
                ),
                fs_path,
            )
        if scheme in ("s3", "s3a", "s3n"):
            return (
                pyarrow.fs.S3FileSystem(**self.s3_options(authority)),
                authority + fs_path,
            )
        filesystem, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return filesystem, root.rstrip("/") + fs_path

    def open(self, path: str) -> BinaryIO:
        """Open a file as a buffered, seekable stream of raw bytes."""
        filesystem, fs_path = self.resolve(path)
        return io.BufferedReader(filesystem.open_input_file(fs_path), _READ_BUFFER)

    def create(self, path: str) -> BinaryIO:
        """Create a file and open it for writing raw bytes."""
        filesystem, fs_path = self.resolve(path)
        return filesystem.open_output_stream(fs_path, compression=None)


def task_files(spark: SparkSession) -> TaskFiles:
    """Capture the session's current filesystem configuration."""
    files = Files(spark)
    return TaskFiles(files.qualify("."), files.settings(r"^(fs|dfs)\."))
