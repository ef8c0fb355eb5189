"""BGZF (block gzip) compression, which keeps text files splittable."""

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import SparkSession

from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.sources.bgzf import END_BLOCK
from karyoflow.storage.files import Files
from karyoflow.storage.task_files import TaskFiles, task_files

BGZF_SUFFIX = ".bgz"
# A payload of this size fits in one block even if it is incompressible.
_BLOCK_DATA_BYTES = 0xFF00
_HEADER = END_BLOCK[:16]


def block_gzip(spark: SparkSession, sources: Sequence[str], out_dir: str) -> list[str]:
    """Compress part-file directories to ``<out_dir>/<name>.bgz``, one task per part, and return the new directories."""
    files = Files(spark)
    targets = {
        source: f"{out_dir}/{posixpath.basename(source)}{BGZF_SUFFIX}"
        for source in sources
    }
    files.refuse_existing(targets.values())
    parts = [
        (index, part)
        for index, source in enumerate(targets)
        for part in files.children(source).values()
    ]
    with files.staging(out_dir) as staging_dir:
        tasks = create_local_dataframe(
            spark, parts, "number int, part string"
        ).repartition(max(len(parts), 1))
        compress = partial(_compress_part, folder=staging_dir, files=task_files(spark))
        for index, part, tmp_path in flat_map_rows(
            tasks, compress, "number int, part string, packed string"
        ).collect():
            files.rename(
                tmp_path,
                f"{staging_dir}/{index}/{posixpath.basename(part)}{BGZF_SUFFIX}",
            )
        for index, target in enumerate(targets.values()):
            files.make_folder(f"{staging_dir}/{index}")
            files.rename(f"{staging_dir}/{index}", target)
    return list(targets.values())


def _compress_part(work: Record, folder: str, files: TaskFiles) -> Iterator[Record]:
    # Each task attempt writes to a unique file, so retries cannot conflict.
    path = f"{folder}/{uuid.uuid4().hex}"
    with files.open(work["part"]) as input_file, files.create(path) as output_file:
        while data := input_file.read(_BLOCK_DATA_BYTES):
            body = zlib.compress(data, wbits=-zlib.MAX_WBITS) + struct.pack(
                "<II", zlib.crc32(data), len(data)
            )
            output_file.write(
                _HEADER + struct.pack("<H", len(_HEADER) + len(body) + 1) + body
            )
        output_file.write(END_BLOCK)
    yield {**work, "packed": path}
