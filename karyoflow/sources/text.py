"""Read text files as numbered lines.

A source is a single file or a Spark output directory of ``part-*`` files ordered by name. Uncompressed and
block-gzipped (BGZF) files are read in splits; other compressed files are read by one task each.
"""

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    split,
    url_decode,
)

from karyoflow.errors import DamagedFileError
from karyoflow.operators.sizing import LookupTable, create_local_dataframe
from karyoflow.sources import bgzf
from karyoflow.storage.files import Files, Paths
from karyoflow.storage.scratch import materialize
from karyoflow.storage.task_files import TaskFiles, task_files

BYTE_ORDER_MARK = "\ufeff"
# Compressed size of a split; the decompressed text is about eight times as large.
BGZF_SPLIT_BYTES = 16 * 1024 * 1024

_PART_FILE_PATTERN = r"part-[0-9]{5}[^/]*"
_HEAD_BYTES = 512
# File extensions that Spark's built-in reader decompresses automatically.
_CODEC_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def list_sources(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve paths or glob patterns to sources. A directory expands to its children unless all are part files."""
    files = Files(spark)
    sources = []
    for path in files.match(paths):
        children = files.children(path) if files.is_folder(path) else {}
        sources += (
            [path]
            if all(re.fullmatch(_PART_FILE_PATTERN, name) for name in children)
            else children.values()
        )
    return list(dict.fromkeys(sources))


def read_lines(
    spark: SparkSession, paths: Paths, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read plain or compressed text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    ``columns`` are derived from ``line_text`` and replace it, which avoids materializing a large file in full.
    """
    return read_numbered_lines(spark, list_sources(spark, paths), columns).drop(
        "source", "folder_name"
    )


def read_numbered_lines(
    spark: SparkSession,
    sources: Iterable[str],
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read exact paths like `read_lines`, adding each ``source`` and its parent ``folder_name``.

    Lines are numbered without a shuffle, by adding the line counts of preceding input splits to a
    line's position within its own split. The lines are materialized first: Spark sizes splits by the
    number of cores currently available, so a second scan might use different split boundaries.
    """
    columns = columns or {"line_text": col("line_text")}
    lines = materialize(
        read_lines_with_sort_keys(spark, sources)
        .withColumns(columns)
        .select("path", "split", "serial", *columns)
    )
    preceding_splits = (
        Window.partitionBy(_source_path())
        .orderBy("path", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum("n_lines").over(preceding_splits), lit(0)) + 1 - col("first")
    )
    split_offsets = (
        lines.groupBy("path", "split")
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first"))
        .select(
            "path",
            "split",
            _source_path().alias("source"),
            *source_name_columns(),
            offset.alias("shift"),
        )
    )
    return lines.join(LookupTable(split_offsets).side, ["path", "split"]).select(
        "source",
        "folder_name",
        "file_name",
        (col("serial") + col("shift")).alias("line_no"),
        *columns,
    )


def read_lines_with_sort_keys(spark: SparkSession, sources: Iterable[str]) -> DataFrame:
    """Read ``line_text`` with the sort keys ``path``, ``split`` and ``serial``, which are valid within one scan.

    LF is the only line separator, and lines are not trimmed. A non-text file raises `DamagedFileError`.
    """
    classified = _classify_sources(Files(spark), sources)
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in classified.ordinary
    ]
    lines = (
        spark.read.schema("value string")
        .text(escaped_paths, lineSep="\n")
        .select(
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
        )
    )
    if classified.blocked:
        lines = lines.union(_read_bgzf_lines(spark, classified.blocked))
    lines = lines.withColumn("serial", monotonically_increasing_id())
    return (
        _restore_byte_order_marks(lines, classified.marked)
        if classified.marked
        else lines
    )


def source_name_columns() -> list[Column]:
    """Derive the source's ``folder_name`` and ``file_name`` from the ``path`` column of `read_lines_with_sort_keys`."""
    components = split(_source_path(), "/")
    return [
        element_at(components, -2).alias("folder_name"),
        element_at(components, -1).alias("file_name"),
    ]


def _file() -> Column:
    """Convert the ``path`` URI from `read_lines_with_sort_keys` to the format returned by `Files.qualify`."""
    return regexp_replace(
        url_decode(replace("path", lit("+"), lit("%2B"))), r"\A(\w+):///", "$1:/"
    )


def _source_path() -> Column:
    return regexp_replace(_file(), rf"/{_PART_FILE_PATTERN}\z", "")


@dataclass
class _ClassifiedSources:
    """Sources for Spark's reader (``ordinary``), their files with a BOM (``marked``) and BGZF file sizes (``blocked``)."""

    ordinary: list[str] = field(default_factory=list)
    marked: list[str] = field(default_factory=list)
    blocked: dict[str, int] = field(default_factory=dict)


def _classify_sources(files: Files, sources: Iterable[str]) -> _ClassifiedSources:
    """Classify sources by their leading bytes, since BGZF files have no consistent extension."""
    classified = _ClassifiedSources()
    for source in sources:
        parts = (
            list(files.children(source).values())
            if files.is_folder(source)
            else [files.qualify(source)]
        )
        head = files.head(parts[0], _HEAD_BYTES) if parts else b""
        if bgzf.is_bgzf_block(head):
            classified.blocked |= {part: files.size(part) for part in parts}
            continue
        if parts and parts[0].endswith(_CODEC_EXTENSIONS):
            head = _decompress_gzip_head(head)
        if b"\0" in head and "\ufffd" in head.decode(errors="replace")[:-1]:
            raise DamagedFileError(
                f"{source} is neither text nor compressed in a way that its name or BGZF explains"
            )
        classified.ordinary.append(source)
        if head.startswith(codecs.BOM_UTF8):
            classified.marked.append(parts[0])
    return classified


def _decompress_gzip_head(head: bytes) -> bytes:
    """Decompress the leading bytes of a gzip file. Other codecs and corrupt data are left to Spark's reader."""
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(head)
    except zlib.error:
        return b""


def _restore_byte_order_marks(lines: DataFrame, bom_paths: list[str]) -> DataFrame:
    """Restore the byte-order mark (BOM) that Spark's reader strips from the first line of each file."""
    lines = materialize(lines)
    first_lines = lines.filter((col("split") == 0) & _file().isin(bom_paths)).groupBy(
        "path"
    )
    first_lines = LookupTable(
        first_lines.agg(
            F.min("serial").alias("serial"), lit(BYTE_ORDER_MARK).alias("mark")
        )
    )
    restored_text = concat_ws("", "mark", "line_text").alias("line_text")
    return lines.join(first_lines.side, ["path", "serial"], "left").select(
        restored_text, "path", "split", "serial"
    )


def _read_bgzf_lines(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    starts = explode(sequence(lit(0), col("size") - 1, lit(BGZF_SPLIT_BYTES)))
    splits = create_local_dataframe(
        spark, sizes.items(), "path string, size long"
    ).select("path", starts.alias("start"))
    n_splits = sum(-(-size // BGZF_SPLIT_BYTES) for size in sizes.values())
    read_partition = partial(
        _read_splits, files=task_files(spark), split_bytes=BGZF_SPLIT_BYTES
    )
    lines = splits.repartition(n_splits).mapInArrow(
        read_partition, "line_text binary, path string, split long"
    )
    return lines.withColumn("line_text", col("line_text").cast("string"))


def _read_splits(
    batches: Iterator[pa.RecordBatch], files: TaskFiles, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        try:
            with files.open(path) as file:
                for lines in bgzf.read_split_lines(file, start, start + split_bytes):
                    sort_keys = {
                        "path": pa.repeat(quote(path, ":/"), len(lines)),
                        "split": pa.repeat(start, len(lines)),
                    }
                    yield pa.record_batch(
                        {"line_text": pa.array(lines, pa.binary()), **sort_keys}
                    )
        except DamagedFileError as error:
            raise DamagedFileError(f"{path}: {error}") from error
