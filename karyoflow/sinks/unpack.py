"""Unpack tables of ingested file contents to storage for use by file-based jobs."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, replace

from karyoflow.operators.ordering import position_ordering, with_row_number
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.sinks.text import write_text
from karyoflow.sources.bam import FILE_SCHEMA
from karyoflow.storage.files import Files
from karyoflow.storage.scratch import materialize
from karyoflow.storage.task_files import TaskFiles, task_files


def safe_file_name(file_id: int, name: str) -> str:
    """Return a sanitized name, unique per ``file_id``, with no path separators, globs or hidden-file prefix."""
    return f"{file_id}-{re.sub(r'[^A-Za-z0-9_.-]', '_', name)[-100:]}"


@dataclass(frozen=True)
class UnpackedText:
    """Text files unpacked from a table of lines, with mappings back to the source rows."""

    paths: list[str]
    names: DataFrame
    line_numbers: DataFrame | None

    def with_source_names(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Map ``file_name`` from the on-disk name plus ``suffix`` back to the name in the source table."""
        names_df = self.names.withColumn("disk_name", concat("disk_name", lit(suffix)))
        renamed_df = df.withColumnRenamed("file_name", "disk_name").join(
            names_df, "disk_name"
        )
        return renamed_df.select(*df.columns)

    def with_source_lines(self, df: DataFrame) -> DataFrame:
        """Restore the source ``file_name`` and ``line_no``. Line numbers differ if the source numbering has gaps."""
        renamed_df = self.with_source_names(df)
        if self.line_numbers is None:
            return renamed_df
        renumbered_df = renamed_df.withColumnRenamed("line_no", "ordinal").join(
            self.line_numbers, ["file_name", "ordinal"]
        )
        return renumbered_df.select(*df.columns)


def unpack_lines(lines_df: DataFrame, folder: str) -> UnpackedText:
    """Write a table of ``file_name``, ``line_no`` and ``line_text`` as one text source per file name."""
    line_no = col("line_no")
    is_contiguous = (F.min(line_no) == 1) & (F.max(line_no) == count("*"))
    # Collects only one row per output file, comparable to the file listing Spark itself keeps for a job.
    file_stats = sorted(lines_df.groupBy("file_name").agg(is_contiguous).collect())
    name_rows = [
        (file_no, name, safe_file_name(file_no, name))
        for file_no, (name, _) in enumerate(file_stats)
    ]
    names_df = create_local_dataframe(
        lines_df.sparkSession,
        name_rows,
        "file_no int, file_name string, disk_name string",
    )
    output_names = {file_no: disk_name for file_no, _, disk_name in name_rows}
    write_text(
        lines_df.join(names_df, "file_name"),
        folder,
        output_names,
        "file_no",
        ["line_no"],
        "line_text",
    )
    line_numbers_df = None
    if not all(contiguous for _, contiguous in file_stats):
        line_numbers_df = with_row_number(
            lines_df.select("file_name", "line_no"),
            position_ordering(["file_name"], "line_no"),
        )
    return UnpackedText(
        [f"{folder}/{name}" for name in output_names.values()],
        names_df,
        line_numbers_df,
    )


def unpack_fasta(records_df: DataFrame, folder: str) -> str:
    """Write a table of ``record_id`` and ``record_text`` as one FASTA source and return its path."""
    text = col("record_text")
    # Header lines delimit FASTA records: a row without a header would merge into the previous record,
    # and a sequence line that begins with ">" would split its record unless it is indented.
    valid_df = records_df.filter(text.startswith(">"))
    write_text(
        valid_df,
        folder,
        {0: "genome.fa"},
        lit(0),
        ["record_id"],
        replace(text, lit("\n>"), lit("\n >")),
    )
    return f"{folder}/genome.fa"


def unpack_bam_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes``, skipping existing files; return ``file_id``, ``sample_id`` and ``path``."""
    storage = Files(files.sparkSession)
    storage.make_folder(folder)
    contents_df = files.select("file_id", "sample_id", "file_name", "file_bytes")
    write_file = partial(
        _write_file,
        folder=storage.qualify(folder),
        files=task_files(files.sparkSession),
    )
    return materialize(
        flat_map_rows(contents_df, write_file, FILE_SCHEMA, batch_rows=4)
    )


def _write_file(file: Record, folder: str, files: TaskFiles) -> Iterator[Record]:
    path = f"{folder}/{safe_file_name(file['file_id'], file['file_name'])}"
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    filesystem, target_path = files.resolve(path)
    if not filesystem.get_file_info(target_path).is_file:
        with files.create(temp_path) as stream:
            stream.write(file["file_bytes"])
        filesystem.move(files.resolve(temp_path)[1], target_path)
    yield {"file_id": file["file_id"], "sample_id": file["sample_id"], "path": path}
