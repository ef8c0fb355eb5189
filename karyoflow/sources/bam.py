"""Scan BAM files in parallel without an index.

Files are split into byte ranges, so one large file can use the whole cluster. Each split is decompressed
once, and its records are staged along with the split's start and end offsets. The offset of a split's
first record is guessed heuristically and accepted only if the previous split ends exactly there;
otherwise the split is re-read from where the previous one ended. A corrupt file must yield no reads,
so only staged records from accepted splits of valid files are returned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    last,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from karyoflow.errors import DamagedFileError
from karyoflow.operators.sizing import LookupTable, create_local_dataframe
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.sources.bam_records import (
    read_header,
    iter_record_batches,
    skip_to_likely_record,
)
from karyoflow.sources.bgzf import (
    MAX_BLOCK,
    BlockStream,
    get_validated_size,
    stream_from_next_block,
)
from karyoflow.storage.files import Files, Paths
from karyoflow.storage.scratch import materialize, materialize_with_metrics
from karyoflow.storage.task_files import TaskFiles, task_files

SPLIT_BYTES = 64 * 1024 * 1024
FILE_SCHEMA = "file_id long, sample_id long, path string"
RECORD_TYPES = {
    "read_name": "string",
    "flag": "int",
    "contig": "string",
    "start_pos": "long",
    "mapq": "int",
    "cigar": "string",
    "seq": "string",
    "qual": "string",
    "read_group": "string",
}

_FREE_TEXT_COLUMNS = ("read_name", "read_group")
_MIN_TASK_BYTES = 512 * 1024
_OPEN_COST_BYTES = 32 * 1024
_HEADER_SCHEMA = (
    f"{FILE_SCHEMA}, size long, first_record long, "
    "contigs array<struct<contig: string, contig_length: long>>, problem string"
)
_SPLIT_SCHEMA = (
    "file_id: long, sample_id: long, path: string, first_record: long, start: long, end: long, "
    "entry: long, exit: long, problem: string"
)
# Composite key identifying the records from one attempt at reading a split.
_ATTEMPT_KEYS = ["file_id", "start", "entry"]


def list_bam_files(
    spark: SparkSession,
    paths: Paths,
    sample_id: int,
    extensions: tuple[str, ...] = (".bam",),
) -> DataFrame:
    """List one sample's files for `scan_bam`, expanding directories to their entries that match ``extensions``."""
    files = Files(spark)
    file_paths = set()
    for path in files.match(paths):
        if files.is_folder(path) and not path.endswith(extensions):
            file_paths.update(
                child
                for child in files.children(path).values()
                if child.endswith(extensions)
            )
        else:
            file_paths.add(path)
    paths_df = create_local_dataframe(
        spark,
        [(sample_id, path) for path in sorted(file_paths)],
        "sample_id long, path string",
    )
    return paths_df.select(
        xxhash64("sample_id", "path").alias("file_id"), "sample_id", "path"
    )


@dataclass(frozen=True)
class BamScan:
    """The result of a BAM scan. ``files`` lists each file with its ``problem``, which is null if it is valid.

    ``sample_ids`` holds the samples that have at least one valid file.
    """

    files: DataFrame
    sample_ids: set[int]
    records: DataFrame

    def damaged(self) -> DataFrame:
        """Return the files that fail to decode completely, with the first error in ``problem``."""
        return self.files.where(col("problem").isNotNull()).drop("contigs")

    def intact(self) -> DataFrame:
        """Return the files that decode without errors."""
        return self.files.where(col("problem").isNull()).drop("problem")

    def dictionaries(self) -> DataFrame:
        """Return ``header_index``, unnormalized ``contig`` and ``contig_length`` for each valid file."""
        contigs_df = self.intact().select(
            "file_id", "sample_id", posexplode("contigs").alias("header_index", "entry")
        )
        return contigs_df.select("file_id", "sample_id", "header_index", "entry.*")

    def alignments(self) -> DataFrame:
        """Return all records from the valid files, without normalizing ``contig``."""
        text_columns = [
            name for name in _FREE_TEXT_COLUMNS if name in self.records.columns
        ]
        return self.records.withColumns(
            {name: make_valid_utf8(name) for name in text_columns}
        )


def scan_bam(
    files: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    columns: Sequence[str] = tuple(RECORD_TYPES),
) -> BamScan:
    """Validate files given as a unique ``file_id``, a ``sample_id`` and a ``path``, and decode ``columns``."""
    storage = task_files(files.sparkSession)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    paths_df = files.select("file_id", "sample_id", "path").repartition(parallelism)
    inspected_df = flat_map_rows(
        paths_df, partial(_inspect_file, storage=storage), _HEADER_SCHEMA
    )
    headers_df, metrics = materialize_with_metrics(
        inspected_df, n_bytes=F.sum(col("size") + _OPEN_COST_BYTES)
    )
    n_bytes = metrics["n_bytes"] or 0
    n_tasks = min(
        max(n_bytes // split_bytes + 1, parallelism), n_bytes // _MIN_TASK_BYTES + 1
    )
    # With few files, use smaller splits so that the largest file does not cause a straggler task.
    split_bytes = min(split_bytes, max(n_bytes // (4 * parallelism), _MIN_TASK_BYTES))

    initial_splits_df = (
        headers_df.where(col("problem").isNull())
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
        )
        .withColumn("end", least(col("start") + split_bytes, "size"))
        .withColumn(
            "entry",
            when(col("start") * MAX_BLOCK <= col("first_record"), col("first_record")),
        )
        .drop("contigs", "size")
    )
    attempt_dfs = [
        _stage_splits(initial_splits_df.repartition(n_tasks), columns, storage)
    ]
    splits = _validate_split_chain(_get_split_outcomes(attempt_dfs[0]))
    while n_misaligned := splits.measures["n_wrong"]:
        retry_df = splits.rows.where("guessed_wrong").withColumn(
            "entry", col("expected")
        )
        attempt_dfs.append(
            _stage_splits(
                retry_df.repartition(min(n_misaligned, n_tasks)), columns, storage
            )
        )
        corrected_df = _get_split_outcomes(attempt_dfs[-1])
        splits = _validate_split_chain(
            splits.rows.where(~col("guessed_wrong"))
            .select(*corrected_df.columns)
            .union(corrected_df)
        )

    file_status_df = splits.side.where(col("start") == 0).select(
        "file_id", col("fault.problem").alias("later_problem")
    )
    validated_files_df = headers_df.join(file_status_df, "file_id", "left").select(
        "file_id",
        "sample_id",
        "path",
        "contigs",
        coalesce("problem", "later_problem").alias("problem"),
    )
    staged_df = reduce(DataFrame.union, attempt_dfs).select(
        *_ATTEMPT_KEYS, "sample_id", *columns
    )
    records_df = staged_df.join(
        splits.side.where(col("fault").isNull()), _ATTEMPT_KEYS, "left_semi"
    ).drop("start", "entry")
    return BamScan(validated_files_df, set(splits.measures["sample_ids"]), records_df)


def _stage_splits(
    splits_df: DataFrame, columns: Sequence[str], storage: TaskFiles
) -> DataFrame:
    """Decode and materialize the splits. Each ends with a trailer row in which only ``outcome`` is non-null."""
    key_fields = [f"{name} long" for name in (*_ATTEMPT_KEYS, "sample_id")]
    fields = [
        *key_fields,
        *(f"{name} {RECORD_TYPES[name]}" for name in columns),
        f"outcome struct<{_SPLIT_SCHEMA}>",
    ]
    schema = StructType.fromDDL(", ".join(fields))
    arrow_schema = to_arrow_schema(schema)

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with storage.open(split["path"]) as handle:
                yield from _decode_split(handle, split, columns, arrow_schema)

    return materialize(splits_df.mapInArrow(decode_splits, schema))


def _get_split_outcomes(staged_df: DataFrame) -> DataFrame:
    # Parquet's page index locates the few nulls, so this filter skips most of the staged records.
    return staged_df.where(col("file_id").isNull()).select("outcome.*")


def _validate_split_chain(outcomes_df: DataFrame) -> LookupTable:
    """Add each file's first error as ``fault``, and flag that split if its start offset was guessed incorrectly."""
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_offset = col("expected")
    is_contiguous = coalesce(
        col("entry") == expected_offset, expected_offset >= col("end") * MAX_BLOCK
    )
    split_error = when(
        ~is_contiguous | col("problem").isNotNull(), struct("start", "problem")
    )
    validated_df = (
        outcomes_df.withColumn(
            "expected",
            coalesce(
                last("exit", ignorenulls=True).over(preceding_window), "first_record"
            ),
        )
        .withColumn("fault", F.min(split_error).over(file_window))
        .withColumn(
            "guessed_wrong", ~is_contiguous & (col("start") == col("fault.start"))
        )
    )
    valid_sample_id = when(col("fault").isNull(), col("sample_id"))
    return LookupTable(
        validated_df,
        n_wrong=count_if("guessed_wrong"),
        sample_ids=collect_set(valid_sample_id),
    )


def _inspect_file(file: Record, storage: TaskFiles) -> Iterator[Record]:
    try:
        with storage.open(file["path"]) as handle:
            size = get_validated_size(handle)
            stream = BlockStream(handle, 0)
            contigs = read_header(stream)
            yield {
                **file,
                "size": size,
                "contigs": contigs,
                "first_record": stream.address(),
            }
    except DamagedFileError as error:
        yield {**file, "problem": str(error)}


def _decode_split(
    handle: BinaryIO, split: Record, columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    contig_names = pa.array(
        [name for name, _ in read_header(BlockStream(handle, 0))], pa.string()
    )
    outcome = {**split, "exit": None, "problem": None}
    if outcome["entry"] is None:
        outcome["entry"] = _guess_first_record_offset(
            handle, split["start"], split["end"], len(contig_names)
        )
    if outcome["entry"] is not None:
        try:
            stream = BlockStream(handle, outcome["entry"])
            for records in iter_record_batches(stream, split["end"], len(contig_names)):
                if columns:
                    keys = [
                        pa.repeat(outcome[name], len(records))
                        for name in (*_ATTEMPT_KEYS, "sample_id")
                    ]
                    values = [records.column(name, contig_names) for name in columns]
                    yield pa.record_batch(
                        [*keys, *values, pa.nulls(len(records), schema.types[-1])],
                        schema=schema,
                    )
            outcome["exit"] = stream.address()
        except DamagedFileError as error:
            outcome["problem"] = str(error)
    yield pa.RecordBatch.from_pylist([{"outcome": outcome}], schema)


def _guess_first_record_offset(
    handle: BinaryIO, start: int, end: int, n_contigs: int
) -> int | None:
    try:
        stream = stream_from_next_block(handle, start)
        return (
            stream.address()
            if stream and skip_to_likely_record(stream, end, n_contigs)
            else None
        )
    except DamagedFileError:
        return None
