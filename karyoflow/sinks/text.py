"""Write multiple sorted text outputs in a single job."""

import logging
import shutil
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from karyoflow.functions.text import as_column
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.storage.files import SUCCESS_MARKER, Files
from karyoflow.storage.task_files import TaskFiles, task_files

logger = logging.getLogger(__name__)

# Spark pads part file numbers to five digits; beyond this limit, file names would sort out of order.
_MAX_PARTS = 100_000
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# For sequencing reads, higher compression levels are several times slower and save little space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_writer_config_lock = threading.Lock()


def write_text(
    df: DataFrame,
    out_dir: str,
    output_names: Mapping[Any, str],
    key: Column | str,
    order: Sequence[Column | str],
    text: Column | str,
    single_file: bool = False,
    n_lines: Column | None = None,
    gzipped: bool = False,
) -> int:
    """Write each row's ``text`` to ``<out_dir>/<output_names[key]>`` and return the line count.

    Each output is a directory of part files that, read in name order, are sorted by ``order``, or one
    file if ``single_file`` is set. Every named output is created, even if empty, and must not already
    exist. Outputs are staged and renamed on completion, so an interrupted run leaves no partial
    output that appears complete. ``n_lines`` is the number of lines in a row's text (default: one).
    If ``gzipped`` is set, each task compresses its part files as it writes them.
    """
    spark = df.sparkSession
    files = Files(spark)
    target_paths = {
        str(key_value): f"{out_dir}/{name}" for key_value, name in output_names.items()
    }
    files.refuse_existing(target_paths.values())
    if not target_paths:
        return 0

    with files.staging(out_dir) as staging_dir:
        line_count = _write_sorted_parts(
            df, f"{staging_dir}/parts", [key, *order], text, n_lines, gzipped
        )
        staged_paths = {
            unquote(name.partition("=")[2]): path
            for name, path in files.children(f"{staging_dir}/parts").items()
        }
        if unmapped_keys := staged_paths.keys() - target_paths.keys():
            raise ValueError(f"no output is named for the keys {sorted(unmapped_keys)}")
        if single_file:
            staged_paths = _merge_part_files(spark, staged_paths)
        for key_value, target_path in target_paths.items():
            if key_value in staged_paths:
                files.rename(staged_paths[key_value], target_path)
            elif single_file:
                files.touch(target_path)
            if not single_file:
                files.touch(f"{target_path}/{SUCCESS_MARKER}")
    logger.info(
        "wrote %d lines to %d outputs in %s", line_count, len(target_paths), out_dir
    )
    return line_count


def _write_sorted_parts(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    text: Column | str,
    n_lines: Column | None,
    gzipped: bool,
) -> int:
    """Sort the rows globally, write them partitioned by the first sort key and return the line count."""
    spark = df.sparkSession
    partition_limit = (
        [_MAX_PARTS]
        if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTS
        else []
    )
    sort_keys = {
        f"key_{index}": as_column(column) for index, column in enumerate(order)
    }
    observation = Observation()
    lines_df = (
        df.withColumns(sort_keys)
        .repartitionByRange(*partition_limit, *sort_keys)
        .observe(
            observation, F.sum(lit(1) if n_lines is None else n_lines).alias("n_lines")
        )
        .sortWithinPartitions(*sort_keys)
        .select("key_0", as_column(text).alias("text"))
    )
    with _disable_concurrent_writers(spark):
        lines_df.write.options(**(_GZIP_OPTIONS if gzipped else {})).partitionBy(
            "key_0"
        ).text(path)
    return observation.get["n_lines"] or 0


@contextmanager
def _disable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable concurrent writers. At the writer limit, Spark re-sorts the remaining rows unstably."""
    with _writer_config_lock:
        original_value = spark.conf.get(_CONCURRENT_WRITERS_KEY)
        if int(original_value) > 0:
            spark.conf.set(_CONCURRENT_WRITERS_KEY, 0)
            try:
                yield
            finally:
                spark.conf.set(_CONCURRENT_WRITERS_KEY, original_value)
            return
    yield


def _merge_part_files(
    spark: SparkSession, partition_dirs: Mapping[str, str]
) -> dict[str, str]:
    """Merge each directory's sorted part files into one file. The sort ran in parallel; only the copy is serial."""
    files = Files(spark)
    parts_by_key = {
        key: list(files.children(directory).values())
        for key, directory in partition_dirs.items()
    }
    merged_paths = {
        key: paths[0] for key, paths in parts_by_key.items() if len(paths) == 1
    }
    merge_tasks = [
        (key, partition_dirs[key], paths)
        for key, paths in parts_by_key.items()
        if len(paths) > 1
    ]
    if merge_tasks:
        tasks_df = create_local_dataframe(
            spark, merge_tasks, "key string, folder string, parts array<string>"
        ).repartition(len(merge_tasks))
        concatenate = partial(_concatenate_parts, files=task_files(spark))
        merged_paths.update(
            flat_map_rows(tasks_df, concatenate, "key string, path string").collect()
        )
    return merged_paths


def _concatenate_parts(work: Record, files: TaskFiles) -> Iterator[Record]:
    # Each task attempt writes to a unique path so that retries cannot conflict.
    path = f"{work['folder']}/joined-{uuid.uuid4().hex}"
    with files.create(path) as destination:
        for part_path in work["parts"]:
            with files.open(part_path) as source:
                shutil.copyfileobj(source, destination, 1 << 23)
    yield {"key": work["key"], "path": path}
