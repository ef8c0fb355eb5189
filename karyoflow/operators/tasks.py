"""Helpers for repartitioning work, running Spark jobs concurrently and applying Python functions to rows."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

_INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
# This much Parquet input expands to a few hundred MB in memory once the reads are grouped by position.
_GROUPED_BYTES_PER_TASK = 8 * 1024 * 1024
_UNKNOWN_BYTES = 2**63 - 1


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, for compute-intensive steps.

    Adaptive query execution sizes partitions by bytes and would otherwise create too few. Large inputs
    get more partitions than the current core count, up to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n_partitions = min(
        _estimate_input_bytes(df) // _INPUT_BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, n_partitions), *keys
    )


def repartition_for_memory(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of an aggregation or window that holds most rows in memory.

    Spark sizes tasks by file and shuffle bytes, but these rows are far larger in memory. Scaling the
    partition count with the input keeps memory per task bounded. The next step needs no extra shuffle
    if its keys include ``keys``. Inputs of unknown size fall back to `repartition_for_compute`.
    """
    if (n_bytes := _estimate_input_bytes(df)) >= _UNKNOWN_BYTES:
        return repartition_for_compute(df, *keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, n_bytes // _GROUPED_BYTES_PER_TASK), *keys)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run the Spark jobs of independent steps concurrently to keep the cluster utilized.

    Steps inherit the caller's job group and scratch scope. If one fails, its exception is raised after
    all steps have finished.
    """
    spark_context = SparkContext.getOrCreate()._jsc.sc()

    def run_step(step: Callable[[], Any], properties) -> Any:
        spark_context.setLocalProperties(properties)
        return step()

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                run_step,
                step,
                spark_context.getLocalProperties().clone(),
            )
            for step in steps
        ]
    return [future.result() for future in futures]


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    schema: StructType | str,
    batch_rows: int = 64,
) -> DataFrame:
    """Flat-map ``func`` over the rows via Arrow, representing input and output rows as dicts.

    Rows may contain large arrays, so only ``batch_rows`` are converted to Python objects at a time.
    Output keys not in ``schema`` are ignored, and missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, batch_rows)
            for batch in batches
            for offset in range(0, len(batch), batch_rows)
        )
        results = (
            result
            for batch_slice in slices
            for row in batch_slice.to_pylist()
            for result in func(row)
        )
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def extend_schema(df: DataFrame, columns: Iterable[str], extra_ddl: str) -> StructType:
    """Return a nullable schema with the given ``columns`` of ``df`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    ).toNullable()
