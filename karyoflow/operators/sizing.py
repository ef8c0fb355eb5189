"""Size checks that guard broadcasts and collects to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    NumericType,
    StructType,
)

from karyoflow.errors import TooManyRowsError
from karyoflow.operators.salting import salted_join
from karyoflow.storage.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_KEY = "spark.karyoflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
_WORD_BYTES = 8
_ELEMENT_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "double": 8}


class LookupTable:
    """The smaller side of a join with reads, materialized once and measured to choose a join strategy.

    The planner cannot estimate the size of a parsed or exploded table, and adaptive query execution
    only learns it after shuffling the reads too. Based on the measured size, ``side`` has a broadcast
    hint if it is within the `BROADCAST_BYTES_KEY` threshold and a sort-merge hint otherwise. ``rows``
    is the same table without a hint, and ``measures`` holds the results of any extra ``aggregates``.
    Use `join` if the keys may be skewed.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self.rows, self.measures = materialize_with_metrics(
            df, n_bytes=F.sum(_estimate_row_bytes(df)), **aggregates
        )
        self._fits = (self.measures["n_bytes"] or 0) <= _broadcast_threshold(
            df.sparkSession
        )
        self.side = self.rows.hint("broadcast" if self._fits else "merge")

    def join(
        self,
        probe_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        count_col: str | None = None,
    ) -> DataFrame:
        """Join ``probe_df`` with this table, using a broadcast join if it fits and `salted_join` otherwise.

        Salting needs an extra pass to count the probe keys, unless this table has one row per key with
        the probe count in ``count_col``. Streams cannot be counted in advance and are joined without salting.
        """
        if self._fits or probe_df.isStreaming:
            return probe_df.join(self.side, list(keys), how)
        if count_col:
            key_counts = self.rows.select(*keys, col(count_col).alias("count"))
        else:
            key_counts = materialize(probe_df.groupBy(*keys).count())
        return salted_join(probe_df, self.rows, key_counts, spread_by, how)


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes.

    The default is lower on small heaps because building a broadcast takes several times its size in memory.
    """
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_KEY, str(min(DEFAULT_BROADCAST_BYTES, heap_bytes // 16))
        )
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in Spark's memory as one word per field plus any variable-length data."""
    var_sizes = (
        _variable_length_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return sum(
        (size for size in var_sizes if size is not None),
        lit(_WORD_BYTES * (len(df.columns) + 1)).cast("long"),
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, NumericType | BooleanType):
        return None
    if (
        isinstance(data_type, ArrayType)
        and data_type.elementType.simpleString() in _ELEMENT_BYTES
    ):
        size = (
            2 * _WORD_BYTES
            + array_size(value) * _ELEMENT_BYTES[data_type.elementType.simpleString()]
        )
    elif isinstance(data_type, AtomicType):
        size = octet_length(value.cast("string"))
    else:
        size = _WORD_BYTES * octet_length(value.cast("string"))
    return coalesce(size, lit(0))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a control table to the driver, raising `TooManyRowsError` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(
            f"more than {limit} {description}; split the work into several runs"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the planner and that needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
