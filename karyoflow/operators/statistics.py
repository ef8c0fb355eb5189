"""Exact statistics for groups that are too large for a single task."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    struct,
)

from karyoflow.operators.ordering import Ordering, with_running_sum

_BLOCKS_PER_UNIT = 256
_CELLS_PER_TASK = 1 << 22


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct values with count ``n_rows``, running count ``n_up_to`` and total ``n_values``.

    Intended for log-scale values, which fall into at most a few thousand narrow blocks.
    """
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(count("*").alias("n_rows"))
    )
    ordering = Ordering(group_cols, [floor(col(value) * _BLOCKS_PER_UNIT)], [value])
    return with_running_sum(counts, ordering, "n_up_to", "n_rows", total="n_values")


def exact_medians(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` and ``n_values`` without moving the group to a single partition."""
    half = col("n_values") / 2
    middle = cumulative_value_counts(df, group_cols, value).filter(
        half.between(col("n_up_to") - col("n_rows"), col("n_up_to"))
    )
    return middle.groupBy(*group_cols).agg(
        avg(value).alias("median"), F.max("n_values").alias("n_values")
    )


def gram_matrix(
    cells: DataFrame,
    row_keys: Sequence[str],
    n_columns: int,
    cells_per_task: int = _CELLS_PER_TASK,
) -> DataFrame:
    """Compute the dot ``product`` of each column pair ``i`` <= ``j`` of a tall sparse matrix, omitting zeros.

    ``cells`` contains the ``row_keys``, a 0-based ``column`` and a ``value``. Each task multiplies its
    rows as dense matrices and emits one partial sum, so cell pairs are never materialized. Wide
    results are computed in bands of at most ``cells_per_task`` entries.
    """
    band_width = max(cells_per_task // max(n_columns, 1), 1)
    sparse_rows = cells.groupBy(*row_keys).agg(
        collect_list(struct("column", "value")).alias("cells")
    )
    bands = sparse_rows.select(
        explode(lit(list(range(0, max(n_columns, 1), band_width)))).alias("band"),
        "cells",
    )
    if n_columns > band_width:
        bands = bands.sortWithinPartitions("band")
    partial_sums = bands.mapInArrow(
        partial(_compute_partial_gram, n_columns=n_columns, band_width=band_width),
        "i long, j long, product double",
    )
    return partial_sums.groupBy("i", "j").agg(F.sum("product").alias("product"))


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch], n_columns: int, band_width: int
) -> Iterator[pa.RecordBatch]:
    def iter_band_products() -> Iterator[tuple[int, np.ndarray]]:
        for chunk in (
            batch.slice(offset, band_width)
            for batch in batches
            for offset in range(0, len(batch), band_width)
        ):
            cells = chunk["cells"].flatten()
            bands = chunk["band"].to_numpy()
            row_idx = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["cells"]).to_numpy()
            )
            dense = np.zeros((len(chunk), n_columns))
            dense[row_idx, cells.field("column").to_numpy()] = cells.field(
                "value"
            ).to_numpy()
            for band in np.unique(bands):
                band_rows = dense[bands == band]
                yield band, band_rows[:, band : band + band_width].T @ band_rows

    for band, band_products in groupby(iter_band_products(), itemgetter(0)):
        total = np.triu(sum(product for _, product in band_products), band)
        i, j = np.nonzero(total)
        yield pa.record_batch({"i": i + band, "j": j, "product": total[i, j]})
