"""Row numbers, running totals and sliding windows over arbitrarily large groups.

A plain window would process a whole sample, contig or file in one task. Instead, each group is split
into consecutive blocks: windows run within the blocks, and only one summary row per block goes
through a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
)

from karyoflow.functions.contigs import bin_index, contig_order
from karyoflow.functions.text import as_column
from karyoflow.operators.tasks import repartition_for_compute

# Positions per tile: a human genome has about 3,000 tiles, each easily small enough for one task.
TILE_SIZE = 1 << 20
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order within each ``group``: first by ``block``, then by ``within``."""

    group: Sequence[str]
    block: Sequence[Column | str]
    within: Sequence[Column | str]


def position_ordering(
    group_cols: Sequence[str], position_col: str, *tiebreakers: str
) -> Ordering:
    """Order each group by an integer column, such as a position or a line number."""
    return Ordering(
        group_cols, [bin_index(position_col, TILE_SIZE)], [position_col, *tiebreakers]
    )


def genome_ordering(group_cols: Sequence[str] = ()) -> Ordering:
    """Order each group by ``contig`` in genome order, then by ``pos``."""
    return Ordering(group_cols, [*contig_order(), bin_index("pos", TILE_SIZE)], ["pos"])


def with_row_number(
    df: DataFrame, ordering: Ordering, output_col: str = "ordinal"
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group."""
    return with_running_sum(df, ordering, output_col, lit(1))


def with_running_sum(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    value: Column | str,
    total: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of a non-negative ``value``; ``total`` names an optional group total column."""
    blocked, within_block, across_blocks = _build_block_windows(df, ordering, value)
    local_sums = blocked.withColumn(
        output_col, F.sum("_value").over(_cumulative_frame(within_block, 0))
    )
    totals = (
        [
            F.sum("_sum")
            .over(_cumulative_frame(across_blocks, Window.unboundedFollowing))
            .alias(total)
        ]
        if total
        else []
    )
    block_offsets = (
        local_sums.groupBy("_block")
        .agg(F.max(output_col).alias("_sum"))
        .select(
            "_block",
            F.sum("_sum").over(_cumulative_frame(across_blocks, -1)).alias("_before"),
            *totals,
        )
    )
    return (
        local_sums.join(block_offsets, "_block", "left")
        .withColumn(output_col, col(output_col) + coalesce("_before", lit(0)))
        .drop("_block", "_value", "_before")
    )


def with_preceding_max(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column | str
) -> DataFrame:
    """Add the maximum non-null ``value`` over the group's preceding rows, or null if there is none."""
    blocked, within_block, across_blocks = _build_block_windows(df, ordering, value)
    local_maxima = blocked.withColumn(
        output_col, F.max("_value").over(_cumulative_frame(within_block, -1))
    )
    preceding_maxima = (
        local_maxima.groupBy("_block")
        .agg(F.max(greatest(output_col, "_value")).alias("_max"))
        .select(
            "_block",
            F.max("_max").over(_cumulative_frame(across_blocks, -1)).alias("_before"),
        )
    )
    return (
        local_maxima.join(preceding_maxima, "_block", "left")
        .withColumn(output_col, greatest(output_col, "_before"))
        .drop("_block", "_value", "_before")
    )


def _build_block_windows(
    df: DataFrame, ordering: Ordering, value: Column | str
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    block_keys = [
        as_column(key).alias(f"_{index}") for index, key in enumerate(ordering.block)
    ]
    blocked = df.withColumns(
        {"_block": struct(*ordering.group, *block_keys), "_value": as_column(value)}
    )
    # Breaking ties by every column makes the result deterministic. It also makes the rows and the
    # block summaries need the same columns, so they reuse one shuffle and the input is computed once.
    within_block = Window.partitionBy("_block").orderBy(*ordering.within, *df.columns)
    across_blocks = Window.partitionBy(
        *(f"_block.{name}" for name in ordering.group)
    ).orderBy("_block")
    return blocked, within_block, across_blocks


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def with_bounded_window_columns(
    df: DataFrame,
    ordering: Ordering,
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` rows back or ahead.

    Rows near a block boundary are replicated to the adjacent block, so the result matches that of
    a single window over the whole group.
    """
    row_number = col("_place")
    blocks = sequence(
        bin_index(row_number - max_offset, block_rows),
        bin_index(row_number + max_offset, block_rows),
    )
    window = Window.partitionBy(*ordering.group, "_block").orderBy(row_number)
    return (
        with_row_number(df, ordering, "_place")
        .withColumn("_block", explode(blocks))
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == bin_index(row_number, block_rows))
        .drop("_place", "_block")
    )


def pack_into_blocks(
    df: DataFrame, group_cols: Sequence[str], fields: Sequence[str], block_rows: int
) -> DataFrame:
    """Pack rows that have an ``ordinal`` into one sorted ``points`` array per group and ``block_no``."""
    partitioned = repartition_for_compute(
        df.withColumn("block_no", bin_index(col("ordinal") - 1, block_rows)),
        *group_cols,
        "block_no",
    )
    points = sort_array(collect_list(struct("ordinal", *fields)))
    return partitioned.groupBy(*group_cols, "block_no").agg(points.alias("points"))
