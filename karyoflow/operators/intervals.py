"""Set operations and coverage for ranges (``contig``, ``start_pos``, ``end_pos``).

Ranges are split at tile boundaries and processed per tile, so no task handles a whole contig. Only
the segments that touch a boundary are merged across tiles afterwards.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from karyoflow.functions.contigs import overlapping_bins
from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.operators.tasks import repartition_for_memory

# Sentinel end position for a range that extends to the end of its contig, regardless of length.
UNBOUNDED_END = 2**63 - 1


def range_length() -> Column:
    """Return the number of positions in a range."""
    return col("end_pos") - col("start_pos")


def split_into_bins(
    ranges: DataFrame, bin_size: int = TILE_SIZE, bin_col: str = "tile"
) -> DataFrame:
    """Split non-empty ranges at multiples of ``bin_size``, adding each segment's bin index as ``bin_col``."""
    bin_start = col(bin_col) * bin_size
    return ranges.withColumn(
        bin_col, explode(overlapping_bins("start_pos", "end_pos", bin_size))
    ).withColumns(
        {
            "start_pos": greatest("start_pos", bin_start),
            "end_pos": least("end_pos", bin_start + bin_size),
        }
    )


def explode_positions(ranges: DataFrame) -> DataFrame:
    """Explode non-empty ranges to one row per ``pos``. Call `split_into_bins` first if they can exceed a tile."""
    positions = explode(sequence("start_pos", col("end_pos") - 1))
    return ranges.withColumn("pos", positions).drop("start_pos", "end_pos", "tile")


def depth_deltas(
    ranges: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute the changes in coverage depth per ``tile``, as a ``pos`` and a non-zero ``step``.

    Deltas are pre-aggregated by position before being shuffled by tile, so the sweep processes
    one row per position regardless of depth.
    """
    weighted = split_into_bins(
        ranges.withColumn("step", lit(1) if weight is None else weight)
    )
    start_event = struct(col("start_pos").alias("pos"), col("step"))
    end_event = struct(col("end_pos").alias("pos"), (-col("step")).alias("step"))
    group_cols = [*keys, "contig", "tile", "pos"]
    deltas = repartition_for_memory(
        weighted.select(*keys, "contig", "tile", inline(array(start_event, end_event))),
        *group_cols,
    )
    return (
        deltas.groupBy(*group_cols)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )


def sweep_depth_runs(
    deltas: DataFrame, keys: Sequence[str], levels: Mapping[str, Column]
) -> DataFrame:
    """Accumulate `depth_deltas` into runs where all ``levels`` are constant and at least one is positive.

    ``levels`` maps each output column to its per-row delta. Runs end at tile boundaries; use
    `merge_across_tiles` to merge them if needed.
    """
    window = Window.partitionBy("tile", *keys, "contig").orderBy("pos")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    runs = repartition_for_memory(deltas, "tile", *keys, "contig").select(
        *keys,
        "contig",
        "tile",
        col("pos").alias("start_pos"),
        lead("pos").over(window).alias("end_pos"),
        *(
            F.sum(delta).over(cumulative_window).alias(name)
            for name, delta in levels.items()
        ),
    )
    return runs.filter(
        (range_length() > 0) & reduce(or_, (col(name) > 0 for name in levels))
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent ranges. Empty ranges are dropped; ``n_ranges`` counts the rest."""
    # Keep the longest segment per start position, so a tile has at most one row per position.
    segments = (
        split_into_bins(
            ranges.filter(range_length() > 0).withColumn("first_pos", col("start_pos"))
        )
        .groupBy("tile", *keys, "contig", "start_pos")
        .agg(
            F.max("end_pos").alias("end_pos"),
            count_if(col("start_pos") == col("first_pos")).alias("n_ranges"),
        )
    )
    return merge_tiled_ranges(segments, keys, ["n_ranges"])


def merge_tiled_ranges(
    segments: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge ranges that are already split by ``tile``, summing ``sum_cols``."""
    return merge_across_tiles(
        _merge_within_partition(segments, ["tile", *keys, "contig"], sum_cols),
        keys,
        sum_cols,
    )


def merge_across_tiles(
    runs: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge runs with equal ``keys`` across tile boundaries. They must already be merged within each tile."""
    runs = runs.select(*keys, "contig", "start_pos", "end_pos", *sum_cols)
    return runs.filter(~_at_tile_boundary()).unionByName(
        _merge_within_partition(
            runs.filter(_at_tile_boundary()), [*keys, "contig"], sum_cols
        )
    )


def maximal_runs(deltas: DataFrame, keys: Sequence[str], depth_col: str) -> DataFrame:
    """Compute `sweep_depth_runs` followed by `merge_across_tiles` for one column, sorting the deltas only once.

    A tile's boundary runs are determined by its first two and last two deltas, so an aggregation
    finds them without a second sweep.
    """
    interior_runs = (
        sweep_depth_runs(deltas, keys, {depth_col: col("step")})
        .filter(~_at_tile_boundary())
        .drop("tile")
    )
    pos = col("pos")
    delta = col("step")
    tile_start = col("tile") * TILE_SIZE
    tile_end = (col("tile") + 1) * TILE_SIZE
    first_run = [
        tile_start,
        F.min(when(pos > tile_start, pos)),
        F.sum(when(pos == tile_start, delta)),
    ]
    last_run = [
        F.max(when((pos > tile_start) & (pos < tile_end), pos)),
        tile_end,
        -F.sum(when(pos == tile_end, delta)),
    ]
    run_structs = [
        struct(start.alias("start_pos"), end.alias("end_pos"), depth.alias(depth_col))
        for start, end, depth in (first_run, last_run)
    ]
    boundary_runs = deltas.groupBy("tile", *keys, "contig").agg(
        array(*run_structs).alias("ends")
    )
    boundary_runs = boundary_runs.select(*keys, "contig", inline("ends")).filter(
        (col(depth_col) > 0) & (range_length() > 0)
    )
    return interior_runs.unionByName(
        _merge_within_partition(boundary_runs, [*keys, depth_col, "contig"], [])
    )


def _at_tile_boundary() -> Column:
    return (col("start_pos") % TILE_SIZE == 0) | (col("end_pos") % TILE_SIZE == 0)


def _merge_within_partition(
    ranges: DataFrame, partition_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start_pos", "end_pos")
    preceding_max_end = F.max("end_pos").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("_after_gap", col("start_pos") > preceding_max_end)
        .withColumn(
            "_run",
            count_if("_after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "_run")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_run")
    )
