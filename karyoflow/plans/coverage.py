"""Depth of coverage at loci, at capture targets and across the genome."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from karyoflow.functions.contigs import bin_index
from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import (
    ROLES,
    Cohort,
    filter_samples,
    sequenced_samples,
    fill_missing_with_zeros,
)
from karyoflow.operators.depth import LOCUS_KEYS, depth_at, depth_runs, pair_depth_runs
from karyoflow.operators.intervals import (
    depth_deltas,
    maximal_runs,
    merge_tiled_ranges,
    merge_ranges,
    merge_across_tiles,
    range_length,
)
from karyoflow.operators.ordering import BLOCK_ROWS, Ordering, with_running_sum
from karyoflow.operators.range_join import LocusIndex, RangeIndex
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.targets import RANGE_COLUMNS, Targets
from karyoflow.storage.scratch import materialize, materialize_with_metrics

TRACK_SCHEMA = "sample_id long, contig string, start_pos long, end_pos long, depth long"
RUN_COLUMNS = ["contig", "start_pos", "end_pos"]


def locus_depth(
    reads: DataFrame,
    loci: LocusIndex,
    sample_ids: Iterable[int],
    skip_empty: bool = False,
) -> DataFrame:
    """Compute the given samples' ``depth`` per locus, zero-filling uncovered loci unless ``skip_empty`` is set."""
    sample_ids = list(sample_ids)
    depths = depth_at(filter_samples(reads, sample_ids), loci)
    return (
        depths
        if skip_empty
        else fill_missing_with_zeros(depths, loci.loci, LOCUS_KEYS, sample_ids)
    )


def depth_track(reads: DataFrame) -> DataFrame:
    """Compute each sample's maximal runs of constant positive ``depth`` across the genome."""
    return maximal_runs(
        depth_deltas(reads, ["sample_id"]), ["sample_id"], "depth"
    ).select("sample_id", *RUN_COLUMNS, "depth")


def write_depth_tracks(reads: DataFrame, path: str) -> None:
    """Write the `depth_track` output as Parquet, partitioned by ``sample_id``."""
    depth_track(reads).write.partitionBy("sample_id").parquet(path)


def read_depth_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Read the tracks written by `write_depth_tracks`."""
    return spark.read.schema(TRACK_SCHEMA).parquet(path)


def pair_tracks(tracks: DataFrame, cohort: Cohort) -> DataFrame:
    """Combine depth tracks into each pair's maximal runs of constant depths and logR, without rescanning reads."""
    depth_columns = ["tumor_depth", "normal_depth"]
    runs = merge_across_tiles(
        pair_depth_runs(tracks, cohort, weight=col("depth")),
        ["tumor_id", *depth_columns],
    )
    return runs.select(
        "tumor_id", *RUN_COLUMNS, *depth_columns, log_ratio().alias("log_r")
    )


def callable_regions(
    reads: DataFrame, cohort: Cohort, min_depth: int = 10
) -> DataFrame:
    """Return the maximal ranges where both samples of a pair reach ``min_depth``, with their mean depths."""
    callable_runs = pair_depth_runs(reads, cohort).filter(
        least("tumor_depth", "normal_depth") >= min_depth
    )
    base_counts = {
        f"{role}_bases": col(f"{role}_depth") * range_length() for role in ROLES
    }
    regions = merge_tiled_ranges(
        callable_runs.withColumns(base_counts), ["tumor_id"], list(base_counts)
    )
    mean_depths = [
        (col(f"{role}_bases") / range_length()).alias(f"mean_{role}_depth")
        for role in ROLES
    ]
    return regions.select("tumor_id", *RUN_COLUMNS, *mean_depths)


def depth_histogram(reads: DataFrame, targets: Targets) -> DataFrame:
    """Count each sample's targeted bases at each depth, with the fraction at or above that depth."""
    merged_targets, metrics = materialize_with_metrics(
        merge_ranges(targets.rows).select(*RUN_COLUMNS), size=F.sum(range_length())
    )
    n_target_bases = lit(metrics["size"] or 0)
    depth_counts = materialize(
        _bases_per_depth(depth_runs(RangeIndex(merged_targets).clip(reads)))
    )
    zero_depth_rows = [
        (sample_id, 0, 0) for sample_id in sequenced_samples(reads, depth_counts)
    ]
    histogram = _with_cumulative_counts(
        depth_counts.union(
            create_local_dataframe(
                reads.sparkSession, zero_depth_rows, depth_counts.schema.toDDL()
            )
        )
    )
    is_zero = col("depth") == 0
    n_at_or_above = when(is_zero, n_target_bases).otherwise(
        col("n_covered") - col("n_up_to") + col("n_bases")
    )
    return histogram.select(
        "sample_id",
        "depth",
        when(is_zero, n_target_bases - col("n_covered"))
        .otherwise(col("n_bases"))
        .alias("n_bases"),
        try_divide(n_at_or_above, n_target_bases).alias("share_at_least"),
    ).filter(col("n_bases") > 0)


def depth_quantiles(
    reads: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute each sample's depth percentiles over all of its covered bases.

    Depths are small integers, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    histogram = _with_cumulative_counts(_bases_per_depth(depth_runs(reads)))
    rank = greatest(bin_index(col("percentile") * col("n_covered") + 99, 100), lit(1))
    return (
        histogram.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(rank.between(col("n_up_to") - col("n_bases") + 1, col("n_up_to")))
        .select("sample_id", "percentile", col("n_covered").alias("n_bases"), "depth")
    )


def _bases_per_depth(runs: DataFrame) -> DataFrame:
    return runs.groupBy("sample_id", "depth").agg(
        F.sum(range_length()).alias("n_bases")
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    ordering = Ordering(["sample_id"], [bin_index("depth", BLOCK_ROWS)], ["depth"])
    return with_running_sum(
        histogram, ordering, "n_up_to", "n_bases", total="n_covered"
    )


def target_coverage(
    reads: DataFrame, targets: Targets, breadth_depth: int = 10
) -> DataFrame:
    """Compute read count, depth statistics and breadth of coverage per sample and target; 0 where uncovered."""
    keys = ["sample_id", *RANGE_COLUMNS]
    breadth_column = f"bases_{breadth_depth}x"
    clipped_reads = targets.index.clip(reads)
    target_length = col("range_end") - col("range_start")
    depth_stats = (
        depth_runs(clipped_reads, ["sample_id", "range_start", "range_end"])
        .groupBy(*keys)
        .agg(
            (F.sum(col("depth") * range_length()) / target_length).alias("mean_depth"),
            when(F.sum(range_length()) == target_length, F.min("depth"))
            .otherwise(0)
            .alias("min_depth"),
            F.max("depth").alias("max_depth"),
            F.sum(when(col("depth") >= breadth_depth, range_length())).alias(
                breadth_column
            ),
        )
    )
    metric_columns = [
        "read_count",
        "mean_depth",
        "min_depth",
        "max_depth",
        breadth_column,
    ]
    counts = materialize(
        clipped_reads.groupBy(*keys).agg(count("*").alias("read_count"))
    )
    ranges = targets.rows.withColumnsRenamed(
        {"start_pos": "range_start", "end_pos": "range_end"}
    )
    zero_filled = fill_missing_with_zeros(
        depth_stats.join(counts, keys),
        ranges,
        RANGE_COLUMNS,
        sequenced_samples(reads, counts),
    )
    return zero_filled.select("sample_id", "target_id", *metric_columns)
