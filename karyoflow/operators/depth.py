"""Read depth and allele counts for samples and tumor-normal pairs.

For sparse loci, reads are joined with the loci and counted. Over ranges or a whole genome that
would produce one row per base per read, so depth is instead computed with a sweep line over read
starts and ends, and is run-length encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, char, col, count, count_if, least

from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import ROLES, Cohort, value_for_role
from karyoflow.operators.intervals import depth_deltas, sweep_depth_runs
from karyoflow.operators.range_join import (
    ALLELE_COLUMNS,
    LocusIndex,
    SpanIndex,
    VariantIndex,
)
from karyoflow.operators.sizing import LookupTable

LOCUS_KEYS = ["contig", "pos"]
ALLELE_COUNT_COLUMNS = ["depth", "ref_count", "alt_count"]


def depth_at(reads: DataFrame, loci: LocusIndex, *extra_aggs: Column) -> DataFrame:
    """Compute each sample's ``depth``, and any ``extra_aggs`` over its reads, at the loci it covers."""
    return (
        loci.covering(reads)
        .groupBy("sample_id", *LOCUS_KEYS)
        .agg(count("*").alias("depth"), *extra_aggs)
    )


def pair_depth_at(reads: DataFrame, loci: LocusIndex, cohort: Cohort) -> DataFrame:
    """Compute ``log_r``, ``tumor_depth`` and ``normal_depth`` at loci covered by either sample of a pair."""
    depths = cohort.pair_up(depth_at(cohort.paired(reads), loci), LOCUS_KEYS, ["depth"])
    return depths.select(
        "tumor_id",
        *LOCUS_KEYS,
        log_ratio().alias("log_r"),
        "tumor_depth",
        "normal_depth",
    )


def allele_counts(reads: DataFrame, variants: VariantIndex) -> DataFrame:
    """Compute each sample's ``depth``, ``ref_count`` and ``alt_count`` at the variants it covers."""
    return (
        variants.bases(reads)
        .groupBy("sample_id", *variants.columns)
        .agg(
            count("*").alias("depth"),
            *(
                count_if(col("base_code") == col(allele)).alias(f"{allele}_count")
                for allele in ALLELE_COLUMNS
            ),
        )
        .withColumns({allele: char(allele) for allele in ALLELE_COLUMNS})
    )


def pair_allele_counts(
    reads: DataFrame, sites: VariantIndex, cohort: Cohort
) -> DataFrame:
    """Compute `allele_counts` for both samples of each pair. Each site must have a single variant."""
    return cohort.pair_up(
        allele_counts(cohort.paired(reads), sites), LOCUS_KEYS, ALLELE_COUNT_COLUMNS
    )


def depth_runs(reads: DataFrame, keys: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Compute runs of constant positive ``depth`` per key, split at ``tile`` boundaries."""
    return sweep_depth_runs(depth_deltas(reads, keys), keys, {"depth": col("step")})


def pair_depth_runs(
    reads: DataFrame, cohort: Cohort, weight: Column | None = None
) -> DataFrame:
    """Compute runs of constant ``tumor_depth`` and ``normal_depth`` per pair, split at ``tile`` boundaries.

    If ``weight`` is given, each row counts as that many reads, so stored depth runs can be used as input.
    """
    return _sweep_pairs(
        cohort.per_member(depth_deltas(cohort.paired(reads), ["sample_id"], weight))
    )


def pair_depth_runs_within(
    reads: DataFrame,
    cohort: Cohort,
    lengths: DataFrame,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Like `pair_depth_runs`, but clipped to the contigs for which a pair's normal has a ``contig_length``.

    ``ranges`` restrict the output further. Each applies to pairs whose normal has the same ``contig_length``.
    """
    normal_lengths = lengths.select(
        col("sample_id").alias("normal_id"), "contig", "contig_length"
    )
    bounds = LookupTable(
        normal_lengths.join(broadcast(cohort.members), "normal_id").drop("normal_id")
    )
    reads_with_bounds = bounds.join(
        cohort.paired(reads), ["sample_id", "contig"], spread_by=["start_pos"]
    )
    if ranges is None:
        clipped_reads = reads_with_bounds.filter(
            col("start_pos") < col("contig_length")
        )
        clipped_reads = clipped_reads.withColumn(
            "end_pos", least("end_pos", "contig_length")
        )
    else:
        clipped_reads = SpanIndex(ranges, ["contig_length"]).clip(reads_with_bounds)
    return _sweep_pairs(depth_deltas(clipped_reads, ["tumor_id", "is_tumor"]))


def _sweep_pairs(deltas: DataFrame) -> DataFrame:
    return sweep_depth_runs(
        deltas,
        ["tumor_id"],
        {f"{role}_depth": value_for_role(role, "step") for role in ROLES},
    )
