"""Quality control checks for alignments and samples, to run before relying on logR results."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from karyoflow.functions import alignments as sam
from karyoflow.functions import cigar
from karyoflow.functions.contigs import is_autosome, strip_chr
from karyoflow.operators.cohort import (
    ROLES,
    Cohort,
    value_for_role,
    filter_samples,
    collect_sample_ids,
    with_pair_values,
)
from karyoflow.operators.ordering import with_bounded_window_columns
from karyoflow.operators.range_join import join_distinct_overlaps
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.sizing import LookupTable
from karyoflow.operators.statistics import exact_medians
from karyoflow.operators.targets import Targets, target_ordering
from karyoflow.plans.logr import window_counts
from karyoflow.storage.files import SUCCESS_MARKER, Files

ACCEPTED_VERDICTS = ["ok", "unmapped"]


def with_verdicts(alignments: DataFrame, declared_lengths: DataFrame) -> DataFrame:
    """Add a ``verdict`` column holding each row's first failed check, ``unmapped`` or ``ok``.

    Checks that need contig lengths are skipped for samples missing from ``declared_lengths``.
    """
    length_lookup = LookupTable(
        declared_lengths.withColumnRenamed("contig", "bare_name")
    )
    has_dictionary = col("sample_id").isin(collect_sample_ids(length_lookup.rows))
    length = col("contig_length")
    seq = col("seq")
    qual = col("qual")
    verdict = (
        when(sam.has_flag(sam.UNMAPPED), "unmapped")
        .when(~sam.has_position(), "no_position")
        .when(col("cigar").isNull() | ~cigar.consumes_reference(), "bad_cigar")
        .when(has_dictionary & length.isNull(), "unknown_contig")
        .when(sam.end_position() > length, "overrun")
        .when(F.length(seq) != cigar.read_length(), "bad_seq")
        .when(qual.isNotNull() & ~F.length(qual).eqNullSafe(F.length(seq)), "bad_qual")
        .otherwise("ok")
    )
    normalized = alignments.withColumn("bare_name", strip_chr("contig"))
    with_lengths = length_lookup.join(
        normalized, ["sample_id", "bare_name"], "left", spread_by=["start_pos"]
    )
    return with_lengths.select(*alignments.columns, verdict.alias("verdict"))


def validate_alignments(
    alignments: DataFrame, declared_lengths: DataFrame, out_dir: str
) -> DataFrame:
    """Split rows into ``<out_dir>/accepted`` and ``<out_dir>/quarantine``; return counts by sample and verdict.

    Both tables are written in one pass and contain the unmodified rows, partitioned by verdict.
    """
    spark = alignments.sparkSession
    files = Files(spark)
    table_paths = {name: f"{out_dir}/{name}" for name in ("accepted", "quarantine")}
    files.refuse_existing(table_paths.values())
    validated = with_verdicts(alignments, declared_lengths)
    table_name = when(col("verdict").isin(ACCEPTED_VERDICTS), "accepted").otherwise(
        "quarantine"
    )
    with files.staging(out_dir) as staging:
        validated.withColumn("table", table_name).write.partitionBy(
            "table", "verdict"
        ).parquet(f"{staging}/rows")
        for name, path in table_paths.items():
            files.touch(f"{staging}/rows/table={name}/{SUCCESS_MARKER}")
            files.rename(f"{staging}/rows/table={name}", path)
    accepted, quarantine = (
        spark.read.schema(validated.schema).parquet(path)
        for path in table_paths.values()
    )
    return (
        accepted.unionByName(quarantine)
        .groupBy("sample_id", "verdict")
        .agg(count("*").alias("n_rows"))
    )


def dictionary_mismatches(
    reads: DataFrame, declared_lengths: DataFrame, cohort: Cohort
) -> DataFrame:
    """Return contigs that are missing from or differ between a pair's sequence dictionaries, with read counts."""
    counts = (
        cohort.paired(reads)
        .groupBy("sample_id", "contig")
        .agg(count("*").alias("reads"))
    )
    contig_stats = counts.unionByName(
        declared_lengths.withColumn("reads", lit(0)), allowMissingColumns=True
    )
    contigs = (
        cohort.per_member(contig_stats)
        .groupBy("tumor_id", "contig")
        .agg(
            F.max(when(col("is_tumor"), col("contig_length"))).alias("tumor_length"),
            F.max(when(~col("is_tumor"), col("contig_length"))).alias("normal_length"),
            *(
                F.sum(value_for_role(role, "reads")).alias(f"{role}_reads")
                for role in ROLES
            ),
        )
    )
    tumor_length = col("tumor_length")
    normal_length = col("normal_length")
    problem = (
        when(tumor_length.isNull() & normal_length.isNull(), "undeclared")
        .when(normal_length.isNull(), "tumor_only")
        .when(tumor_length.isNull(), "normal_only")
        .when(tumor_length != normal_length, "length_differs")
    )
    return contigs.filter(problem.isNotNull()).select(
        "tumor_id",
        "contig",
        problem.alias("problem"),
        tumor_length,
        normal_length,
        "tumor_reads",
        "normal_reads",
    )


def alignment_summary(alignments: DataFrame, targets: Targets) -> DataFrame:
    """Compute yield, mapping, duplicate and on-target metrics per sample and read group."""
    join_key = struct("sample_id", "read_group").alias("run")
    is_mapped = col("span") > 0
    totals = (
        alignments.withColumn(
            "span", when(sam.is_mapped(), cigar.contig_span()).otherwise(0)
        )
        .groupBy("sample_id", "read_group")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_mapped).alias("n_mapped"),
            count_if(is_mapped & sam.has_flag(sam.DUPLICATE)).alias("n_duplicate"),
            count_if(is_mapped & sam.has_flag(sam.SECONDARY | sam.SUPPLEMENTARY)).alias(
                "n_further"
            ),
            count_if(is_mapped & sam.has_flag(sam.FAILED_QC)).alias("n_failed"),
            F.sum("span").alias("covered_bases"),
            avg(when(is_mapped & (col("mapq") != sam.UNKNOWN_MAPQ), col("mapq"))).alias(
                "mean_mapq"
            ),
        )
    )
    on_target = (
        join_distinct_overlaps(mapped_reads(alignments), targets.rows)
        .groupBy("sample_id", "read_group")
        .count()
    )
    # A struct join key is null-safe in its fields, so rows with a null read group also match.
    joined = totals.select("*", join_key).join(
        on_target.select(join_key, "count"), "run", "left"
    )
    n_on_target = coalesce("count", lit(0)).alias("n_on_target")
    return joined.select(*totals.columns[:-2], n_on_target, *totals.columns[-2:])


def infer_sex(
    reads: DataFrame, targets: Targets, cohort: Cohort, min_y_ratio: float = 0.1
) -> DataFrame:
    """Compute X and Y coverage relative to the autosomes, infer sex from Y, and flag conflicts with the stated sex."""
    contig_filters = {
        "autosomes": is_autosome(),
        "x": col("contig") == "X",
        "y": col("contig") == "Y",
    }
    n_targets = targets.rows.agg(
        *(count_if(condition).alias(name) for name, condition in contig_filters.items())
    ).first()
    totals = (
        targets.read_counts(filter_samples(reads, cohort.samples))
        .groupBy("sample_id")
        .agg(
            *(
                F.sum(when(condition, col("read_count"))).alias(name)
                for name, condition in contig_filters.items()
            )
        )
    )
    means = {
        name: try_divide(coalesce(name, lit(0)), lit(n_targets[name]))
        for name in contig_filters
    }
    y_ratio = try_divide(means["y"], means["autosomes"])
    inferred_sex = when(y_ratio >= min_y_ratio, "XY").when(y_ratio < min_y_ratio, "XX")
    return cohort.sheet.join(totals, "sample_id", "left").select(
        "sample_id",
        try_divide(means["x"], means["autosomes"]).alias("x_ratio"),
        y_ratio.alias("y_ratio"),
        inferred_sex.alias("inferred_sex"),
        col("sex").alias("stated_sex"),
        coalesce(inferred_sex != col("sex"), lit(False)).alias("conflict"),
    )


def logr_noise(target_logr: DataFrame) -> DataFrame:
    """Compute each pair's median absolute logR difference between adjacent targets.

    This noise metric is robust to true copy number changes.
    """
    diffs = with_bounded_window_columns(
        target_logr,
        target_ordering(),
        1,
        lambda window: {"jump": F.abs(col("log_r") - lag("log_r").over(window))},
    )
    logr_medians = exact_medians(target_logr, ["tumor_id"], "log_r").toDF(
        "tumor_id", "median_log_r", "n_targets"
    )
    noise = exact_medians(diffs, ["tumor_id"], "jump").toDF(
        "tumor_id", "median_jump", "n_jumps"
    )
    metrics = with_pair_values(logr_medians, noise).fillna(0, ["n_jumps"])
    return metrics.select(
        "tumor_id", "n_targets", "median_log_r", "n_jumps", "median_jump"
    )


def library_complexity(reads: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct fragments and alignment positions per sample.

    Uses HyperLogLog sketches (0.8% standard error at 14 bits), so tasks shuffle a few kilobytes per
    sample instead of every read name.
    """

    def approx_count_distinct(*columns):
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), sketch_bits))

    return reads.groupBy("sample_id").agg(
        count("*").alias("n_reads"),
        approx_count_distinct("read_name").alias("approx_fragments"),
        approx_count_distinct(
            "contig", "start_pos", "end_pos", sam.has_flag(sam.REVERSE)
        ).alias("approx_places"),
    )


def high_coverage_windows(
    reads: DataFrame, width: int = 1000, min_fraction: float = 0.005
) -> DataFrame:
    """Return the windows in which at least ``min_fraction`` of a sample's reads (``sample_reads``) start.

    A genome has only a few million windows, so counts are exact rather than approximated with a sketch.
    """
    counts = window_counts(reads, width)
    totals = counts.groupBy("sample_id").agg(F.sum("reads").alias("sample_reads"))
    # At most 1 / min_fraction windows can reach the threshold, so each task shuffles only its top windows.
    rank = row_number().over(Window.partitionBy("sample_id").orderBy(desc("reads")))
    top_windows = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= math.ceil(1 / min_fraction))
        .drop("rank")
    )
    return top_windows.join(totals, "sample_id").filter(
        col("reads") / col("sample_reads") >= min_fraction
    )


def downsample(alignments: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample fragments with probability ``fraction``, keeping all rows of each sampled fragment.

    Sampling uses a hash of the sample ID and read name, so it is deterministic and needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be from 0 to 1")
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "sample_id", "read_name"), 11) / 2.0**53
    )
    return alignments.filter(uniform_hash < fraction)
