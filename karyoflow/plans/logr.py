"""Raw and corrected logR for tumor/normal pairs, per locus and per window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from karyoflow.functions.alignments import is_high_quality
from karyoflow.functions.contigs import bin_index, is_autosome
from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import (
    Cohort,
    filter_samples,
    collect_sample_ids,
    with_pair_values,
)
from karyoflow.operators.depth import (
    LOCUS_KEYS,
    depth_runs,
    pair_depth_at,
    pair_depth_runs,
    pair_depth_runs_within,
)
from karyoflow.operators.intervals import explode_positions
from karyoflow.operators.ordering import (
    position_ordering,
    genome_ordering,
    with_bounded_window_columns,
    with_row_number,
)
from karyoflow.operators.range_join import (
    LocusIndex,
    RangeIndex,
    join_distinct_overlaps,
)
from karyoflow.operators.reads import contigs_from_reads, with_library_sizes
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.statistics import exact_medians
from karyoflow.operators.targets import Targets
from karyoflow.storage.scratch import materialize

METRIC_COLUMNS = ["log_r", "tumor_depth", "normal_depth"]


def tumor_normal_logr(
    reads: DataFrame, loci: LocusIndex, cohort: Cohort, with_depths: bool = True
) -> DataFrame:
    """Compute logR at each covered locus, with ``ordinal`` numbering each pair's loci in genome order."""
    numbered = with_row_number(
        pair_depth_at(reads, loci, cohort), genome_ordering(["tumor_id"])
    )
    return numbered.select(
        "tumor_id",
        *LOCUS_KEYS,
        "ordinal",
        *(METRIC_COLUMNS if with_depths else ["log_r"]),
    )


def whole_genome_runs(
    reads: DataFrame, declared_contigs: DataFrame, cohort: Cohort
) -> DataFrame:
    """Compute runs of constant tumor and normal depth over each normal's declared contigs.

    If a normal has no sequence dictionary, its contigs are inferred from its reads.
    """
    undeclared_normal_ids = set(cohort.pairs.values()) - set(
        collect_sample_ids(cohort.paired(declared_contigs))
    )
    inferred_contigs = contigs_from_reads(
        filter_samples(reads, undeclared_normal_ids)
    ).drop("n_reads")
    return pair_depth_runs_within(
        reads, cohort, declared_contigs.unionByName(inferred_contigs)
    )


def logr_per_base(runs: DataFrame) -> DataFrame:
    """Explode each pair's constant-depth runs into one row per position, with its logR."""
    return explode_positions(runs.withColumn("log_r", log_ratio())).select(
        "tumor_id", *LOCUS_KEYS, *METRIC_COLUMNS
    )


def masked_logr(
    reads: DataFrame, ranges: RangeIndex, variants: LocusIndex, cohort: Cohort
) -> DataFrame:
    """Compute logR and depths at each covered base of disjoint ranges, masked to 0 unless ``on_snp``."""
    return _apply_snp_mask(
        logr_per_base(pair_depth_runs(ranges.clip(reads), cohort)),
        variants,
        METRIC_COLUMNS,
    )


def masked_depth(
    reads: DataFrame, ranges: RangeIndex, variants: LocusIndex
) -> DataFrame:
    """Compute per-sample depth at each covered base of disjoint ranges, masked to 0 unless ``on_snp``."""
    depths = explode_positions(depth_runs(ranges.clip(reads))).select(
        "sample_id", *LOCUS_KEYS, "depth"
    )
    return _apply_snp_mask(depths, variants, ["depth"])


def _apply_snp_mask(
    df: DataFrame, variants: LocusIndex, metric_cols: Sequence[str]
) -> DataFrame:
    keys = [name for name in df.columns if name not in metric_cols]
    masked_cols = [
        when(col("on_snp"), col(name)).otherwise(0).alias(name) for name in metric_cols
    ]
    return variants.mark(df, "on_snp").select(*keys, "on_snp", *masked_cols)


def filtered_logr(
    reads: DataFrame,
    loci: LocusIndex,
    cohort: Cohort,
    min_mapq: int = 20,
    min_normal_depth: int = 10,
) -> DataFrame:
    """Compute logR from high-quality reads at loci that meet ``min_normal_depth``, with dropped read counts."""
    passes_qc = is_high_quality(min_mapq)
    counts = (
        loci.covering(cohort.paired(reads))
        .groupBy("sample_id", *LOCUS_KEYS)
        .agg(count_if(passes_qc).alias("depth"), count_if(~passes_qc).alias("dropped"))
    )
    return (
        cohort.pair_up(counts, LOCUS_KEYS, ["depth", "dropped"])
        .filter(col("normal_depth") >= min_normal_depth)
        .withColumn("log_r", log_ratio())
        .select(
            "tumor_id", *LOCUS_KEYS, *METRIC_COLUMNS, "tumor_dropped", "normal_dropped"
        )
    )


def normalized_logr(reads: DataFrame, loci: LocusIndex, cohort: Cohort) -> DataFrame:
    """Make logR comparable across pairs in two ways: library-size scaling and autosomal median centering."""
    raw_logr = materialize(_non_null_logr(reads, loci, cohort))
    medians = exact_medians(raw_logr.filter(is_autosome()), ["tumor_id"], "log_r")
    return with_pair_values(
        with_library_sizes(raw_logr, reads, cohort), medians
    ).select(
        *raw_logr.columns,
        (col("log_r") - log_ratio("tumor_library", "normal_library")).alias(
            "scaled_log_r"
        ),
        (col("log_r") - col("median")).alias("centered_log_r"),
    )


def sex_adjusted_logr(reads: DataFrame, loci: LocusIndex, cohort: Cohort) -> DataFrame:
    """Adjust logR to a diploid baseline: subtract 1 on X and Y for XY patients, and exclude Y for XX patients.

    A pair's ``sex`` comes from the normal, falling back to the tumor if the sample sheet has no valid value.
    """

    def get_first_valid_sex(*sample_ids: int) -> str | None:
        reported_sexes = (
            cohort.samples[sample_id].sex
            for sample_id in sample_ids
            if sample_id in cohort.samples
        )
        return next((sex for sex in reported_sexes if sex in ("XX", "XY")), None)

    sex_rows = [
        (tumor_id, get_first_valid_sex(normal_id, tumor_id))
        for tumor_id, normal_id in cohort.pairs.items()
    ]
    sex_lookup = create_local_dataframe(
        cohort.spark, sex_rows, "tumor_id long, sex string"
    )
    sex, contig = col("sex"), col("contig")
    is_haploid = (sex == "XY") & contig.isin("X", "x", "Y", "y")
    return (
        with_pair_values(pair_depth_at(reads, loci, cohort), sex_lookup)
        .filter(~(sex.eqNullSafe("XX") & contig.isin("Y", "y")))
        .withColumn("adjusted_log_r", col("log_r") - when(is_haploid, 1).otherwise(0))
        .select("tumor_id", *LOCUS_KEYS, "sex", "log_r", "adjusted_log_r")
    )


def smoothed_logr(
    reads: DataFrame, loci: LocusIndex, cohort: Cohort, radius: int = 25
) -> DataFrame:
    """Compute the rolling median of logR over each locus and up to ``radius`` loci on either side in its contig."""
    raw_logr = _non_null_logr(reads, loci, cohort)
    windowed = with_bounded_window_columns(
        raw_logr,
        position_ordering(["tumor_id", "contig"], "pos"),
        radius,
        lambda window: {
            "near": sort_array(
                collect_list("log_r").over(window.rowsBetween(-radius, radius))
            )
        },
    )
    window_size = size("near")
    median = (
        get("near", shiftright(window_size - 1, 1))
        + get("near", shiftright(window_size, 1))
    ) / 2
    return windowed.select(
        *raw_logr.columns,
        window_size.alias("n_neighbors"),
        median.alias("smoothed_log_r"),
    )


def _non_null_logr(reads: DataFrame, loci: LocusIndex, cohort: Cohort) -> DataFrame:
    return (
        pair_depth_at(reads, loci, cohort)
        .filter(col("log_r").isNotNull())
        .select("tumor_id", *LOCUS_KEYS, "log_r")
    )


def window_counts(reads: DataFrame, width: int) -> DataFrame:
    """Count the reads per sample that start in each fixed-width genomic window."""
    window_start = (bin_index("start_pos", width) * width).alias("window_start")
    return reads.groupBy("sample_id", "contig", window_start).agg(
        count("*").alias("reads")
    )


def window_logr(reads: DataFrame, cohort: Cohort, width: int = 10_000) -> DataFrame:
    """Compute library-scaled logR from the reads that start in each window. Requires no catalog or targets."""
    counts = materialize(window_counts(cohort.paired(reads), width))
    pair_counts = cohort.pair_up(counts, ["contig", "window_start"], ["reads"])
    return _with_scaled_logr(
        with_library_sizes(pair_counts, counts, cohort, weight="reads")
    )


def gene_logr(reads: DataFrame, targets: Targets, cohort: Cohort) -> DataFrame:
    """Compute library-scaled logR per gene. A read is counted once for each gene it overlaps."""
    gene_targets = targets.rows.filter(col("gene").isNotNull())
    overlaps = join_distinct_overlaps(cohort.paired(reads), gene_targets, ["gene"])
    counts = overlaps.groupBy("sample_id", "gene").agg(count("*").alias("reads"))
    pair_counts = (
        cohort.pair_up(counts, ["gene"], ["reads"])
        .join(gene_targets.groupBy("gene").agg(count("*").alias("n_targets")), "gene")
        .select("tumor_id", "gene", "n_targets", "tumor_reads", "normal_reads")
    )
    return _with_scaled_logr(with_library_sizes(pair_counts, reads, cohort))


def _with_scaled_logr(counts: DataFrame) -> DataFrame:
    library_fractions = try_divide("tumor_reads", "tumor_library"), try_divide(
        "normal_reads", "normal_library"
    )
    return counts.withColumn("log_r", log_ratio(*library_fractions)).drop(
        "tumor_library", "normal_library"
    )
