"""Allele-level analyses at known variants: BAF, genotyping, sample identity and phasing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
)

from karyoflow.functions.alignments import is_primary
from karyoflow.functions.contigs import bin_index, is_autosome
from karyoflow.functions.ratios import (
    MIN_ALLELE_DEPTH,
    allele_depth,
    alt_copies,
    baf,
    is_heterozygous,
)
from karyoflow.operators.cohort import (
    Cohort,
    filter_samples,
    sequenced_samples,
    with_sample_number,
)
from karyoflow.operators.components import connected_components
from karyoflow.operators.depth import (
    LOCUS_KEYS,
    allele_counts,
    depth_at,
    pair_allele_counts,
)
from karyoflow.operators.ordering import TILE_SIZE, position_ordering, with_running_sum
from karyoflow.operators.range_join import ALLELE_COLUMNS, LocusIndex, VariantIndex
from karyoflow.operators.statistics import gram_matrix
from karyoflow.storage.scratch import materialize


def b_allele_frequency(reads: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute each sample's depth, allele counts and ``baf`` at the SNVs it covers."""
    return allele_counts(reads, VariantIndex(variants)).withColumn("baf", baf())


def germline_genotypes(reads: DataFrame, sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Call each normal's ``alt_copies`` at sites with ref or alt reads; null if allele depth is too low."""
    counts = allele_counts(
        filter_samples(reads, cohort.normal_ids), VariantIndex(sites)
    ).filter(allele_depth() > 0)
    return counts.drop("depth").withColumn(
        "alt_copies", when(allele_depth() >= MIN_ALLELE_DEPTH, alt_copies(baf()))
    )


def fragment_allele_counts(
    reads: DataFrame, sites: DataFrame, min_quality: int = 20
) -> DataFrame:
    """Compute allele counts and BAF from high-quality bases of primary reads, counting each fragment once.

    A fragment whose reads disagree at a site is counted as discordant at that site.
    """
    base_calls = (
        VariantIndex(sites)
        .bases(reads.filter(is_primary()))
        .filter(col("base_code").isNotNull() & (col("base_quality") >= min_quality))
    )
    fragments = base_calls.groupBy(
        "sample_id", *LOCUS_KEYS, *ALLELE_COLUMNS, "read_name"
    ).agg(
        when(F.min("base_code") == F.max("base_code"), F.min("base_code")).alias("vote")
    )
    consensus = col("vote")
    ref = col("ref")
    alt = col("alt")
    counts = fragments.groupBy("sample_id", *LOCUS_KEYS).agg(
        count_if(consensus == ref).alias("ref_fragments"),
        count_if(consensus == alt).alias("alt_fragments"),
        count_if((consensus != ref) & (consensus != alt)).alias("other_fragments"),
        count_if(consensus.isNull()).alias("discordant_fragments"),
    )
    return counts.withColumn(
        "baf", try_divide("alt_fragments", col("ref_fragments") + col("alt_fragments"))
    )


def sample_concordance(
    reads: DataFrame, sites: DataFrame, cohort: Cohort, min_concordance: float = 0.8
) -> DataFrame:
    """Compute pairwise autosomal genotype concordance and flag results inconsistent with the case IDs.

    Genotypes are one-hot encoded with a row per site and a column per sample and genotype. The Gram
    matrix holds all the counts, which avoids enumerating sample pairs at each site.
    """
    sample_ids = lit(list(cohort.samples)).cast("array<long>")
    case_ids = lit([sample.case_id for sample in cohort.samples.values()]).cast(
        "array<long>"
    )
    counts = allele_counts(
        filter_samples(reads, cohort.samples), VariantIndex(sites.filter(is_autosome()))
    )
    matrix_entries = with_sample_number(
        counts.filter(allele_depth() >= MIN_ALLELE_DEPTH), cohort.samples
    ).select(
        *LOCUS_KEYS,
        (col("sample_no") * 3 + alt_copies(baf())).alias("column"),
        lit(1.0).alias("value")
    )
    n_sites = col("product").cast("long")
    dosage_diff = F.abs(col("i") % 3 - col("j") % 3)
    a, b = col("a"), col("b")
    pair_counts = (
        gram_matrix(matrix_entries, LOCUS_KEYS, 3 * len(cohort.samples))
        .groupBy(
            bin_index("i", 3).cast("int").alias("a"),
            bin_index("j", 3).cast("int").alias("b"),
        )
        .agg(
            F.sum(n_sites).alias("n_sites"),
            F.sum(when(dosage_diff == 0, n_sites).otherwise(0)).alias("n_equal"),
            F.sum(when(dosage_diff == 2, n_sites).otherwise(0)).alias("n_opposite"),
        )
    )
    concordance = col("n_equal") / col("n_sites")
    same_case = case_ids[a] == case_ids[b]
    return pair_counts.filter(a < b).select(
        sample_ids[a].alias("sample_a"),
        sample_ids[b].alias("sample_b"),
        "n_sites",
        "n_equal",
        "n_opposite",
        concordance.alias("concordance"),
        same_case.alias("same_case"),
        (same_case != (concordance >= min_concordance)).alias("suspect"),
    )


def estimate_contamination(
    reads: DataFrame, sites: DataFrame, min_baf: float = 0.8
) -> DataFrame:
    """Estimate each sample's contamination fraction from its homozygous-alternate sites.

    Reference reads at these sites are attributed to another individual, assumed to carry the reference
    allele at the rate implied by the site's population ``frequency``.
    """
    eligible_sites = sites.filter(is_autosome() & col("frequency").isNotNull())
    return (
        allele_counts(reads, VariantIndex(eligible_sites))
        .filter((allele_depth() >= MIN_ALLELE_DEPTH) & (baf() >= min_baf))
        .groupBy("sample_id")
        .agg(
            count("*").alias("n_sites"),
            F.sum("ref_count").alias("ref_reads"),
            F.sum(allele_depth() * (1 - col("frequency"))).alias("expected_reads"),
        )
        .withColumn("contamination", try_divide("ref_reads", "expected_reads"))
    )


def select_snp_panel(
    reads: DataFrame,
    sites: DataFrame,
    cohort: Cohort,
    frequency_range: tuple[float, float] = (0.05, 0.95),
    min_depth: int = 10,
    min_covered_fraction: float = 0.8,
) -> DataFrame:
    """Select common SNPs where at least ``min_covered_fraction`` of sequenced normals reach ``min_depth``."""
    normal_reads = filter_samples(reads, cohort.normal_ids)
    common_sites = LocusIndex(sites.filter(col("frequency").between(*frequency_range)))
    depths = materialize(depth_at(normal_reads, common_sites))
    n_normals = len(sequenced_samples(normal_reads, depths))
    site_coverage = depths.groupBy(*LOCUS_KEYS).agg(
        count_if(col("depth") >= min_depth).alias("n_covered"),
        sort_array(collect_list("depth"), asc=False).alias("depths"),
    )
    # Normals with no coverage are missing from the descending array, so out-of-range indices mean depth 0.
    upper, lower = (
        coalesce(get("depths", index), lit(0))
        for index in ((n_normals - 1) // 2, n_normals // 2)
    )
    selected = site_coverage.filter(
        (col("n_covered") > 0)
        & (try_divide("n_covered", lit(n_normals)) >= min_covered_fraction)
    )
    return common_sites.loci.join(
        selected.select(
            *LOCUS_KEYS, "n_covered", ((upper + lower) / 2).alias("median_depth")
        ),
        LOCUS_KEYS,
    )


def informative_sites(reads: DataFrame, sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Return paired allele counts at autosomal sites with a heterozygous normal and sufficient tumor depth."""
    counts = pair_allele_counts(
        reads, VariantIndex(sites.filter(is_autosome())), cohort
    )
    return counts.filter(
        is_heterozygous("normal_") & (allele_depth("tumor_") >= MIN_ALLELE_DEPTH)
    )


def allelic_imbalance_regions(
    informative_counts: DataFrame,
    balanced_range: tuple[float, float] = (0.3, 0.7),
    min_sites: int = 3,
) -> DataFrame:
    """Find runs of `informative_sites` where the tumor BAF is not strictly inside ``balanced_range``."""
    tumor_baf = col("baf")
    is_balanced = (tumor_baf > balanced_range[0]) & (tumor_baf < balanced_range[1])
    sites = informative_counts.select(
        "tumor_id", *LOCUS_KEYS, baf("tumor_").alias("baf")
    )
    return (
        with_running_sum(
            sites,
            position_ordering(["tumor_id", "contig"], "pos"),
            "run",
            is_balanced.cast("int"),
        )
        .filter(~is_balanced)
        .groupBy("tumor_id", "contig", "run")
        .agg(
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count("*").alias("n_sites"),
            avg(greatest(tumor_baf, 1 - tumor_baf)).alias("mean_major_baf"),
        )
        .filter(col("n_sites") >= min_sites)
        .drop("run")
    )


def phase_blocks(reads: DataFrame, sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Group each normal's heterozygous sites into phase blocks, linked transitively by shared fragments."""
    group_keys = ["sample_id", "contig"]
    normal_reads = filter_samples(reads, cohort.normal_ids)
    counts = allele_counts(normal_reads, VariantIndex(sites))
    het_index = VariantIndex(
        counts.filter(is_heterozygous()).select(*group_keys, "pos", "ref", "alt"),
        ["sample_id"],
    )
    allele_calls = het_index.bases(normal_reads).filter(
        col("base_code").isin(col("ref"), col("alt"))
    )

    roots = connected_components(
        _fragment_edges(allele_calls), group_keys
    ).withColumnRenamed("node", "pos")
    members = het_index.loci.join(roots, [*group_keys, "pos"], "left")
    members = materialize(
        members.select(*group_keys, "pos", coalesce("root", "pos").alias("block_start"))
    )
    blocks = members.groupBy(*group_keys, "block_start").agg(
        F.max("pos").alias("block_last"), count("*").alias("block_sites")
    )
    annotated = members.join(materialize(blocks), [*group_keys, "block_start"])
    return annotated.select(*members.columns, "block_last", "block_sites")


def _fragment_edges(allele_calls: DataFrame) -> DataFrame:
    """Build edges from each fragment's sites to its first site per tile, and from those to its first overall."""
    fragment_keys = ["sample_id", "contig", "read_name"]
    return (
        allele_calls.groupBy(*fragment_keys, bin_index("pos", TILE_SIZE))
        .agg(collect_set("pos").alias("sites"), F.min("pos").alias("first"))
        .withColumn(
            "very_first", F.min("first").over(Window.partitionBy(*fragment_keys))
        )
        .withColumn("high", explode("sites"))
        .withColumn(
            "low",
            when(col("high") > col("first"), col("first")).otherwise(col("very_first")),
        )
        .filter(col("low") < col("high"))
    )
