"""Quality control jobs for stored reads and their samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from karyoflow.plans import alleles, duplicates, quality
from karyoflow.queries.study import Study
from karyoflow.sinks.tables import write_table


def validate_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split alignments into accepted and quarantined rows, and count validation outcomes per sample."""
    study = Study(spark, data_dir)
    return quality.validate_alignments(
        study.table("aligned_reads"), study.contig_lengths(), study.folder(out_dir)
    )


def dictionary_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contigs that differ between tumor and normal sequence dictionaries, and count the affected reads."""
    study = Study(spark, data_dir)
    return quality.dictionary_mismatches(
        study.reads(), study.contig_lengths(), study.cohort()
    )


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, mapping, duplicate and on-target metrics per sample and sequencing run."""
    study = Study(spark, data_dir)
    return quality.alignment_summary(study.table("aligned_reads"), study.targets())


def infer_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sample's sex from coverage and flag mismatches with the sample sheet."""
    study = Study(spark, data_dir)
    return quality.infer_sex(study.reads(), study.targets(), study.cohort())


def sample_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genotype concordance between all samples to detect sample swaps or incorrect pairings."""
    study = Study(spark, data_dir)
    return alleles.sample_concordance(study.reads(), study.snp_sites(), study.cohort())


def contamination_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of contaminating DNA in each sample."""
    study = Study(spark, data_dir)
    return alleles.estimate_contamination(
        study.reads(), study.snp_sites(with_frequency=True)
    )


def logr_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's logR noise as the median absolute difference between adjacent targets."""
    return quality.logr_noise(Study(spark, data_dir).points())


def approx_library_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fragment and position counts per sample, to assess whether more sequencing is worthwhile."""
    return quality.library_complexity(Study(spark, data_dir).reads())


def approx_hot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 1,000-base windows containing at least 0.5% of a sample's reads, as candidates for exclusion."""
    return quality.high_coverage_windows(
        Study(spark, data_dir).reads()
    ).withColumnRenamed("reads", "approx_reads")


def downsample_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a random 25% of each sample's fragments, keeping mates together, and return their row counts."""
    study = Study(spark, data_dir)
    sampled = write_table(
        quality.downsample(study.table("aligned_reads"), 0.25),
        f"{study.folder(out_dir)}/reads",
    )
    return sampled.groupBy("sample_id", "read_name").agg(count("*").alias("n_rows"))


def mark_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the reads, flagging all but the best copy of each molecule, and return per-fragment duplicate status."""
    study = Study(spark, data_dir)
    alignments = study.table("aligned_reads")
    families = duplicates.duplicate_families(alignments)
    write_table(
        duplicates.with_duplicate_flags(alignments, families),
        f"{study.folder(out_dir)}/reads",
    )
    return families
