"""Allele-level queries on the stored reads: pileups, BAF, genotypes and phasing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans import alleles, haplotypes, models, somatic
from karyoflow.queries.study import Study
from karyoflow.sinks.tracks import write_loci
from karyoflow.storage.scratch import materialize


def reads_at_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per read and overlapping catalog locus, with the read's base at that locus."""
    study = Study(spark, data_dir)
    read_bases = study.catalog_index().bases(study.reads())
    return read_bases.select(
        "sample_id",
        "contig",
        "pos",
        "read_name",
        "flag",
        "mapq",
        "start_pos",
        "end_pos",
        "base",
    )


def flat_map_pileups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's pileup base counts with the reference base, computed through the pileup callback."""
    study = Study(spark, data_dir)
    inputs = run_concurrently(
        study.reads, study.catalog_loci, study.cohort, study.genome
    )
    return somatic.base_counts(*inputs)


def b_allele_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's allele counts and BAF at known SNVs."""
    study = Study(spark, data_dir)
    return alleles.b_allele_frequency(study.reads(), study.variants())


def germline_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotype each normal at the SNP sites to identify where tumor BAF is informative."""
    study = Study(spark, data_dir)
    return alleles.germline_genotypes(study.reads(), study.snp_sites(), study.cohort())


def fragment_allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fragment-level allele counts and BAF, counting overlapping mates once and ignoring low-quality bases."""
    study = Study(spark, data_dir)
    return alleles.fragment_allele_counts(study.reads(), study.snp_sites())


def allelic_imbalance_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions of allelic imbalance in each tumor relative to its matched normal."""
    study = Study(spark, data_dir)
    informative_sites = alleles.informative_sites(
        study.reads(), study.snp_sites(), study.cohort()
    )
    return alleles.allelic_imbalance_regions(informative_sites)


def somatic_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate SNVs across the reference genome that are present in a tumor but not in its normal."""
    study = Study(spark, data_dir)
    return somatic.somatic_candidates(
        study.reads(), study.genome_chunks(), study.variants(), study.cohort()
    )


def select_snp_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the common SNP sites that are well covered in most normals, and write them to a loci file."""
    study = Study(spark, data_dir)
    panel = materialize(
        alleles.select_snp_panel(
            study.reads(), study.snp_sites(with_frequency=True), study.cohort()
        )
    )
    ranges = panel.withColumns({"start_pos": col("pos"), "end_pos": col("pos") + 1})
    write_loci(ranges, study.folder(out_dir), {0: "snp_panel_loci.txt"}, lit(0))
    return panel


def phase_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each normal's heterozygous sites into phase blocks linked by fragments, so that BAF can be pooled."""
    study = Study(spark, data_dir)
    return alleles.phase_blocks(study.reads(), study.snp_sites(), study.cohort())


def haplotype_baf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase each normal's alleles into haplotypes and pool the tumor's BAF over each phase block."""
    study = Study(spark, data_dir)
    return haplotypes.haplotype_baf(study.reads(), study.snp_sites(), study.cohort())


def genotype_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each normal's genotypes with a model trained on genotyping array labels."""
    labels = Study(spark, data_dir).table("array_genotypes")
    return models.genotype_model(germline_genotypes(spark, data_dir), labels).rows
