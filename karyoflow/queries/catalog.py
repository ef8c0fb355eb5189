"""Variant catalog and reference genome jobs. None of them requires reads."""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.operators.genome import fill_unknown_bases
from karyoflow.operators.thinning import thin_sites
from karyoflow.plans import annotation, vcf_files
from karyoflow.plans.incremental import CatalogStore, split_update_batches
from karyoflow.queries.study import Study
from karyoflow.sinks.tables import write_table
from karyoflow.sinks.unpack import unpack_fasta
from karyoflow.sources import fasta, vcf
from karyoflow.sources.text import read_lines

READ_LENGTH = 100


def loci_from_vcf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each VCF's non-intronic variants to a loci file and return its lines, labeled by source VCF."""
    study = Study(spark, data_dir)
    sources = study.vcf_files()
    output_paths = vcf_files.loci_from_vcf(spark, sources.paths, study.folder(out_dir))
    return sources.with_source_names(
        read_lines(spark, output_paths), vcf_files.LOCI_SUFFIX
    )


def write_filtered_vcf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each VCF without its intronic lines and return the output lines, labeled by source VCF."""
    study = Study(spark, data_dir)
    sources = study.vcf_files()
    output_paths = vcf_files.write_filtered_vcf(
        spark, sources.paths, study.folder(out_dir)
    )
    return sources.with_source_names(
        read_lines(spark, output_paths), vcf_files.FILTERED_SUFFIX
    )


def read_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the VCF files into a typed table with one row per alternate allele."""
    study = Study(spark, data_dir)
    sources = study.vcf_files()
    return sources.with_source_lines(
        vcf_files.load_variants(spark, sources.paths, study.folder(out_dir))
    )


def drop_intronic_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop intronic records by INFO key, flagging the lines that a substring match would wrongly drop."""
    return annotation.compare_intron_rules(Study(spark, data_dir).table("vcf_lines"))


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the catalog and upsert the published changes in batches, in arrival order."""
    study = Study(spark, data_dir)
    store = CatalogStore(spark, study.folder(out_dir))
    store.load("release", study.table("vcf_lines"))
    for batch_id, updates in split_update_batches(
        study.table("vcf_updates"), n_batches=3
    ).items():
        store.update(batch_id, updates)
    return store.read()


def read_genome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the FASTA text into a table of 1,000-base chunks, filling unknown bases with N."""
    study = Study(spark, data_dir)
    genome = fasta.read_genome(
        spark, unpack_fasta(study.table("fasta_records"), study.folder())
    )
    return write_table(fill_unknown_bases(genome), f"{study.folder(out_dir)}/genome")


def catalog_ref_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's REF against the genome to detect a wrong assembly or swapped alleles."""
    study = Study(spark, data_dir)
    return annotation.check_ref_alleles(
        vcf.parse_records(study.table("vcf_lines")), study.genome()
    )


def site_gc_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GC content within 50 and 500 bases of each SNP site, as a covariate for logR correction."""
    study = Study(spark, data_dir)
    return annotation.site_gc_content(study.snp_sites(), study.genome())


def nearest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest capture target to each SNP site, with its gene and distance."""
    study = Study(spark, data_dir)
    return annotation.nearest_target(study.snp_sites(), study.targets())


def thin_snp_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin SNP sites to at least one read length apart, so that adjacent sites do not share reads."""
    return thin_sites(Study(spark, data_dir).snp_sites(), READ_LENGTH)
