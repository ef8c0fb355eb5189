"""Jobs that take alignment files as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from karyoflow.functions.contigs import strip_chr
from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans.discovery import discover_cohort_sites, read_sites
from karyoflow.plans.ingest import ReadStore
from karyoflow.plans.preprocess import PreprocessOptions, preprocess_cohort
from karyoflow.queries.study import Study
from karyoflow.sinks.bgzf import block_gzip
from karyoflow.sinks.sam import write_sam
from karyoflow.sinks.unpack import unpack_fasta
from karyoflow.sources.bam import scan_bam
from karyoflow.sources.tracks import read_logr
from karyoflow.storage.scratch import scratch_scope


def preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pair's sorted logR and depths from BAM and VCF files; return the written rows."""
    study = Study(spark, data_dir)
    folder = study.folder(out_dir)
    with scratch_scope(spark):
        files, cohort, catalog = run_concurrently(
            study.bam_files, study.cohort, study.vcf_files
        )
        report = preprocess_cohort(
            files, cohort, folder, PreprocessOptions(vcf=catalog.paths)
        )
    return read_logr(spark, report.outputs.values())


def preprocess_from_loci(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pair's sorted logR, without depths, from BAM and loci files; return the written rows."""
    study = Study(spark, data_dir)
    folder = study.folder(out_dir)
    with scratch_scope(spark):
        files, cohort, loci = run_concurrently(
            study.bam_files, study.cohort, study.loci_files
        )
        report = preprocess_cohort(
            files,
            cohort,
            folder,
            PreprocessOptions(loci_file=loci.paths, with_depths=False),
        )
    return read_logr(spark, report.outputs.values()).drop("tumor_depth", "normal_depth")


def preprocess_from_sam(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sorted logR from a SAM export of the stored reads and a BGZF-compressed catalog; return the written rows."""
    study = Study(spark, data_dir)
    folder = study.folder(out_dir)
    with scratch_scope(spark):
        files, cohort, catalog = run_concurrently(
            lambda: write_sam(
                study.table("aligned_reads"),
                study.table("contig_dicts"),
                study.folder(),
            ),
            study.cohort,
            lambda: block_gzip(spark, study.vcf_files().paths, study.folder()),
        )
        report = preprocess_cohort(
            files, cohort, folder, PreprocessOptions(vcf=catalog)
        )
    return read_logr(spark, report.outputs.values())


def discover_het_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write logR and BAF at each normal's heterozygous sites from BAM and FASTA files; return the written rows."""
    study = Study(spark, data_dir)
    folder = study.folder(out_dir)
    with scratch_scope(spark):
        files, cohort, genome = run_concurrently(
            study.bam_files,
            study.cohort,
            lambda: unpack_fasta(study.table("fasta_records"), study.folder()),
        )
        report = discover_cohort_sites(files, cohort, genome, folder)
    return read_sites(spark, report.outputs.values())


def ingest_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid BAM files into a reads table and quarantine corrupt files."""
    study = Study(spark, data_dir)
    store = ReadStore(spark, study.folder(out_dir))
    with scratch_scope(spark):
        store.ingest(study.bam_files())
    return store.reads()


def read_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each sample's sequence dictionary from its valid BAM files, with one row per contig and declared length."""
    entries = scan_bam(Study(spark, data_dir).bam_files(), columns=()).dictionaries()
    return entries.groupBy(
        "sample_id", strip_chr("contig").alias("contig"), "contig_length"
    ).agg(
        F.min("header_index").alias("header_index"),
        count_distinct("file_id").alias("n_files"),
    )
