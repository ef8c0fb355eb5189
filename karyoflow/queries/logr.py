"""Jobs that compute and export logR for the cohort's tumor-normal pairs from stored reads."""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.operators.range_join import VariantIndex
from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans import exports, logr
from karyoflow.plans.cohort_run import CohortRun
from karyoflow.queries.study import Study
from karyoflow.sinks.tracks import logr_output_paths, write_logr
from karyoflow.sources.tracks import read_tracks
from karyoflow.storage.scratch import materialize


def tumor_normal_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's tumor depth, normal depth and logR at every covered base of a non-intronic variant."""
    study = Study(spark, data_dir)
    return logr.tumor_normal_logr(
        *run_concurrently(study.reads, study.catalog_index, study.cohort)
    )


def whole_genome_logr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pair's depths and logR at every covered base of the contigs declared by its normal."""
    study = Study(spark, data_dir)
    cohort = study.cohort()
    runs = materialize(
        logr.whole_genome_runs(study.reads(), study.contig_lengths(), cohort)
    )
    write_logr(runs, study.folder(out_dir), logr_output_paths(cohort.pairs))
    return logr.logr_per_base(runs)


def snp_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR and depths over the requested loci, masked to 0 outside known variant positions."""
    study = Study(spark, data_dir)
    return logr.masked_logr(
        study.reads(), study.requested_index(), study.catalog_index(), study.cohort()
    )


def filtered_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR from primary, well-mapped reads only, requiring at least 10 of them in the normal."""
    study = Study(spark, data_dir)
    return logr.filtered_logr(study.reads(), study.catalog_index(), study.cohort())


def normalized_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logR by library size and median-center it, so that pairs are comparable."""
    study = Study(spark, data_dir)
    return logr.normalized_logr(study.reads(), study.catalog_index(), study.cohort())


def sex_adjusted_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR with the sex chromosomes of XY patients adjusted to the diploid scale of the autosomes."""
    study = Study(spark, data_dir)
    return logr.sex_adjusted_logr(study.reads(), study.catalog_index(), study.cohort())


def smoothed_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR and its rolling median over 51 loci within each contig."""
    study = Study(spark, data_dir)
    return logr.smoothed_logr(study.reads(), study.catalog_index(), study.cohort())


def window_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR in 10,000-base windows from all reads, for low-coverage or catalog-free runs."""
    study = Study(spark, data_dir)
    return logr.window_logr(study.reads(), study.cohort())


def gene_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logR per pair and gene to identify gene amplifications and losses."""
    study = Study(spark, data_dir)
    return logr.gene_logr(study.reads(), study.targets(), study.cohort())


def logr_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cohort's logR matrices, with loci as rows and pairs as columns."""
    study = Study(spark, data_dir)
    cohort = study.cohort()
    matrix = materialize(
        exports.logr_matrix(study.reads(), study.catalog_index(), cohort)
    )
    exports.write_logr_matrix(matrix, cohort, study.folder(out_dir))
    return matrix


def write_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write logR, tumor depth and normal depth as three sorted outputs per pair and return their lines."""
    study = Study(spark, data_dir)
    output_paths = exports.write_metrics(
        study.reads(), study.catalog_index(), study.cohort(), study.folder(out_dir)
    )
    return read_tracks(spark, output_paths)


def copy_number_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logR and BAF input tracks for an allele-specific caller and return them in wide format."""
    study = Study(spark, data_dir)
    site_index = VariantIndex(study.snp_sites())
    output_paths = exports.write_caller_inputs(
        study.reads(), site_index, study.cohort(), study.folder(out_dir)
    )
    return exports.read_caller_inputs(spark, output_paths)


def cohort_logr_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pair's logR over the requested loci in two runs and return the manifest.

    The first run stops after half the pairs. The second resumes using only the state in the output directory.
    """
    study = Study(spark, data_dir)
    reads = study.reads()
    requested = study.requested_index()
    cohort = study.cohort()
    folder = study.folder(out_dir)
    CohortRun(cohort, folder).advance(
        reads, requested, max_pairs=len(cohort.pairs) // 2
    )
    resumed_run = CohortRun(cohort, folder)
    resumed_run.advance(reads, requested)
    return resumed_run.write_manifest()
