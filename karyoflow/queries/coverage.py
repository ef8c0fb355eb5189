"""Depth of the stored reads at loci, at targets and across the genome."""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.operators import reads
from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans import coverage, logr
from karyoflow.plans.incremental import DepthStore
from karyoflow.queries.study import Study
from karyoflow.sinks.tracks import write_loci
from karyoflow.storage.scratch import materialize


def contigs_from_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer contig lengths from each sample's maximum read end, for runs without a sequence dictionary."""
    return reads.contigs_from_reads(Study(spark, data_dir).reads())


def locus_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth at every catalog locus for each sample in the sample sheet, including uncovered loci."""
    study = Study(spark, data_dir)
    mapped_reads, loci, cohort = run_concurrently(
        study.reads, study.catalog_index, study.cohort
    )
    return coverage.locus_depth(mapped_reads, loci, cohort.samples)


def sample_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's depth over the requested loci, masked to 0 outside known variant positions."""
    study = Study(spark, data_dir)
    return logr.masked_depth(
        study.reads(), study.requested_index(), study.catalog_index()
    )


def depth_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run-length encoded, genome-wide depth track for each sample."""
    return coverage.depth_track(Study(spark, data_dir).reads())


def pair_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sample's depth track, then combine the stored tracks into a logR track per pair."""
    study = Study(spark, data_dir)
    path = f"{study.folder(out_dir)}/depth_tracks"
    coverage.write_depth_tracks(study.reads(), path)
    return coverage.pair_tracks(coverage.read_depth_tracks(spark, path), study.cohort())


def callable_regions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ranges where both samples of a pair have depth >= 10, and write a loci file per pair."""
    study = Study(spark, data_dir)
    cohort = study.cohort()
    regions = materialize(coverage.callable_regions(study.reads(), cohort))
    write_loci(
        regions,
        study.folder(out_dir),
        {pair: f"{pair}/callable_loci.txt" for pair in cohort.pairs},
        "tumor_id",
    )
    return regions


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count targeted bases per sample and depth, with the fraction covered at that depth or higher."""
    study = Study(spark, data_dir)
    return coverage.depth_histogram(study.reads(), study.targets())


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read count, depth and breadth of coverage per sample and capture target."""
    study = Study(spark, data_dir)
    return coverage.target_coverage(study.reads(), study.targets())


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's depth percentiles over its covered bases, for choosing depth thresholds."""
    return coverage.depth_quantiles(Study(spark, data_dir).reads())


def depth_table_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new daily loads of reads into a stored table of depths at the catalog loci."""
    study = Study(spark, data_dir)
    store = DepthStore(spark, study.folder(out_dir), study.catalog_index())
    store.add_loads(study.reads())
    return store.read()
