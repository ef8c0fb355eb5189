"""Streaming jobs, run by replaying the stored tables in several batches."""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.operators.range_join import VariantIndex
from karyoflow.queries.study import Study
from karyoflow.streaming.deliveries import LiveAlleleCounts
from karyoflow.streaming.reads import (
    HourlyYield,
    LiveLogR,
    ReadLanding,
    TargetReadiness,
)
from karyoflow.streaming.replay import replay


def stream_logr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update depths and logR at the catalog loci as reads arrive."""
    study = Study(spark, data_dir)
    job = LiveLogR(spark, study.folder(out_dir), study.catalog_index(), study.cohort())
    return replay(job, study.table("aligned_reads"), spread_by="loaded_at")


def stream_ingest_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming alignments into a table exactly once, deduplicating redelivered rows."""
    study = Study(spark, data_dir)
    return replay(
        ReadLanding(spark, study.folder(out_dir)),
        study.table("aligned_reads"),
        spread_by="loaded_at",
    )


def stream_hourly_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each sample's yield per hour of sequencing and the amount of late-arriving data."""
    study = Study(spark, data_dir)
    return replay(
        HourlyYield(spark, study.folder(out_dir)),
        study.table("aligned_reads"),
        spread_by="loaded_at",
    )


def stream_target_ready(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report when each target of a sample reaches 10 distinct fragments, so that sequencing can stop."""
    study = Study(spark, data_dir)
    job = TargetReadiness(spark, study.folder(out_dir), study.targets())
    return replay(job, study.table("aligned_reads"), spread_by="loaded_at")


def stream_bam_allele_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update allele counts and BAF at the SNP sites as BAM files arrive."""
    study = Study(spark, data_dir)
    job = LiveAlleleCounts(
        spark, study.folder(out_dir), VariantIndex(study.snp_sites())
    )
    return replay(job, study.bam_files(f"{job.path}/delivered"), spread_by="file_id")
