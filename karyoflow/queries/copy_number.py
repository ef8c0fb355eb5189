"""Denoising, segmentation and calling of copy-number changes."""

from pyspark.sql import DataFrame, SparkSession

from karyoflow.plans import alleles, copy_number, denoising, models, purity
from karyoflow.queries.study import Study
from karyoflow.sinks.tables import write_table


def panel_of_normals_logr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a panel of all normals and compute logR against it for every tumor, paired or unpaired."""
    study = Study(spark, data_dir)
    cohort = study.cohort()
    fractions = denoising.coverage_fractions(study.reads(), study.targets(), cohort)
    panel = write_table(
        denoising.panel_of_normals(fractions, cohort), f"{study.folder(out_dir)}/panel"
    )
    return denoising.logr_against_panel(fractions, panel, cohort)


def gc_corrected_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each pair's per-target logR for GC bias."""
    study = Study(spark, data_dir)
    return denoising.gc_corrected_logr(study.points(), study.targets(), study.genome())


def pca_denoised_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the normals' main component of technical variation from each tumor's coverage profile."""
    study = Study(spark, data_dir)
    return denoising.pca_denoised_logr(study.reads(), study.targets(), study.cohort())


def segment_logr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tumor's chromosomes into segments of constant logR."""
    return copy_number.segment_logr(Study(spark, data_dir).points())


def segment_logr_baf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment logR and BAF jointly, which also detects copy-neutral loss of heterozygosity."""
    return _joint_segments(Study(spark, data_dir)).drop(
        "squared_imbalance", "allele_reads"
    )


def allele_specific_copy_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tumor's purity and ploidy, and integer major and minor copy numbers per segment."""
    return purity.allele_specific_copy_number(_joint_segments(Study(spark, data_dir)))


def _joint_segments(study: Study) -> DataFrame:
    return copy_number.segment_logr_baf(
        alleles.informative_sites(study.reads(), study.snp_sites(), study.cohort())
    )


def call_copy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each tumor's targets as loss, neutral or gain, favoring long runs of the same state."""
    return copy_number.call_copy_states(Study(spark, data_dir).points())


def recurrent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's gain and loss frequency across the cohort's patients."""
    study = Study(spark, data_dir)
    return copy_number.recurrent_copy_changes(study.points(), study.cohort())


def copy_level_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each tumor's logR into four levels, as candidate copy-number states."""
    return copy_number.cluster_copy_levels(Study(spark, data_dir).points())


def copy_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict losses and gains at all targets with a model trained on a separate copy-number assay."""
    study = Study(spark, data_dir)
    predictions = models.copy_state_model(
        study.points(), study.table("assay_copies")
    ).rows
    return predictions.select(
        "tumor_id", "target_id", "log_r", "label", "held_out", "predicted"
    )
