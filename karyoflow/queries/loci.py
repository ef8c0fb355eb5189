"""Jobs for user-supplied loci files and genomic sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from karyoflow.functions.contigs import contig_rank, locus_label
from karyoflow.operators import loci
from karyoflow.operators.ordering import genome_ordering, with_row_number
from karyoflow.plans import annotation
from karyoflow.queries.study import Study
from karyoflow.sources import loci as loci_files


def read_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each token in the loci files into a range, or flag it as malformed."""
    sources = Study(spark, data_dir).loci_files()
    return sources.with_source_lines(loci_files.read_loci(spark, sources.paths))


def resolve_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct token against each matched normal's contig lengths."""
    study = Study(spark, data_dir)
    return loci.resolve_loci(
        study.loci_tokens(), study.contig_lengths(), study.cohort().pairs.values()
    )


def merge_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ranges from all loci files into disjoint ranges."""
    study = Study(spark, data_dir)
    return loci.merge_loci(study.loci_tokens(), study.contig_lengths())


def loci_target_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ranges as requested only, targeted by the assay only, or both."""
    study = Study(spark, data_dir)
    return annotation.loci_target_overlap(
        study.loci_tokens().filter(col("kind") == "range"), study.targets()
    )


def genomic_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads per start position, with a locus label and a row number in genome order."""
    reads = Study(spark, data_dir).reads()
    start_counts = reads.groupBy("contig", col("start_pos").alias("pos")).agg(
        count("*").alias("n_reads")
    )
    return with_row_number(start_counts, genome_ordering()).select(
        "contig",
        "pos",
        contig_rank().alias("contig_rank"),
        locus_label().alias("locus"),
        "n_reads",
        "ordinal",
    )
