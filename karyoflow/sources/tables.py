"""Schemas and reader for a study's tables, each stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name string, line_no long, line_text string"

SCHEMAS = {
    "aligned_reads": (
        "read_name string, sample_id long, flag int, contig string, start_pos long, mapq int, cigar string, "
        "seq string, qual string, read_group string, sequenced_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "bam_files": "file_id long, sample_id long, file_name string, file_bytes binary, loaded_at timestamp_ntz",
    "sample_sheet": "sample_id long, case_id long, sample_role string, normal_id long, sex string",
    "contig_dicts": "sample_id long, contig string, contig_length long",
    "vcf_lines": _LINES_SCHEMA,
    "vcf_updates": (
        "update_id long, variant_id string, change_kind string, line_text string, published_at timestamp_ntz"
    ),
    "loci_lines": _LINES_SCHEMA,
    "fasta_records": "record_id long, record_text string",
    "capture_targets": "target_id long, contig string, start_pos long, end_pos long, gene string",
    "array_genotypes": "sample_id long, contig string, pos long, alt_copies int",
    "assay_copies": "sample_id long, target_id long, copies int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
