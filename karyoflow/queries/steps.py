"""Individual steps of the main job, each run on its full input, for tracing how a result is derived."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, count, count_if, lit

from karyoflow.functions import contigs
from karyoflow.operators import catalog
from karyoflow.operators.cohort import with_pair_values
from karyoflow.operators.depth import pair_depth_at
from karyoflow.operators.loci import merge_loci
from karyoflow.plans import coverage, logr, vcf_files
from karyoflow.queries.study import Study
from karyoflow.sinks import tracks
from karyoflow.sources import vcf
from karyoflow.sources.bam import scan_bam
from karyoflow.sources.fasta import parse_header_tokens
from karyoflow.sources.loci import get_raw_contig_names
from karyoflow.sources.text import read_lines
from karyoflow.sources.tracks import read_logr


def read_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all intact BAM files, adding each sample's role if known."""
    study = Study(spark, data_dir)
    roles = study.cohort().sheet.select("sample_id", "sample_role")
    return (
        scan_bam(study.bam_files())
        .alignments()
        .join(broadcast(roles), "sample_id", "left")
    )


def mapped_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alignments that count toward depth, with their reference ranges."""
    return (
        Study(spark, data_dir)
        .reads()
        .select("sample_id", "read_name", "flag", "contig", "start_pos", "end_pos")
    )


def strip_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw contig names in each input with their normalized names.

    ``n_rows`` counts table rows, VCF records, well-formed loci tokens and FASTA headers, or intact BAM header entries.
    """
    study = Study(spark, data_dir)
    names_by_source = {
        "vcf_lines": vcf.parse_records(study.table("vcf_lines")).select("chrom"),
        "loci_lines": get_raw_contig_names(study.loci_tokens()),
        "fasta_records": get_raw_contig_names(
            parse_header_tokens(study.table("fasta_records"))
        ),
        "bam_files": scan_bam(study.bam_files(), columns=())
        .dictionaries()
        .select("contig"),
    }
    for table in (
        "aligned_reads",
        "contig_dicts",
        "capture_targets",
        "array_genotypes",
    ):
        names_by_source[table] = study.table(table).select("contig")
    raw_names = reduce(
        DataFrame.union,
        (df.select(lit(source), "*") for source, df in names_by_source.items()),
    )
    raw_names = raw_names.toDF("source", "spelling").dropna()
    name_counts = raw_names.groupBy("source", "spelling").agg(
        count("*").alias("n_rows")
    )
    return name_counts.withColumn("contig", contigs.strip_chr("spelling"))


def contig_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read count and sort rank of each contig with reads. Unranked contigs sort last."""
    counts = (
        Study(spark, data_dir)
        .reads()
        .groupBy("contig")
        .agg(count("*").alias("n_reads"))
    )
    return counts.withColumn("contig_rank", contigs.contig_rank())


def read_vcf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the VCF files as raw, numbered lines."""
    sources = Study(spark, data_dir).vcf_files()
    return sources.with_source_lines(read_lines(spark, sources.paths))


def drop_intronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop intronic VCF lines by substring match."""
    return catalog.drop_intronic(Study(spark, data_dir).table("vcf_lines"))


def write_vcf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each VCF as ordered part files, keeping all headers and dropping records flagged as intronic."""
    study = Study(spark, data_dir)
    sources = study.vcf_files()
    outputs = vcf_files.write_filtered_vcf(
        spark, sources.paths, study.folder(out_dir), single_file=False, match="flag"
    )
    return sources.with_source_names(
        read_lines(spark, outputs), vcf_files.FILTERED_SUFFIX
    )


def variant_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0-based interval of each non-intronic variant, with one row per alternate allele."""
    variants = vcf.parse_variants(drop_intronic(spark, data_dir))
    return variants.select(
        "file_name", "line_no", "alt_no", "contig", "start_pos", "end_pos"
    )


def interval_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each non-intronic record as a loci file line."""
    records = catalog.parse_non_intronic_records(
        Study(spark, data_dir).table("vcf_lines")
    )
    return records.select(
        "file_name", "line_no", contigs.interval_label("chrom").alias("label")
    )


def position_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog locus with the label used in the output files."""
    return (
        Study(spark, data_dir).catalog_loci().withColumn("locus", contigs.locus_label())
    )


def write_loci(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all user-supplied loci files into one normalized, sorted loci file and return its lines."""
    study = Study(spark, data_dir)
    folder = study.folder(out_dir)
    tracks.write_loci(
        merge_loci(study.loci_tokens(), study.contig_lengths()),
        folder,
        {0: "loci.txt"},
        lit(0),
    )
    return read_lines(spark, f"{folder}/loci.txt").drop("file_name")


def skip_empty_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth at the catalog loci for each sample in the sample sheet, skipping uncovered loci."""
    study = Study(spark, data_dir)
    return coverage.locus_depth(
        study.reads(), study.catalog_index(), study.cohort().samples, skip_empty=True
    )


def log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's depths and logR at the catalog loci, unordered to avoid the cost of a sort."""
    study = Study(spark, data_dir)
    return pair_depth_at(study.reads(), study.catalog_index(), study.cohort())


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's logR at the catalog loci in genome order, without the depth columns."""
    study = Study(spark, data_dir)
    return logr.tumor_normal_logr(
        study.reads(), study.catalog_index(), study.cohort(), with_depths=False
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each pair's logR output would contain, and how many have a null logR."""
    count_exprs = [
        count("*").alias("n_lines"),
        count_if(col("log_r").isNull()).alias("n_missing"),
    ]
    pairs = (
        Study(spark, data_dir).cohort().members.filter("is_tumor").select("tumor_id")
    )
    return with_pair_values(
        pairs, log_ratio(spark, data_dir).groupBy("tumor_id").agg(*count_exprs)
    ).fillna(0)


def tsv_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pair's logR output as TSV lines without writing them."""
    line = concat(contigs.locus_label(), tracks.format_logr_fields(with_depths=True))
    return log_ratio(spark, data_dir).select(
        "tumor_id", "contig", "pos", line.alias("line_text")
    )


def write_logr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pair's sorted logR and depths at the catalog loci from stored reads and return the lines."""
    study = Study(spark, data_dir)
    cohort = study.cohort()
    folder = study.folder(out_dir)
    relative_paths = tracks.logr_output_paths(cohort.pairs)
    tracks.write_logr(
        pair_depth_at(study.reads(), study.catalog_index(), cohort),
        folder,
        relative_paths,
    )
    return read_logr(spark, [f"{folder}/{path}" for path in relative_paths.values()])
