"""Catalog-free discovery of germline heterozygous sites, with logR and BAF, from BAMs and a reference genome."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char, col, count_if, get, lit, min_by, split, struct

from karyoflow.functions.contigs import contig_order
from karyoflow.functions.ratios import baf, log_ratio
from karyoflow.functions.text import parse_value, tsv_line, value_text
from karyoflow.operators.cohort import Cohort, filter_samples
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.range_join import ALLELE_COLUMNS, VariantIndex
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans.findings import RunReport, damaged_file_findings, write_findings
from karyoflow.plans.preprocess import require_pair_processed, build_single_pair_inputs
from karyoflow.plans.somatic import mismatch_counts
from karyoflow.sinks.text import write_text
from karyoflow.sources.bam import scan_bam
from karyoflow.sources.fasta import read_genome
from karyoflow.sources.text import read_numbered_lines
from karyoflow.storage.files import Files, Paths
from karyoflow.storage.scratch import materialize, scratch_scope

SITES_OUTPUT = "heterozygous_sites.txt"
MIN_ALLELE_DEPTH = 10
MIN_ALLELE_FRACTION = 0.25
# Output schema, in column order.
_SITE_FIELD_TYPES = {
    "contig": "string",
    "pos": "long",
    "ref": "string",
    "alt": "string",
    "log_r": "double",
    "tumor_depth": "long",
    "normal_depth": "long",
    "tumor_baf": "double",
    "normal_baf": "double",
}


def discover_sites(
    spark: SparkSession, tumor: Paths, normal: Paths, genome: Paths, out_dir: str
) -> RunReport:
    """Write ``<out_dir>/heterozygous_sites.txt`` from one pair's BAM files and the reference FASTA files."""
    bam_files, cohort = build_single_pair_inputs(spark, tumor, normal, (".bam",))
    return require_pair_processed(
        _run_discovery(
            bam_files,
            cohort,
            genome,
            out_dir,
            dict.fromkeys(cohort.pairs, SITES_OUTPUT),
        )
    )


def discover_cohort_sites(
    bam_files: DataFrame, cohort: Cohort, genome: Paths, out_dir: str
) -> RunReport:
    """Write ``<out_dir>/<tumor_id>/heterozygous_sites.txt`` for all pairs in one pass."""
    output_names = {tumor_id: f"{tumor_id}/{SITES_OUTPUT}" for tumor_id in cohort.pairs}
    return _run_discovery(
        cohort.paired(bam_files), cohort, genome, out_dir, output_names
    )


def heterozygous_sites(
    reads: DataFrame, genome: DataFrame, cohort: Cohort
) -> DataFrame:
    """Compute depths, logR and BAF where a normal is heterozygous for the reference and its most frequent alt allele.

    Only the normal's mismatches are counted genome-wide. Both pileups are computed only at sites with enough mismatches.
    """
    mismatches = mismatch_counts(filter_samples(reads, cohort.pairs.values()), genome)
    supported_alts = mismatches.filter(
        col("n_reads") >= MIN_ALLELE_DEPTH * MIN_ALLELE_FRACTION
    )
    candidates = supported_alts.groupBy(
        col("sample_id").alias("normal_id"), *LOCUS_KEYS, "ref"
    )
    candidates = candidates.agg(
        min_by("alt", struct(-col("n_reads"), "alt")).alias("alt")
    )

    count_filters = {
        "depth": lit(True),
        **{
            f"{allele}_count": col("base_code") == col(allele)
            for allele in ALLELE_COLUMNS
        },
    }
    role_filters = {"tumor": col("is_tumor"), "normal": ~col("is_tumor")}
    counts = [
        count_if(role_filters[role] & count_filters[name]).alias(f"{role}_{name}")
        for role in role_filters
        for name in count_filters
    ]
    base_calls = VariantIndex(candidates, ["normal_id"]).bases(cohort.per_member(reads))
    return (
        base_calls.groupBy(
            "tumor_id",
            *LOCUS_KEYS,
            *(char(allele).alias(allele) for allele in ALLELE_COLUMNS),
        )
        .agg(*counts)
        .withColumns(
            {
                "log_r": log_ratio(),
                "tumor_baf": baf("tumor_"),
                "normal_baf": baf("normal_"),
            }
        )
        .filter(col("normal_ref_count") + col("normal_alt_count") >= MIN_ALLELE_DEPTH)
        .filter(col("normal_baf").between(MIN_ALLELE_FRACTION, 1 - MIN_ALLELE_FRACTION))
        .select("tumor_id", *_SITE_FIELD_TYPES)
    )


def read_sites(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read and parse the output of `discover_cohort_sites`, adding ``tumor_id`` and ``line_no``."""
    raw_fields = {
        name: get(split("line_text", "\t"), index)
        for index, name in enumerate(_SITE_FIELD_TYPES)
    }
    parsed_fields = {
        name: (
            parse_value(raw_fields[name])
            if dtype == "double"
            else raw_fields[name].cast(dtype)
        )
        for name, dtype in _SITE_FIELD_TYPES.items()
    }
    lines = read_numbered_lines(spark, paths).withColumns(
        {"tumor_id": col("folder_name").try_cast("long"), **parsed_fields}
    )
    return lines.select(
        "tumor_id", *LOCUS_KEYS, "line_no", *list(_SITE_FIELD_TYPES)[len(LOCUS_KEYS) :]
    )


def _run_discovery(
    bam_files: DataFrame,
    cohort: Cohort,
    genome: Paths,
    out_dir: str,
    output_names: Mapping[int, str],
) -> RunReport:
    spark = cohort.spark
    Files(spark).refuse_existing(f"{out_dir}/{name}" for name in output_names.values())
    with scratch_scope(spark):
        scan, genome_chunks = run_concurrently(
            lambda: scan_bam(
                bam_files, columns=["flag", "contig", "start_pos", "cigar", "seq"]
            ),
            lambda: materialize(read_genome(spark, genome)),
        )
        active_cohort = cohort.with_samples(scan.sample_ids)
        findings, n_findings = write_findings(
            [damaged_file_findings(scan.damaged())], out_dir
        )
        sites = heterozygous_sites(
            mapped_reads(scan.alignments()), genome_chunks, active_cohort
        )
        formatted_fields = (
            value_text(name) if dtype == "double" else col(name).cast("string")
            for name, dtype in _SITE_FIELD_TYPES.items()
        )
        outputs = {tumor_id: output_names[tumor_id] for tumor_id in active_cohort.pairs}
        n_rows = write_text(
            sites,
            out_dir,
            outputs,
            "tumor_id",
            [*contig_order(), "pos"],
            tsv_line(*formatted_fields),
        )
    skipped_pairs = sorted(cohort.pairs.keys() - active_cohort.pairs.keys())
    return RunReport(
        {key: f"{out_dir}/{name}" for key, name in outputs.items()},
        n_rows,
        skipped_pairs,
        findings,
        n_findings,
    )
