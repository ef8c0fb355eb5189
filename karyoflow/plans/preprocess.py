"""End-to-end preprocessing job: reads BAM or SAM files and loci, and writes sorted logR and depths."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from karyoflow.errors import DamagedFileError
from karyoflow.operators.cohort import (
    Cohort,
    Sample,
    replicate_per_sample,
    filter_samples,
)
from karyoflow.operators.depth import pair_depth_runs_within
from karyoflow.operators.loci import OUT_OF_BOUNDS_VERDICTS, validate_loci
from karyoflow.operators.reads import contigs_from_reads, declared_contig_lengths
from karyoflow.operators.tasks import run_concurrently
from karyoflow.plans.findings import (
    RunReport,
    damaged_file_findings,
    to_findings,
    write_findings,
)
from karyoflow.plans.vcf_files import MALFORMED_SUFFIX, CatalogSpans
from karyoflow.sinks.tracks import LOGR_OUTPUT, logr_output_paths, write_logr
from karyoflow.sources import sam
from karyoflow.sources.alignments import AlignmentScan, read_placements
from karyoflow.sources.bam import SPLIT_BYTES, list_bam_files
from karyoflow.sources.loci import parse_loci, read_loci, raise_on_invalid_tokens
from karyoflow.sources.tables import SCHEMAS
from karyoflow.sources.text import read_lines
from karyoflow.storage.files import Files, Paths
from karyoflow.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class PreprocessOptions:
    """Loci selection and output options for a run. If no loci are given, every contig is processed.

    Attributes:
        vcf: A variant catalog whose non-intronic variants define the loci.
        loci_file: With ``vcf``, where its loci are written, or reused from if the file exists
            (default ``<out_dir>/catalog_loci.txt``). Without ``vcf``, the loci files to read.
        loci: An inline list such as ``"20:100-200, X"``.
        with_depths: Whether output lines include the tumor and normal depths after the logR.
        strict: Whether a malformed or out-of-bounds locus fails the run instead of being quarantined.
        sequence_dict: A ``.dict`` file whose contig lengths override those in the normal's headers.
        lengths_from_reads: Whether to infer contig lengths from the normal's reads instead of a dictionary.
        intron_match: How intronic records are detected; see `drop_intronic`.
        split_bytes: The number of bytes of a BAM file that each task reads.
    """

    vcf: Paths | None = None
    loci_file: Paths | None = None
    loci: str | None = None
    with_depths: bool = True
    strict: bool = False
    sequence_dict: str | None = None
    lengths_from_reads: bool = False
    intron_match: str = "line"
    split_bytes: int = SPLIT_BYTES

    def __post_init__(self):
        if self.vcf is not None and (
            self.loci is not None
            or not isinstance(self.loci_file, str | PathLike | None)
        ):
            raise ValueError("a catalog takes at most one loci file and no inline loci")
        if self.sequence_dict and self.lengths_from_reads:
            raise ValueError(
                "contig lengths come from a dictionary or from the reads, not both"
            )


def preprocess(
    spark: SparkSession,
    tumor: Paths,
    normal: Paths,
    out_dir: str,
    options: PreprocessOptions = PreprocessOptions(),
) -> RunReport:
    """Write ``<out_dir>/logR_tumor_normal_depth.txt`` from the BAM or SAM files of one tumor-normal pair.

    If the normal's SAM files declare no contigs, contig lengths are inferred from its reads.
    """
    files, cohort = build_single_pair_inputs(
        spark, tumor, normal, (".bam", *sam.FILE_EXTENSIONS)
    )
    with scratch_scope(spark):
        return require_pair_processed(
            _run_preprocessing(
                files,
                cohort,
                out_dir,
                dict.fromkeys(cohort.pairs, LOGR_OUTPUT),
                options,
            )
        )


def preprocess_cohort(
    files: DataFrame,
    cohort: Cohort,
    out_dir: str,
    options: PreprocessOptions = PreprocessOptions(),
) -> RunReport:
    """Write ``<out_dir>/<tumor_id>/logR_tumor_normal_depth.txt`` for all pairs in one pass.

    ``files`` has the columns ``file_id``, ``sample_id`` and ``path``; a sample may have multiple BAM or SAM files.
    """
    with scratch_scope(cohort.spark):
        return _run_preprocessing(
            cohort.paired(files),
            cohort,
            out_dir,
            logr_output_paths(cohort.pairs),
            options,
        )


def build_single_pair_inputs(
    spark: SparkSession, tumor: Paths, normal: Paths, extensions: tuple[str, ...]
) -> tuple[DataFrame, Cohort]:
    """Build the file listing and cohort for a single tumor-normal pair."""
    normal_id, tumor_id = 0, 1
    files = list_bam_files(spark, tumor, tumor_id, extensions).union(
        list_bam_files(spark, normal, normal_id, extensions)
    )
    return files, Cohort(
        spark, [Sample(normal_id, "normal"), Sample(tumor_id, "tumor", normal_id)]
    )


def require_pair_processed(report: RunReport) -> RunReport:
    """Return the report of a single-pair job, or raise `DamagedFileError` if the pair was skipped."""
    if report.skipped_pairs:
        raise DamagedFileError(
            f"the tumor or the normal has no intact file; see {report.set_aside}"
        )
    return report


@dataclass(frozen=True)
class _LociRequest:
    """A run's loci tokens (None for the whole genome), parse error findings and deferred file writes."""

    tokens: DataFrame | None
    findings: list[DataFrame] = field(default_factory=list)
    chores: list[Callable[[], object]] = field(default_factory=list)


def _run_preprocessing(
    files: DataFrame,
    cohort: Cohort,
    out_dir: str,
    output_names: Mapping[int, str],
    options: PreprocessOptions,
) -> RunReport:
    spark = files.sparkSession
    Files(spark).refuse_existing(f"{out_dir}/{name}" for name in output_names.values())
    request, scan = run_concurrently(
        partial(_build_loci_request, spark, out_dir, options),
        partial(read_placements, files, options.split_bytes),
    )
    readable_cohort = cohort.with_samples(scan.readable)
    normal_ids = set(readable_cohort.pairs.values())
    lengths = materialize(_contig_lengths(scan, normal_ids, options))

    findings = [*request.findings, damaged_file_findings(scan.damaged_files)]
    if scan.faulty_lines is not None:
        problem = lit("faulty_alignment")
        findings.append(
            to_findings(
                scan.faulty_lines,
                problem,
                "source",
                "fault",
                "line_no",
                array("sample_id"),
            )
        )
    ranges = None
    if request.tokens is not None:
        validated_loci = validate_loci(
            request.tokens, lengths, normal_ids, options.strict
        )
        ranges = validated_loci.filter(col("verdict") == "ok")
        out_of_bounds = validated_loci.filter(
            col("verdict").isin(OUT_OF_BOUNDS_VERDICTS)
        )
        findings.append(
            to_findings(
                out_of_bounds, "verdict", "file_name", "token", "line_no", "normal_ids"
            )
        )

    # Write the logR output last: once it exists it blocks reruns, so everything else must be persisted first.
    depths, (findings_path, n_findings), *_ = run_concurrently(
        partial(pair_depth_runs_within, scan.reads, readable_cohort, lengths, ranges),
        partial(write_findings, findings, out_dir),
        *request.chores,
    )
    outputs = {tumor_id: output_names[tumor_id] for tumor_id in readable_cohort.pairs}
    n_rows = write_logr(depths, out_dir, outputs, options.with_depths)
    skipped_pairs = sorted(cohort.pairs.keys() - readable_cohort.pairs.keys())
    return RunReport(
        {tumor_id: f"{out_dir}/{name}" for tumor_id, name in outputs.items()},
        n_rows,
        skipped_pairs,
        findings_path,
        n_findings,
    )


def _contig_lengths(
    scan: AlignmentScan, normal_ids: set[int], options: PreprocessOptions
) -> DataFrame:
    def infer_lengths(sample_ids: set[int]) -> DataFrame:
        return contigs_from_reads(filter_samples(scan.reads, sample_ids)).drop(
            "n_reads"
        )

    if options.lengths_from_reads:
        return infer_lengths(normal_ids)
    if options.sequence_dict:
        sequence_dict = sam.read_sequence_dictionary(
            scan.reads.sparkSession, options.sequence_dict
        )
        return declared_contig_lengths(replicate_per_sample(sequence_dict, normal_ids))
    declared_lengths = declared_contig_lengths(scan.dictionaries)
    return (
        declared_lengths.unionByName(infer_lengths(normal_ids & scan.undeclared))
        if scan.undeclared
        else declared_lengths
    )


def _build_loci_request(
    spark: SparkSession, out_dir: str, options: PreprocessOptions
) -> _LociRequest:
    if options.vcf is not None:
        return _build_catalog_request(
            spark, options.loci_file or f"{out_dir}/catalog_loci.txt", options
        )
    if options.loci_file is None and options.loci is None:
        return _LociRequest(None)
    return _validate_tokens(
        read_loci(spark, options.loci_file, options.loci), [], options.strict
    )


def _build_catalog_request(
    spark: SparkSession, loci_path: str, options: PreprocessOptions
) -> _LociRequest:
    """Build a loci request from a VCF catalog, reusing its loci file if it exists.

    Malformed lines are persisted next to the loci file before it is written, so runs that reuse it also report them.
    """

    def read_findings(table_paths: list[str]) -> list[DataFrame]:
        lines = spark.read.schema(SCHEMAS["vcf_lines"]).parquet(*table_paths)
        return [
            to_findings(
                lines, lit("malformed_line"), "file_name", "line_text", "line_no"
            )
        ]

    files = Files(spark)
    malformed_dir = f"{loci_path}{MALFORMED_SUFFIX}"
    if files.exists(loci_path):
        logger.info("reusing the loci in %s", loci_path)
        latest_paths = list(files.children(malformed_dir).values())[-1:]
        return _validate_tokens(
            parse_loci(read_lines(spark, loci_path), url_encoded=True),
            read_findings(latest_paths),
            options.strict,
        )
    catalog = CatalogSpans(spark, options.vcf, options.intron_match)
    return _LociRequest(
        catalog.tokens(),
        read_findings([catalog.store_malformed(malformed_dir)]),
        [partial(catalog.write_loci, loci_path)],
    )


def _validate_tokens(
    tokens: DataFrame, findings: list[DataFrame], strict: bool
) -> _LociRequest:
    tokens = materialize(tokens)
    malformed = tokens.filter(col("kind") == "malformed").withColumn(
        "verdict", lit("malformed_token")
    )
    if strict:
        raise_on_invalid_tokens(malformed)
    return _LociRequest(
        tokens,
        [*findings, to_findings(malformed, "verdict", "file_name", "token", "line_no")],
    )
