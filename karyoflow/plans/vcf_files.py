"""Jobs that process the VCF files of a variant catalog."""

import logging
import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    explode,
    lit,
    rtrim,
    size,
    split,
    struct,
    url_encode,
    when,
)

from karyoflow.errors import DamagedFileError
from karyoflow.functions.contigs import interval_label, strip_chr
from karyoflow.operators.catalog import drop_intronic, is_intronic
from karyoflow.plans.findings import generate_run_name
from karyoflow.sinks.tables import write_table
from karyoflow.sinks.text import write_text
from karyoflow.sources import vcf
from karyoflow.sources.text import list_sources, read_lines
from karyoflow.storage.files import Files, Paths
from karyoflow.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

LOCI_SUFFIX = ".loci.txt"
FILTERED_SUFFIX = ".no_introns.vcf"
MALFORMED_SUFFIX = ".malformed"


class CatalogSpans:
    """Non-intronic record spans and malformed lines, extracted from VCF files in a single scan to build loci."""

    def __init__(self, spark: SparkSession, paths: Paths, match: str = "line"):
        span = {**vcf.span_columns(), "n_alleles": size(split(vcf.field("ALT"), ","))}
        span = struct(*(value.alias(name) for name, value in span.items()))
        columns = {
            "span": when(~is_intronic(match) & vcf.is_record(), span),
            "malformed": when(vcf.is_malformed(), col("line_text")),
        }
        self._lines = read_lines(spark, paths, columns)

    def alleles(self) -> DataFrame:
        """Return one row per alternate allele with ``file_name``, ``line_no``, ``chrom``, ``start_pos`` and ``end_pos``."""
        exploded_alleles = explode(array_repeat(lit(0), "span.n_alleles"))
        return self._lines.select(
            "file_name",
            "line_no",
            "span.chrom",
            "span.start_pos",
            "span.end_pos",
            exploded_alleles,
        )

    def tokens(self) -> DataFrame:
        """Return the tokens that `parse_loci` would produce from the `write_loci` output, without reading that file."""
        token = rtrim(interval_label(url_encode("chrom")), lit(","))
        return self.alleles().withColumns(
            {"token": token, "kind": lit("range"), "contig": strip_chr("chrom")}
        )

    def store_malformed(self, folder: str, is_whole_catalog: bool = True) -> str:
        """Write the malformed lines to a new table under ``folder`` and return its path.

        Raises `DamagedFileError` if ``is_whole_catalog`` is set and every line is malformed, as the input is not VCF.
        """
        path = f"{folder}/{generate_run_name()}"
        observation = Observation()
        is_valid = col("malformed").isNull()
        malformed = self._lines.observe(
            observation, bool_or(is_valid).alias("any_sound")
        ).filter(~is_valid)
        malformed.select(
            "file_name", "line_no", col("malformed").alias("line_text")
        ).write.parquet(path)
        if is_whole_catalog and observation.get["any_sound"] is False:
            raise DamagedFileError(
                f"the catalog has neither a header nor a record; see {path}"
            )
        return path

    def write_loci(self, path: str) -> int:
        """Write the loci from all VCFs to a single file and return its line count.

        Contig names are URL-encoded, which leaves ordinary names unchanged and lets names with
        colons, commas or spaces round-trip.
        """
        folder, name = posixpath.split(Files(self._lines.sparkSession).qualify(path))
        text = interval_label(url_encode("chrom"))
        return write_text(
            self.alleles(),
            folder,
            {0: name},
            lit(0),
            ["file_name", "line_no"],
            text,
            single_file=True,
        )


def write_filtered_vcf(
    spark: SparkSession,
    paths: Paths,
    out_dir: str,
    single_file: bool = True,
    match: str = "line",
) -> list[str]:
    """Write a copy of each VCF without its intronic lines, preserving line order; return the output paths.

    If ``single_file`` is false, each output is a directory of part files ordered by name, which all
    karyoflow readers accept.
    """
    sources = list_sources(spark, paths)
    output_names = _output_names(sources, FILTERED_SUFFIX)
    with scratch_scope(spark):
        filtered_lines = drop_intronic(read_lines(spark, sources), match)
        write_text(
            filtered_lines,
            out_dir,
            output_names,
            "file_name",
            ["line_no"],
            "line_text",
            single_file,
        )
    return [f"{out_dir}/{name}" for name in output_names.values()]


def loci_from_vcf(
    spark: SparkSession, paths: Paths, out_dir: str, match: str = "line"
) -> list[str]:
    """Write a loci file for each VCF, with one line per non-intronic alternate allele; return the output paths.

    An existing loci file is always complete, so it is kept and its VCF is skipped. Malformed
    lines from the remaining VCFs are written to a new table under ``<out_dir>/_malformed``.
    """
    files = Files(spark)
    sources = list_sources(spark, paths)
    outputs = [
        f"{out_dir}/{name}" for name in _output_names(sources, LOCI_SUFFIX).values()
    ]
    pending = [
        source
        for source, output in zip(sources, outputs, strict=True)
        if not files.exists(output)
    ]
    logger.info(
        "%d of %d loci files exist already", len(sources) - len(pending), len(sources)
    )
    if pending:
        with scratch_scope(spark):
            catalog = CatalogSpans(spark, pending, match)
            output_names = _output_names(pending, LOCI_SUFFIX)
            catalog.store_malformed(
                f"{out_dir}/_malformed", is_whole_catalog=pending == sources
            )
            text = interval_label("chrom")
            write_text(
                catalog.alleles(),
                out_dir,
                output_names,
                "file_name",
                ["line_no"],
                text,
                single_file=True,
            )
    return outputs


def load_variants(spark: SparkSession, paths: Paths, out_dir: str) -> DataFrame:
    """Load VCF records into ``<out_dir>/variants`` and write malformed lines to ``<out_dir>/quarantine``."""
    with scratch_scope(spark):
        lines = read_lines(spark, paths)
        write_table(vcf.get_malformed_lines(lines), f"{out_dir}/quarantine")
        return write_table(vcf.parse_variants(lines), f"{out_dir}/variants")


def _output_names(sources: Iterable[str], suffix: str) -> dict[str, str]:
    names = {}
    for name in map(posixpath.basename, sources):
        if name in names:
            raise ValueError(
                f"two VCF files are named {name}; give them separate output folders"
            )
        names[name] = name + suffix
    return names
