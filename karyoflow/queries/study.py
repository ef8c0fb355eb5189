"""Common job inputs, derived from a study's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from karyoflow.operators import catalog
from karyoflow.operators.cohort import Cohort
from karyoflow.operators.loci import requested_ranges
from karyoflow.operators.range_join import LocusIndex, RangeIndex
from karyoflow.operators.reads import declared_contig_lengths, mapped_reads
from karyoflow.operators.sizing import LookupTable
from karyoflow.operators.targets import Targets, target_points
from karyoflow.sinks.unpack import UnpackedText, unpack_bam_files, unpack_lines
from karyoflow.sources.fasta import parse_genome_records
from karyoflow.sources.loci import parse_loci
from karyoflow.sources.tables import read_table
from karyoflow.storage.scratch import scratch_path


@dataclass(frozen=True)
class Study:
    """Accessor for a data directory containing the tables defined in `karyoflow.sources.tables`."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a source table by name."""
        return read_table(self.spark, self.data_dir, name)

    def reads(self) -> DataFrame:
        """Return the mapped reads."""
        return mapped_reads(self.table("aligned_reads"))

    def cohort(self) -> Cohort:
        """Load the samples and tumor-normal pairs from the sample sheet."""
        return Cohort.from_sheet(self.table("sample_sheet"))

    def contig_lengths(self) -> DataFrame:
        """Return the contig lengths declared in each sample's sequence dictionary."""
        return declared_contig_lengths(self.table("contig_dicts"))

    def catalog_loci(self) -> DataFrame:
        """Return every position spanned by a non-intronic variant."""
        return catalog.catalog_loci(self._kept_records())

    def catalog_index(self) -> LocusIndex:
        """Build an index of `catalog_loci` for joining with reads."""
        return LocusIndex(self.catalog_loci())

    def variants(self) -> DataFrame:
        """Return the non-intronic single-nucleotide variants."""
        return catalog.single_base_variants(self._kept_records())

    def snp_sites(self, with_frequency: bool = False) -> DataFrame:
        """Return the biallelic SNP sites: positions with exactly one entry in `variants`."""
        return catalog.snp_sites(self._kept_records(), with_frequency)

    def loci_tokens(self) -> DataFrame:
        """Parse the user-supplied loci files into tokens."""
        return parse_loci(self.table("loci_lines"))

    def requested_index(self) -> RangeIndex:
        """Build an index of the ranges requested in the loci files for joining with reads."""
        return RangeIndex(requested_ranges(self.loci_tokens()))

    def targets(self) -> Targets:
        """Load the capture targets."""
        return Targets.from_table(self.table("capture_targets"))

    def points(self) -> DataFrame:
        """Compute each pair's logR at the autosomal targets covered by both samples."""
        return target_points(self.reads(), self.targets(), self.cohort())

    def genome_chunks(self) -> DataFrame:
        """Return the known reference sequence in fixed-width chunks."""
        return parse_genome_records(self.table("fasta_records"))

    def genome(self) -> DataFrame:
        """Return the genome chunks as the lookup side of a join."""
        return LookupTable(self.genome_chunks()).side

    def bam_files(self, folder: str | None = None) -> DataFrame:
        """Unpack the input BAM files to ``folder``, or to scratch space by default."""
        return unpack_bam_files(self.table("bam_files"), self.folder(folder))

    def vcf_files(self) -> UnpackedText:
        """Unpack the catalog's VCF files to scratch space."""
        return unpack_lines(self.table("vcf_lines"), self.folder())

    def loci_files(self) -> UnpackedText:
        """Unpack the user-supplied loci files to scratch space, treating embedded newlines as spaces."""
        lines = self.table("loci_lines").withColumn(
            "line_text", replace("line_text", lit("\n"), lit(" "))
        )
        return unpack_lines(lines, self.folder())

    def folder(self, path: str | None = None) -> str:
        """Return ``path`` if provided, otherwise a new scratch path."""
        return path or scratch_path(self.spark, "files")

    def _kept_records(self) -> DataFrame:
        return catalog.parse_non_intronic_records(self.table("vcf_lines"))
