"""Read alignment positions from a mix of BAM and SAM files, for jobs that need only coordinates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit

from karyoflow.operators.cohort import collect_sample_ids
from karyoflow.operators.reads import mapped_reads
from karyoflow.operators.tasks import run_concurrently
from karyoflow.sources import sam
from karyoflow.sources.bam import SPLIT_BYTES, scan_bam


@dataclass(frozen=True)
class AlignmentScan:
    """The result of a single scan of alignment files.

    Attributes:
        reads: The mapped reads, without names, bases or qualities.
        dictionaries: ``sample_id``, unnormalized ``contig`` and ``contig_length`` from the headers.
        readable: IDs of samples with a SAM file or a valid BAM file.
        undeclared: IDs of samples with SAM files whose headers declare no contigs.
        damaged_files: The ``sample_id``, ``path`` and ``problem`` of corrupt BAM files, which yield no reads.
        faulty_lines: See `SamScan.faulty_lines`; None if there are no SAM files.
    """

    reads: DataFrame
    dictionaries: DataFrame
    readable: set[int]
    undeclared: set[int]
    damaged_files: DataFrame
    faulty_lines: DataFrame | None


def read_placements(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> AlignmentScan:
    """Read files given as ``file_id``, ``sample_id`` and ``path``, detecting SAM by `sam.FILE_EXTENSIONS`."""
    is_sam = exists(
        lit(list(sam.FILE_EXTENSIONS)),
        lambda extension: col("path").endswith(extension),
    )
    bam_scan, sam_files = run_concurrently(
        lambda: scan_bam(files.filter(~is_sam), split_bytes, sam.ALIGNMENT_COLUMNS),
        files.filter(is_sam).select("sample_id", "path").collect,
    )
    records_df = bam_scan.alignments().drop("file_id")
    contigs_df = bam_scan.dictionaries().drop("file_id", "header_index")
    if not sam_files:
        return AlignmentScan(
            mapped_reads(records_df),
            contigs_df,
            bam_scan.sample_ids,
            set(),
            bam_scan.damaged(),
            None,
        )

    sam_scan = sam.scan_sam(files.sparkSession, sam_files)
    sam_sample_ids = {sample_id for sample_id, _ in sam_files}
    contigs_df = contigs_df.unionByName(sam_scan.dictionaries())
    return AlignmentScan(
        mapped_reads(records_df.unionByName(sam_scan.alignments())),
        contigs_df,
        bam_scan.sample_ids | sam_sample_ids,
        sam_sample_ids.difference(collect_sample_ids(contigs_df)),
        bam_scan.damaged(),
        sam_scan.faulty_lines(),
    )
