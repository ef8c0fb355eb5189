"""Helpers for building small test inputs."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from karyoflow.operators.cohort import Cohort, Sample
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.sources.tables import SCHEMAS

RANGES_SCHEMA = "contig string, start_pos long, end_pos long"
LOCI_SCHEMA = "contig string, pos long"
POINTS_SCHEMA = "tumor_id long, target_id long, contig string, start_pos long, end_pos long, log_r double"
NORMAL, TUMOR = 1, 2
NOON = datetime(2024, 1, 1, 12)


def read(sample_id=TUMOR, contig="1", start_pos=0, cigar="10M", **overrides) -> dict:
    """Build an alignment row, using defaults for unspecified columns."""
    defaults = dict.fromkeys(
        column.split()[0] for column in SCHEMAS["aligned_reads"].split(", ")
    )
    defaults.update(read_name="r", flag=0, mapq=60, sequenced_at=NOON, loaded_at=NOON)
    return {
        **defaults,
        "sample_id": sample_id,
        "contig": contig,
        "start_pos": start_pos,
        "cigar": cigar,
        **overrides,
    }


def alignments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(
        spark, [tuple(row.values()) for row in rows], SCHEMAS["aligned_reads"]
    )


def make_single_pair_cohort(spark: SparkSession) -> Cohort:
    return Cohort(spark, [Sample(NORMAL, "normal"), Sample(TUMOR, "tumor", NORMAL)])


def vcf_line(
    chrom: str,
    pos: int | str,
    ref: str = "A",
    alt: str = "C",
    info: str = ".",
    name: str = ".",
) -> str:
    return "\t".join([chrom, str(pos), name, ref, alt, ".", "PASS", info])


def text_lines(path: Path | str) -> list[str]:
    """Read the lines of a file, or of a directory's part files in name order."""
    path = Path(str(path).removeprefix("file:"))
    files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(file.read_bytes() for file in files).decode().split("\n")[:-1]


def snapshot_folder(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Recursively map each file under ``folder`` to its modification time and content."""
    return {
        file: (file.stat().st_mtime_ns, file.read_bytes())
        for file in folder.rglob("*")
        if file.is_file()
    }
