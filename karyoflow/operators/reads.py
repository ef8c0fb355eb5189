"""Convert alignment rows to mapped reads and derive read pieces, contig lengths and library sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    substr,
)

from karyoflow.functions import cigar
from karyoflow.functions.alignments import end_position, is_mapped
from karyoflow.functions.bases import to_ascii_bytes
from karyoflow.functions.contigs import overlapping_bins, is_autosome, strip_chr
from karyoflow.operators.cohort import Cohort, with_pair_values


def mapped_reads(alignments: DataFrame) -> DataFrame:
    """Filter to mapped reads, strip the ``contig`` prefix and add an exclusive ``end_pos``.

    No other filters apply: duplicates, secondary and supplementary alignments and low-quality reads are kept.
    """
    # Make the end non-nullable so joins don't push a null check down to the scan, which would
    # parse the CIGAR a second time.
    end_pos = coalesce(end_position(), lit(0))
    return alignments.filter(is_mapped()).withColumns(
        {"contig": strip_chr("contig"), "end_pos": end_pos}
    )


def split_reads_by_cigar(reads: DataFrame, bin_width: int) -> DataFrame:
    """Split mapped reads into one piece per CIGAR operation and overlapping ``bin``.

    Each piece spans ``piece_start`` to ``piece_end``. ``piece_seq`` and ``piece_qual`` hold one byte per
    position. They are null in deletions and skips, or if the source string is inconsistent with the CIGAR.
    """
    qual = col("qual") if "qual" in reads.columns else lit(None).cast("string")
    source_cols = {"piece_seq": col("seq"), "piece_qual": qual}
    start = col("start_pos") + col("_block.contig_offset")
    end = start + col("_block.length")
    bin_start = col("bin") * bin_width
    substr_start = (
        col("_block.read_offset") + col("piece_start") - start + 1
    ).try_cast("int")
    length = (col("piece_end") - col("piece_start")).cast("int")
    return (
        reads.withColumns(
            {"_length": cigar.read_length(), "_blocks": cigar.contig_blocks()}
        )
        .withColumns(
            {
                name: to_ascii_bytes(column, col("_length"))
                for name, column in source_cols.items()
            }
        )
        # With a plain explode, Spark would add an empty-array check that parses the CIGAR again.
        .withColumn("_block", explode_outer("_blocks"))
        .withColumn("bin", explode(overlapping_bins(start, end, bin_width)))
        .withColumns(
            {
                "piece_start": greatest(start, bin_start),
                "piece_end": least(end, bin_start + bin_width),
            }
        )
        .withColumns({name: substr(name, substr_start, length) for name in source_cols})
        .drop("_length", "_blocks", "_block")
    )


def contigs_from_reads(reads: DataFrame) -> DataFrame:
    """Infer a fallback sequence dictionary, using each sample's maximum read end as the contig length."""
    return reads.groupBy("sample_id", "contig").agg(
        F.max("end_pos").alias("contig_length"), count("*").alias("n_reads")
    )


def declared_contig_lengths(dictionaries: DataFrame) -> DataFrame:
    """Return the maximum declared ``contig_length`` per sample and unprefixed contig name."""
    return dictionaries.groupBy("sample_id", strip_chr("contig").alias("contig")).agg(
        F.max("contig_length").alias("contig_length")
    )


def with_library_sizes(
    df: DataFrame, reads: DataFrame, cohort: Cohort, weight: str | None = None
) -> DataFrame:
    """Add each pair's autosomal read counts as ``tumor_library`` and ``normal_library``.

    If ``reads`` is pre-aggregated, ``weight`` names the column holding each row's read count.
    """
    read_count = F.sum(weight) if weight else count("*")
    library_sizes = (
        cohort.paired(reads)
        .filter(is_autosome())
        .groupBy("sample_id")
        .agg(read_count.alias("library"))
    )
    return with_pair_values(df, cohort.pair_up(library_sizes, [], ["library"]))
