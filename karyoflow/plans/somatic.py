"""Compare bases between tumor and matched normal pileups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    char,
    col,
    count,
    count_if,
    element_at,
    explode,
    instr,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from karyoflow.functions.alignments import REVERSE, has_flag, is_high_quality
from karyoflow.functions.bases import (
    BASES,
    normalize_base_code,
    byte_at,
    to_ascii_bytes,
)
from karyoflow.functions.contigs import bin_index
from karyoflow.operators.cohort import Cohort, filter_samples
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.genome import CHUNK_SIZE
from karyoflow.operators.pileups import count_reads, flat_map_pileups, pair_pileups
from karyoflow.operators.range_join import ALLELE_COLUMNS, LocusIndex
from karyoflow.operators.reads import split_reads_by_cigar
from karyoflow.operators.sizing import LookupTable
from karyoflow.storage.scratch import materialize

_COMPARISON_WIDTH = 10


def base_counts(
    reads: DataFrame, loci: DataFrame, cohort: Cohort, genome: DataFrame
) -> DataFrame:
    """Return one row per pair, locus and observed base, with supporting read counts for both samples."""
    reads_with_strand = reads.withColumn("is_reverse", has_flag(REVERSE))
    return flat_map_pileups(
        pair_pileups(reads_with_strand, loci, cohort, genome, ["base", "is_reverse"]),
        _base_support,
    )


def _base_support(tumor: Column, normal: Column, genome_base: Column) -> Column:
    def count_support(base: Column) -> Column:
        return struct(
            base.alias("base"),
            genome_base.alias("genome_base"),
            count_reads(tumor, lambda read: read.base == base).alias("tumor_reads"),
            count_reads(
                tumor, lambda read: (read.base == base) & read.is_reverse
            ).alias("tumor_reverse"),
            count_reads(normal, lambda read: read.base == base).alias("normal_reads"),
            count_reads(tumor).alias("tumor_depth"),
            count_reads(normal).alias("normal_depth"),
        )

    return transform(array_compact(array_union(tumor.base, normal.base)), count_support)


def mismatch_counts(reads: DataFrame, genome: DataFrame) -> DataFrame:
    """Count the reads (``n_reads``) per sample and locus with base ``alt`` instead of the reference base ``ref``.

    Most reads match the reference, so whole aligned blocks are compared first, then short substrings,
    and only mismatching substrings are exploded into individual bases.
    """
    chunk = to_ascii_bytes(col("bases"), lit(CHUNK_SIZE))
    chunks = genome.select(
        "contig",
        bin_index("chunk_start", CHUNK_SIZE).alias("bin"),
        chunk.alias("chunk"),
    )
    ref_seq = substr(
        "chunk", (col("piece_start") % CHUNK_SIZE + 1).cast("int"), length("piece_seq")
    )
    aligned_blocks = LookupTable(chunks).join(
        split_reads_by_cigar(reads, CHUNK_SIZE),
        ["bin", "contig"],
        spread_by=["sample_id", "piece_start"],
    )
    substrings = aligned_blocks.withColumns(
        {"pos": col("piece_start"), "ref": ref_seq, "alt": col("piece_seq")}
    )
    for size in (_COMPARISON_WIDTH, 1):
        offset = col("offset")
        substrings = (
            substrings.filter(col("ref") != col("alt"))
            .withColumn(
                "offset", explode(sequence(lit(0), length("alt") - 1, lit(size)))
            )
            .withColumn("pos", col("pos") + offset)
            .withColumns(
                {
                    allele: substr(allele, offset + 1, lit(size))
                    for allele in ALLELE_COLUMNS
                }
            )
        )
    return (
        substrings.filter(col("ref") != col("alt"))
        .withColumns(
            {
                allele: normalize_base_code(byte_at(allele, lit(1)))
                for allele in ALLELE_COLUMNS
            }
        )
        .filter(col("ref") != col("alt"))
        .groupBy("sample_id", *LOCUS_KEYS, *ALLELE_COLUMNS)
        .agg(count("*").alias("n_reads"))
        .withColumns({allele: char(allele) for allele in ALLELE_COLUMNS})
    )


def somatic_candidates(
    reads: DataFrame,
    genome: DataFrame,
    known_variants: DataFrame,
    cohort: Cohort,
    min_tumor_reads: int = 3,
    min_tumor_vaf: float = 0.1,
    min_normal_reads: int = 10,
    max_normal_vaf: float = 0.02,
) -> DataFrame:
    """Find SNVs across the reference genome that high-quality reads support in a tumor but not in its normal.

    The first pass finds non-reference bases with enough supporting tumor reads. The second pass counts
    tumor and normal pileups at those positions only, which avoids shuffling one row per sequenced base.
    """
    high_quality_reads = reads.filter(is_high_quality())
    supported_mismatches = mismatch_counts(
        filter_samples(high_quality_reads, cohort.pairs), genome
    ).filter(col("n_reads") >= min_tumor_reads)
    candidate_sites = materialize(
        supported_mismatches.withColumnRenamed("sample_id", "tumor_id")
    )

    sample_sites = candidate_sites.join(broadcast(cohort.members), "tumor_id")
    counts_per_base = array(
        *(count_if(col("base_code") == ord(base)) for base in BASES)
    )
    pileup_counts = (
        LocusIndex(sample_sites.select("sample_id", *LOCUS_KEYS), ["sample_id"])
        .bases(cohort.paired(high_quality_reads))
        .groupBy("sample_id", *LOCUS_KEYS)
        .agg(count("base_code").alias("total"), counts_per_base.alias("per_base"))
    )
    alt_reads = element_at("per_base", instr(lit(BASES), col("alt")))
    is_tumor = col("is_tumor")
    evidence = (
        sample_sites.join(pileup_counts, ["sample_id", *LOCUS_KEYS])
        .groupBy("tumor_id", *LOCUS_KEYS, "alt", "ref")
        .agg(
            F.sum(when(is_tumor, alt_reads).otherwise(0)).alias("tumor_alt"),
            F.sum(when(is_tumor, col("total")).otherwise(0)).alias("tumor_total"),
            F.sum(when(~is_tumor, alt_reads).otherwise(0)).alias("normal_alt"),
            F.sum(when(~is_tumor, col("total")).otherwise(0)).alias("normal_total"),
        )
    )
    candidates = evidence.filter(
        (try_divide("tumor_alt", "tumor_total") >= min_tumor_vaf)
        & (col("normal_total") >= min_normal_reads)
        & (try_divide("normal_alt", "normal_total") <= max_normal_vaf)
    )
    annotated = candidates.join(
        known_variants.withColumn("in_catalog", lit(True)),
        [*LOCUS_KEYS, *ALLELE_COLUMNS],
        "left",
    )
    return annotated.select(*evidence.columns, "in_catalog").fillna(False)
