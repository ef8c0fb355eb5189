"""The reference genome as a table of fixed-width chunks, with base lookups.

A chunk has ``contig``, ``chunk_start`` and `CHUNK_SIZE` uppercase ``bases``, with `NO_BASE` at
unknown positions. Lookups are equi-joins on the chunk key, so the genome need not fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    ltrim,
    nullif,
    overlay,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    sort_array,
    struct,
    substr,
    try_divide,
)

from karyoflow.functions.bases import count_chars
from karyoflow.functions.contigs import bin_index
from karyoflow.functions.text import ascii_upper
from karyoflow.operators.intervals import split_into_bins, range_length

CHUNK_SIZE = 1000
NO_BASE = " "


def assemble_chunks(sequences: DataFrame) -> DataFrame:
    """Build chunks from ``bases`` at ``contig`` and ``start_pos``, resolving overlaps by lowest ``priority``."""
    chunk_offset = (col("start_pos") % CHUNK_SIZE).cast("int")
    padded_bases = concat(repeat(lit(NO_BASE), chunk_offset), col("bases"))
    segments = sequences.filter(col("contig").isNotNull()).select(
        "priority",
        "contig",
        "start_pos",
        posexplode(
            regexp_extract_all(padded_bases, lit(f"(?s).{{1,{CHUNK_SIZE}}}"), 0)
        ).alias("piece_no", "piece"),
    )
    trimmed_bases = ltrim("piece")
    # Deduplicate segments covering the same positions by priority, so repeated records collapse to one row.
    deduplicated = (
        segments.filter(trimmed_bases != "")
        .groupBy(
            "contig",
            ((bin_index("start_pos", CHUNK_SIZE) + col("piece_no")) * CHUNK_SIZE).alias(
                "chunk_start"
            ),
            (length("piece") - length(trimmed_bases) + 1).alias("place"),
            length("piece"),
        )
        .agg(F.min(struct("priority", trimmed_bases.alias("letters"))).alias("winner"))
    )
    sorted_segments = sort_array(collect_list(struct("winner", "place")), asc=False)
    chunk_bases = aggregate(
        sorted_segments,
        repeat(lit(NO_BASE), CHUNK_SIZE),
        lambda acc, segment: overlay(acc, segment.winner.letters, segment.place),
    )
    return deduplicated.groupBy("contig", "chunk_start").agg(
        ascii_upper(chunk_bases).alias("bases")
    )


def fill_unknown_bases(genome: DataFrame) -> DataFrame:
    """Replace unknown bases in each chunk with the standard ``N`` code."""
    return genome.withColumn("bases", replace("bases", lit(NO_BASE), lit("N")))


def with_genome_base(loci: DataFrame, genome: DataFrame) -> DataFrame:
    """Add the ``genome_base`` at each row's ``contig`` and ``pos``, or null if it is unknown."""
    base = substr("bases", (col("pos") - col("chunk_start") + 1).cast("int"), lit(1))
    return (
        loci.withColumn("chunk_start", bin_index("pos", CHUNK_SIZE) * CHUNK_SIZE)
        .join(genome, ["contig", "chunk_start"], "left")
        .withColumn("genome_base", nullif(base, lit(NO_BASE)))
        .drop("chunk_start", "bases")
    )


def extract_range_bases(ranges: DataFrame, genome: DataFrame) -> DataFrame:
    """Split ranges at chunk boundaries and add each segment's ``bases`` (empty if its chunk is missing)."""
    bases = substr(
        "bases",
        (col("start_pos") - col("chunk_start") + 1).cast("int"),
        range_length().cast("int"),
    )
    return (
        split_into_bins(ranges, CHUNK_SIZE, "chunk_start")
        .withColumn("chunk_start", col("chunk_start") * CHUNK_SIZE)
        .join(genome, ["contig", "chunk_start"], "left")
        .withColumn("bases", coalesce(bases, lit("")))
        .drop("chunk_start")
    )


def gc_content_aggregates(
    bases: Column | str, known_count_col: str, gc_fraction_col: str
) -> Sequence[Column]:
    """Return aggregates for the number of known bases (A, C, G or T) and their GC fraction."""
    gc_count = F.sum(count_chars(bases, "GC"))
    known_count = gc_count + F.sum(count_chars(bases, "AT"))
    return [
        known_count.alias(known_count_col),
        try_divide(gc_count, known_count).alias(gc_fraction_col),
    ]
