"""Predicates and derived columns for alignment rows (``flag``, ``contig``, ``start_pos``, ...)."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from karyoflow.functions import cigar

# SAM flag bits.
UNMAPPED = 4
REVERSE = 16
SECONDARY = 256
FAILED_QC = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

UNKNOWN_MAPQ = 255
QUALITY_OFFSET = 33


def has_flag(mask: int) -> Column:
    """Return whether any of the given flag bits is set."""
    return col("flag").bitwiseAND(mask) != 0


def has_position() -> Column:
    """Return whether a row has a contig and a non-negative start position. Never null."""
    return (
        col("contig").isNotNull()
        & col("start_pos").isNotNull()
        & (col("start_pos") >= 0)
    )


def is_mapped() -> Column:
    """Return whether a read is mapped and covers at least one reference position. Never null."""
    return (
        ~has_flag(UNMAPPED)
        & has_position()
        & col("cigar").isNotNull()
        & cigar.consumes_reference()
    )


def end_position() -> Column:
    """Return the exclusive end position of a mapped read."""
    return col("start_pos") + cigar.contig_span()


def is_primary() -> Column:
    """Return whether a row is a primary alignment that passed QC and is not a duplicate."""
    return ~has_flag(SECONDARY | FAILED_QC | DUPLICATE | SUPPLEMENTARY)


def is_high_quality(min_mapq: int = 20) -> Column:
    """Return whether a row is primary and has a known mapping quality of at least ``min_mapq``. Never null."""
    mapq = col("mapq")
    return is_primary() & mapq.isNotNull() & mapq.between(min_mapq, UNKNOWN_MAPQ - 1)
