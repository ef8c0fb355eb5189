"""Contig names, genomic sort order, and labels for positions and intervals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    left,
    length,
    lit,
    sequence,
    substr,
    substring_index,
    when,
)

from karyoflow.functions.text import as_column

PREFIX = "chr"
AUTOSOMES = [str(number) for number in range(1, 23)]

# Sort ranks of the non-numeric chromosomes, with their aliases.
NAMED_RANKS = {23: ["X", "x"], 24: ["Y", "y"], 25: ["M", "m", "MT", "Mt", "mT", "mt"]}
_UNRANKED = 2**31 - 1


def strip_chr(name: Column | str) -> Column:
    """Normalize a contig name by removing one leading lowercase ``chr``."""
    name = as_column(name)
    return when(name.startswith(PREFIX), substr(name, lit(len(PREFIX) + 1))).otherwise(
        name
    )


def contig_rank(contig: Column | str = "contig") -> Column:
    """Return the rank of a normalized contig name in 1..22, X, Y, MT, or null for unplaced contigs."""
    contig = as_column(contig)
    rank = when(contig.rlike(r"\A[0-9]{1,9}\z"), contig.try_cast("int"))
    for named_rank, aliases in NAMED_RANKS.items():
        rank = rank.when(contig.isin(aliases), named_rank)
    return rank


def contig_order(contig: Column | str = "contig") -> list[Column]:
    """Return ascending sort keys for genomic order: by rank with unranked contigs last, then by name."""
    return [coalesce(contig_rank(contig), lit(_UNRANKED)), as_column(contig)]


def is_autosome(contig: Column | str = "contig") -> Column:
    """Return whether a normalized contig name is one of 1..22."""
    return as_column(contig).isin(AUTOSOMES)


def bin_index(position: Column | str, width: Column | int) -> Column:
    """Return the index of the fixed-width bin that contains a position."""
    return call_function("div", as_column(position).cast("long"), lit(width))


def overlapping_bins(
    start: Column | str, end: Column | str, width: Column | int
) -> Column:
    """Return the indices of all bins that overlap a non-empty interval."""
    return sequence(bin_index(start, width), bin_index(as_column(end) - 1, width))


def locus_prefix(contig: Column | str = "contig") -> Column:
    """Return the ``chr<contig>:`` prefix of a `locus_label`."""
    return concat(lit(PREFIX), contig, lit(":"))


def locus_label(contig: Column | str = "contig", pos: Column | str = "pos") -> Column:
    """Format a locus as ``chr<normalized contig>:<position>``, without shifting the position."""
    return concat(locus_prefix(contig), as_column(pos).cast("string"))


def parse_locus_label(label: Column | str) -> list[Column]:
    """Parse a `locus_label` into ``contig`` and ``pos``. The contig name may contain colons."""
    digits = substring_index(label, ":", -1)
    name = left(label, length(label) - length(digits) - 1)
    return [strip_chr(name).alias("contig"), digits.cast("long").alias("pos")]


def interval_label(
    contig: Column | str = "contig",
    start: Column | str = "start_pos",
    end: Column | str = "end_pos",
) -> Column:
    """Format one line of a loci file as ``<contig>:<start>-<end>,``, leaving the contig name unchanged."""
    start = as_column(start).cast("string")
    end = as_column(end).cast("string")
    return concat(contig, lit(":"), start, lit("-"), end, lit(","))
