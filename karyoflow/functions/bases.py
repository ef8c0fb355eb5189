"""Column expressions for DNA bases in reads and genomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    when,
)

from karyoflow.functions.text import as_column

BASES = "ACGT"
_CASE_BIT = 32


def normalize_base(text: Column | str) -> Column:
    """Return the uppercased string if it is one of `BASES` (case-insensitive), otherwise null."""
    return coalesce(
        *(when(as_column(text).isin(base, base.lower()), base) for base in BASES)
    )


def normalize_base_code(code: Column | str) -> Column:
    """Like `normalize_base`, but for ASCII codes, which are much cheaper to compare and group by than strings."""
    upper = as_column(code).bitwiseAND(~_CASE_BIT)
    return when(upper.isin(*map(ord, BASES)), upper)


def to_ascii_bytes(text: Column, length: Column) -> Column:
    """Return a string as bytes if it has ``length`` characters, otherwise null. Non-ASCII characters become DEL.

    Spark indexes a string by scanning from its start, but indexes binary values in constant time.
    """
    ascii_only = when(octet_length(text) == length, text).otherwise(
        regexp_replace(text, r"\P{ASCII}", "\x7f")
    )
    return when(F.length(text) == length, ascii_only).cast("binary")


def byte_at(ascii_bytes: Column | str, position: Column) -> Column:
    """Return the ASCII code at a 1-based position in the output of `to_ascii_bytes`."""
    return F.ascii(substr(ascii_bytes, position, lit(1)).cast("string"))


def count_chars(text: Column | str, chars: str) -> Column:
    """Count the occurrences of the ASCII characters ``chars`` in a string."""
    remaining = as_column(text)
    for char in chars:
        remaining = replace(remaining, lit(char))
    return octet_length(text) - octet_length(remaining)
