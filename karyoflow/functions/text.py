"""Column expressions for cleaning and formatting text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
)

MISSING = "NA"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that the string length is preserved."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def remove_whitespace(text: Column | str) -> Column:
    """Remove every space, tab, CR and LF."""
    return regexp_replace(text, r"[ \t\r\n]+", "")


def value_text(value: Column | str) -> Column:
    """Format a double as a string that round-trips exactly, or ``NA`` for null."""
    return coalesce(as_column(value).cast("double").cast("string"), lit(MISSING))


def format_count(count: Column | str) -> Column:
    """Format a count as a decimal such as ``12.0``, never in scientific notation."""
    return concat(as_column(count).cast("string"), lit(".0"))


def parse_value(text: Column | str) -> Column:
    """Parse the output of `value_text` or `format_count` as a double, mapping ``NA`` to null."""
    return nullif(text, lit(MISSING)).cast("double")


def tsv_line(*fields: Column | str) -> Column:
    """Join fields, or arrays of fields, with tabs. They must not be null."""
    return concat_ws("\t", *fields)
