"""Parse VCF lines from a ``line_text`` column. Other columns pass through."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    element_at,
    get,
    length,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from karyoflow.functions.contigs import strip_chr
from karyoflow.functions.text import ascii_upper
from karyoflow.sources.text import read_lines
from karyoflow.storage.files import Paths

# The fixed VCF fields, the prefix of the column header line, and the missing-value placeholder.
FIELDS = ["CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"]
COLUMN_HEADER = "#CHROM"
MISSING = "."

_RECORD_PATTERN = (
    r"\A[^#\t][^\t]*+\t(?!0+\t)[0-9]{1,10}\t[^\t]*+\t[ACGTNacgtn]++(?:\t[^\t]*+){3}\t"
)


def is_record() -> Column:
    """Check whether a line has all fixed fields, a non-empty CHROM, a positive POS and a REF of valid bases."""
    return col("line_text").rlike(_RECORD_PATTERN)


def field(name: str) -> Column:
    """Return the raw value of one of the fixed `FIELDS`, or null if the line has too few fields."""
    return get(split("line_text", "\t", len(FIELDS) + 1), FIELDS.index(name))


def is_malformed() -> Column:
    """Check whether a line is neither a header nor a valid record."""
    return ~col("line_text").startswith("#") & ~is_record()


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither headers nor valid records."""
    return lines.filter(is_malformed())


def span_columns() -> dict[str, Column]:
    """Return columns for a record's raw ``chrom`` and the 0-based ``start_pos`` and ``end_pos`` of its REF."""
    start = field("POS").try_cast("long") - 1
    return {
        "chrom": field("CHROM"),
        "start_pos": start,
        "end_pos": start + length(field("REF")),
    }


def parse_records(lines: DataFrame) -> DataFrame:
    """Filter to valid records and parse their fields into columns.

    ``chrom``, ``variant_id`` and ``info_text`` hold raw values. ``contig``, ``start_pos`` and
    ``end_pos`` are the 0-based span of REF. ``ref`` and the ``alts`` array are uppercased.
    """
    return lines.filter(is_record()).withColumns(
        {
            **span_columns(),
            "contig": strip_chr(field("CHROM")),
            "variant_id": field("ID"),
            "ref": ascii_upper(field("REF")),
            "alts": split(ascii_upper(field("ALT")), ","),
            "info_text": field("INFO"),
        }
    )


def parse_variants(lines: DataFrame) -> DataFrame:
    """Explode records into one typed row per ALT allele, with INFO as a map and nulls for missing values."""
    alt = col("alt")
    return (
        _with_info(parse_records(lines))
        .select("*", posexplode("alts").alias("alt_no", "alt"))
        .select(
            "file_name",
            "line_no",
            (col("alt_no") + 1).alias("alt_no"),
            "contig",
            "start_pos",
            "end_pos",
            nullif("variant_id", lit(MISSING)).alias("variant_id"),
            "ref",
            when(~alt.isin("", MISSING), alt).alias("alt"),
            "info",
        )
    )


def read_variants(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read VCF files and parse them with `parse_variants`."""
    return parse_variants(read_lines(spark, paths))


def _with_info(records: DataFrame) -> DataFrame:
    def get_value(key: Column) -> Column:
        entry = element_at("_entries", array_position("_keys", key).cast("int"))
        return when(entry != key, substr(entry, length(key) + 2))

    # Lookups return the first match, so reverse the entries to keep the last value of a duplicate key.
    entries = reverse(array_remove(array_remove(split("info_text", ";"), ""), MISSING))
    keys = reverse(array_distinct("_keys"))
    return (
        records.withColumn("_entries", entries)
        .withColumn(
            "_keys", transform("_entries", lambda entry: substring_index(entry, "=", 1))
        )
        .withColumn("info", map_from_arrays(keys, transform(keys, get_value)))
        .drop("_entries", "_keys")
    )
