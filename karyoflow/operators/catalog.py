"""Extract from VCF lines the loci and SNP sites at which depth and BAF are measured."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, char, col, explode, lit, regexp_extract_all

from karyoflow.functions.bases import normalize_base
from karyoflow.operators.intervals import explode_positions
from karyoflow.sources import vcf

# INFO key that marks intronic variants in the catalog.
INTRON_KEY = "INT"
_FREQUENCY = r"(?:\A|;)AF=(0\.[0-9]+)(?=;|\z)"


def mentions_intron() -> Column:
    """Return whether ``line_text`` contains the intron key as a substring. The column header never matches."""
    line = col("line_text")
    return line.contains(INTRON_KEY) & ~line.startswith(vcf.COLUMN_HEADER)


def has_intron_key() -> Column:
    """Return whether ``line_text`` is a record with an INFO key that exactly matches the intron key."""
    return vcf.is_record() & vcf.field("INFO").rlike(
        rf"(?:\A|;){INTRON_KEY}(?:[=;]|\z)"
    )


def is_intronic(match: str = "line") -> Column:
    """Return whether ``line_text`` is intronic.

    ``match="line"`` uses the substring check `mentions_intron`, which also matches genes such as HINT1.
    ``match="flag"`` matches only records that have the INFO key.
    """
    predicates = {"line": mentions_intron, "flag": has_intron_key}
    if match not in predicates:
        raise ValueError(f"match must be one of {sorted(predicates)}, not {match!r}")
    return predicates[match]()


def drop_intronic(lines: DataFrame, match: str = "line") -> DataFrame:
    """Filter out the lines that match `is_intronic`."""
    return lines.filter(~is_intronic(match))


def parse_non_intronic_records(lines: DataFrame, match: str = "line") -> DataFrame:
    """Parse the VCF records that remain after `drop_intronic`."""
    return vcf.parse_records(drop_intronic(lines, match))


def catalog_loci(records: DataFrame) -> DataFrame:
    """Return the distinct positions (``contig``, ``pos``) covered by the records."""
    return explode_positions(
        records.select("contig", "start_pos", "end_pos")
    ).distinct()


def single_base_variants(records: DataFrame) -> DataFrame:
    """Return the distinct single-base substitutions as ``contig``, ``pos``, ``ref`` and ``alt``."""
    return _substitutions(records).drop("frequency").distinct()


def snp_sites(records: DataFrame, with_frequency: bool = False) -> DataFrame:
    """Return the positions that have exactly one single-base variant, with its ``ref`` and ``alt``.

    ``with_frequency`` adds ``frequency``, the maximum reported population frequency (INFO key ``AF``), if any.
    """
    # Aggregate bases as ASCII codes so Spark can use hash aggregation; strings would require a sort.
    ref, alt = F.ascii("ref"), F.ascii("alt")
    sites = (
        _substitutions(records)
        .groupBy("contig", "pos")
        .agg(
            char(F.min(ref)).alias("ref"),
            char(F.min(alt)).alias("alt"),
            F.max("frequency").alias("frequency"),
            ((F.min(ref) == F.max(ref)) & (F.min(alt) == F.max(alt))).alias(
                "is_single"
            ),
        )
        .filter("is_single")
        .drop("is_single")
    )
    return sites if with_frequency else sites.drop("frequency")


def _substitutions(records: DataFrame) -> DataFrame:
    frequencies = regexp_extract_all("info_text", lit(_FREQUENCY), 1).cast(
        "array<double>"
    )
    return (
        records.select(
            "contig",
            col("start_pos").alias("pos"),
            normalize_base("ref").alias("ref"),
            explode("alts").alias("alt"),
            array_max(frequencies).alias("frequency"),
        )
        .withColumn("alt", normalize_base("alt"))
        .filter(col("ref") != col("alt"))
    )
