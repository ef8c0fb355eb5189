"""Readers for SAM alignments and the ``@SQ`` header lines of SAM and ``.dict`` files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    ltrim,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    when,
)

from karyoflow.functions.alignments import UNMAPPED, has_flag, is_mapped
from karyoflow.operators.sizing import LookupTable, create_local_dataframe
from karyoflow.sources.text import (
    BYTE_ORDER_MARK,
    list_sources,
    read_numbered_lines,
    read_lines_with_sort_keys,
)
from karyoflow.storage.files import Files, Paths

# The mandatory SAM fields and the missing-value placeholder.
FIELDS = [
    "QNAME",
    "FLAG",
    "RNAME",
    "POS",
    "MAPQ",
    "CIGAR",
    "RNEXT",
    "PNEXT",
    "TLEN",
    "SEQ",
    "QUAL",
]
MISSING = "*"
FILE_EXTENSIONS = (".sam", ".sam.gz", ".sam.bgz")
ALIGNMENT_COLUMNS = ("flag", "contig", "start_pos", "cigar")


def read_sam(spark: SparkSession, paths: Paths, sample_id: int) -> DataFrame:
    """Read one sample's alignments with the same columns as the BAM reader. A malformed line fails the job."""
    columns = _columns()
    parse_error = raise_error(concat(lit("malformed SAM line: "), _clean_line()))
    has_numeric_fields = (
        columns["mapq"].isNotNull() & _parse_numeric_field("POS", "long").isNotNull()
    )
    columns["flag"] = coalesce(when(has_numeric_fields, columns["flag"]), parse_error)
    records = read_lines_with_sort_keys(spark, list_sources(spark, paths)).filter(
        ~_is_header() & (_clean_line() != "")
    )
    return records.withColumns(
        {"sample_id": lit(sample_id).cast("long"), **columns}
    ).select("sample_id", *columns)


def read_sequence_dictionary(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the raw ``contig`` name and ``contig_length`` from ``.dict`` files or SAM headers."""
    lines = read_lines_with_sort_keys(spark, list_sources(spark, paths))
    return lines.select(_parse_sq_header().alias("entry")).select("entry.*").dropna()


@dataclass(frozen=True)
class SamScan:
    """SAM lines parsed in a single pass. Unlike in BAM, a malformed record does not affect the others."""

    lines: DataFrame

    def alignments(self) -> DataFrame:
        """Return ``sample_id`` and the `ALIGNMENT_COLUMNS` for each record."""
        return self.lines.filter(col("flag").isNotNull()).select(
            "sample_id", *ALIGNMENT_COLUMNS
        )

    def dictionaries(self) -> DataFrame:
        """Return ``sample_id``, the raw ``contig`` name and ``contig_length`` for each ``@SQ`` line."""
        return self.lines.select("sample_id", "entry.*").dropna()

    def faulty_lines(self) -> DataFrame:
        """Return the location and ``fault`` of each line that is not a header, a mapped read or flagged as unmapped."""
        is_valid = col("is_header") | (
            col("flag").isNotNull() & (has_flag(UNMAPPED) | is_mapped())
        )
        reason = when(col("flag").isNull(), "not an alignment").otherwise(
            "no valid position or CIGAR"
        )
        return self.lines.filter(~is_valid).select(
            "sample_id", "source", "line_no", reason.alias("fault")
        )


def scan_sam(spark: SparkSession, files: Sequence[tuple[int, str]]) -> SamScan:
    """Scan SAM files, given as ``(sample_id, path)`` pairs, in one pass. Bases and qualities are dropped."""
    storage, parsed_columns = Files(spark), _columns()
    sample_sources = [(sample_id, storage.qualify(path)) for sample_id, path in files]
    columns = {
        "is_header": _is_header(),
        "entry": _parse_sq_header(),
        **{name: parsed_columns[name] for name in ALIGNMENT_COLUMNS},
    }
    lines = read_numbered_lines(
        spark, dict.fromkeys(source for _, source in sample_sources), columns
    )
    return SamScan(
        lines.join(
            LookupTable(
                create_local_dataframe(
                    spark, sample_sources, "sample_id long, source string"
                )
            ).side,
            "source",
        )
    )


def _clean_line() -> Column:
    return ltrim(rtrim("line_text", lit("\r")), lit(BYTE_ORDER_MARK))


def _fields() -> Column:
    return split(_clean_line(), "\t", len(FIELDS) + 1)


def _parse_numeric_field(name: str, data_type: str) -> Column:
    """Cast a field to ``data_type``. Returns null if the cast fails or the line lacks a mandatory field."""
    return when(
        size(_fields()) >= len(FIELDS),
        get(_fields(), FIELDS.index(name)).try_cast(data_type),
    )


def _is_header() -> Column:
    """Check for a header line. A record whose name starts with ``@`` violates the spec but is still a record."""
    return _clean_line().startswith("@") & _parse_numeric_field("FLAG", "int").isNull()


def _parse_sq_header() -> Column:
    name, length = (
        get(regexp_extract_all(_clean_line(), lit(rf"\t{tag}:([^\t]*)")), 0)
        for tag in ("SN", "LN")
    )
    entry = struct(name.alias("contig"), length.try_cast("long").alias("contig_length"))
    return when(_clean_line().startswith("@SQ\t"), entry)


def _columns() -> dict[str, Column]:
    def get_nullable_field(name: str) -> Column:
        return nullif(get(_fields(), FIELDS.index(name)), lit(MISSING))

    read_group = regexp_extract(
        get(_fields(), len(FIELDS)), r"(?:\A|\t)RG:Z:([^\t]*)", 1
    )
    return {
        "read_name": get(_fields(), 0),
        "flag": _parse_numeric_field("FLAG", "int"),
        "contig": get_nullable_field("RNAME"),
        "start_pos": when(
            _parse_numeric_field("POS", "long") > 0,
            _parse_numeric_field("POS", "long") - 1,
        ),
        "mapq": _parse_numeric_field("MAPQ", "int"),
        "cigar": get_nullable_field("CIGAR"),
        "seq": get_nullable_field("SEQ"),
        "qual": get_nullable_field("QUAL"),
        "read_group": nullif(read_group, lit("")),
    }
