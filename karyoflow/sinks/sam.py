"""SAM export of stored alignments, for tools that cannot read Parquet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_replace,
    try_add,
    when,
)

from karyoflow.functions.alignments import UNKNOWN_MAPQ
from karyoflow.functions.contigs import bin_index
from karyoflow.operators.cohort import filter_samples, collect_sample_ids
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.sinks.text import write_text
from karyoflow.sources.bam import FILE_SCHEMA
from karyoflow.sources.sam import MISSING

_LOCALITY_BIN_SIZE = 256
_MAX_PARTS_PER_BIN = 256


def write_sam(alignments: DataFrame, dictionaries: DataFrame, folder: str) -> DataFrame:
    """Write ``<sample_id>.sam.gz`` for each sample with alignments; return ``file_id``, ``sample_id`` and ``path``.

    Each output is a directory of gzipped part files, starting with the sample's ``@SQ`` lines. Mate fields are unset.
    Tabs and line breaks in values are invalid in SAM and become spaces. A negative start is written as unknown (0).
    """
    sample_ids = collect_sample_ids(alignments)
    sq_fields = [
        lit("@SQ"),
        concat(lit("SN:"), _format_sam_field("contig")),
        concat(lit("LN:"), "contig_length"),
    ]
    position = coalesce(
        when(col("start_pos") >= 0, try_add("start_pos", lit(1))), lit(0)
    )
    record_fields = [
        *(
            _format_sam_field("read_name"),
            "flag",
            _format_sam_field("contig"),
            position,
            coalesce("mapq", lit(UNKNOWN_MAPQ)),
        ),
        *(
            _format_sam_field("cigar"),
            lit(f"{MISSING}\t0\t0"),
            _format_sam_field("seq"),
            _format_sam_field("qual"),
        ),
        when(
            col("read_group").isNotNull(),
            concat(lit("RG:Z:"), _format_sam_field("read_group")),
        ),
    ]
    headers = filter_samples(dictionaries, sample_ids).select(
        "sample_id", lit(-1), concat_ws("\t", *sq_fields)
    )
    lines = headers.union(
        alignments.select("sample_id", _locality_key(), concat_ws("\t", *record_fields))
    )
    names = {sample_id: f"{sample_id}.sam.gz" for sample_id in sample_ids}
    # The last sort key salts high-depth bins to keep part files evenly sized.
    sort_keys = ["section", pmod(F.hash("line"), _MAX_PARTS_PER_BIN)]
    write_text(
        lines.toDF("sample_id", "section", "line"),
        folder,
        names,
        "sample_id",
        sort_keys,
        "line",
        gzipped=True,
    )
    files = [
        (sample_id, sample_id, f"{folder}/{name}") for sample_id, name in names.items()
    ]
    return create_local_dataframe(alignments.sparkSession, files, FILE_SCHEMA)


def _locality_key() -> Column:
    """Return a non-negative key that groups nearby reads. Any order is valid, but grouping improves compression."""
    return pmod(F.hash("contig", bin_index("start_pos", _LOCALITY_BIN_SIZE)), 2**31 - 1)


def _format_sam_field(col_name: str) -> Column:
    return coalesce(regexp_replace(col_name, "[\t\r\n]", " "), lit(MISSING))
