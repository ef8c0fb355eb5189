"""Read whole or partial genomes from FASTA.

A header is either ``>name``, whose sequence begins at 0, or ``>name:start-end``, whose sequence begins at
start. Descriptions after the name are ignored, and records with any other header are skipped. Where records
overlap, the earlier one takes precedence. Both readers return chunks as defined in `karyoflow.operators.genome`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    ltrim,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
)

from karyoflow.functions.contigs import bin_index
from karyoflow.functions.text import remove_whitespace
from karyoflow.operators.genome import assemble_chunks
from karyoflow.operators.ordering import (
    BLOCK_ROWS,
    Ordering,
    with_preceding_max,
    with_running_sum,
)
from karyoflow.sources.loci import with_token_fields
from karyoflow.sources.text import BYTE_ORDER_MARK, read_lines
from karyoflow.storage.files import Paths


def read_genome(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read FASTA files line by line, so that a chromosome is distributed across many tasks.

    Each line's position is computed from the number of bases since the preceding header, so no index
    or fixed line width is required. Where files overlap, the first by name takes precedence.
    """
    text = col("line_text")
    line = when(col("line_no") == 1, ltrim(text, lit(BYTE_ORDER_MARK))).otherwise(text)
    is_header = line.startswith(">")
    lines_df = read_lines(spark, paths).select(
        "file_name",
        "line_no",
        when(is_header, _extract_header_token(line)).alias("token"),
        when(is_header, "").otherwise(remove_whitespace(line)).alias("bases"),
    )
    ordering = Ordering(["file_name"], [bin_index("line_no", BLOCK_ROWS)], ["line_no"])
    cumulative_df = with_running_sum(
        lines_df, ordering, "bases_so_far", length("bases")
    )
    header = struct(
        "line_no", "contig", (col("start_pos") - col("bases_so_far")).alias("shift")
    )
    with_header_df = with_preceding_max(
        with_token_fields(cumulative_df),
        ordering,
        "title",
        when(col("token").isNotNull(), header),
    )
    segments_df = with_header_df.select(
        struct("file_name", "line_no").alias("priority"),
        "title.contig",
        (col("title.shift") + col("bases_so_far") - length("bases")).alias("start_pos"),
        "bases",
    )
    return assemble_chunks(segments_df)


def parse_genome_records(records_df: DataFrame) -> DataFrame:
    """Parse a table with one FASTA record per row in ``record_text``, ordered by ``record_id``."""
    return assemble_chunks(parse_header_tokens(records_df))


def parse_header_tokens(records_df: DataFrame) -> DataFrame:
    """Parse each record's header as a loci list token and return it with ``bases`` and ``priority``."""
    text = col("record_text")
    body = substr(text, length(substring_index(text, "\n", 1)) + 1)
    segments_df = records_df.select(
        col("record_id").alias("priority"),
        _extract_header_token(text).alias("token"),
        remove_whitespace(body).alias("bases"),
    )
    return with_token_fields(segments_df)


def _extract_header_token(text: Column) -> Column:
    return regexp_extract(text, r"\A>([^ \t\r\n]*)", 1)
