"""Loci lists: comma-separated ``contig:start-end`` ranges and names of whole contigs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    posexplode,
    split,
    substring_index,
    try_url_decode,
    when,
)

from karyoflow.errors import InvalidLociError
from karyoflow.functions.contigs import strip_chr
from karyoflow.functions.text import remove_whitespace
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.sources.text import read_lines
from karyoflow.storage.files import Paths

INLINE = "<inline>"

_NAME_PATTERN = "[A-Za-z0-9_.]++"
_URL_ENCODED_NAME_PATTERN = "(?:[A-Za-z0-9_.*+-]|%[0-9A-F]{2})++"


def read_loci(
    spark: SparkSession,
    paths: Paths | None = None,
    inline: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read loci from files, an inline list, or both, and tokenize them with `parse_loci`.

    If ``strict`` is set, a malformed token raises `InvalidLociError`.
    """
    lines = read_lines(spark, paths or [])
    if inline is not None:
        inline_df = create_local_dataframe(
            spark,
            [(INLINE, 1, inline)],
            "file_name string, line_no long, line_text string",
        )
        lines = lines.unionByName(inline_df)
    tokens = parse_loci(lines)
    if strict:
        raise_on_invalid_tokens(
            tokens.filter(col("kind") == "malformed").withColumnRenamed(
                "kind", "verdict"
            )
        )
    return tokens


def parse_loci(lines: DataFrame, url_encoded: bool = False) -> DataFrame:
    """Split ``line_text`` into one row per token, ignoring whitespace and empty tokens.

    Adds ``token_no`` (1-based within each line), ``token`` and the columns of `with_token_fields`.
    """
    token_array = array_remove(split(remove_whitespace("line_text"), ","), "")
    tokens = lines.select("*", posexplode(token_array).alias("token_no", "token")).drop(
        "line_text"
    )
    return with_token_fields(
        tokens.withColumn("token_no", col("token_no") + 1), url_encoded
    )


def with_token_fields(tokens: DataFrame, url_encoded: bool = False) -> DataFrame:
    """Parse ``token`` into ``kind``, ``contig`` (without the ``chr`` prefix), ``start_pos`` and ``end_pos``.

    ``kind`` is ``range``, ``contig`` (start 0, null end) or ``malformed`` (other fields null).
    ``url_encoded`` accepts and decodes contig names that were URL-encoded for use in a loci file.
    """
    token = col("token")
    name_pattern = _URL_ENCODED_NAME_PATTERN if url_encoded else _NAME_PATTERN
    has_coordinates = token.rlike(rf"\A{name_pattern}:[0-9]{{1,10}}-[0-9]{{1,10}}\z")
    coordinates = substring_index(token, ":", -1)
    start, end = (
        substring_index(coordinates, "-", index).try_cast("long") for index in (1, -1)
    )
    kind = when(has_coordinates & (start <= end), "range").when(
        token.rlike(rf"\A{name_pattern}\z"), "contig"
    )
    name = substring_index(token, ":", 1)
    is_range = col("kind") == "range"
    is_contig = col("kind") == "contig"
    return tokens.withColumn("kind", kind.otherwise("malformed")).withColumns(
        {
            "contig": when(
                is_range | is_contig,
                strip_chr(try_url_decode(name) if url_encoded else name),
            ),
            "start_pos": when(is_range, start).when(is_contig, 0),
            "end_pos": when(is_range, end),
        }
    )


def get_raw_contig_names(tokens: DataFrame) -> DataFrame:
    """Return the unnormalized ``contig`` name of each well-formed token."""
    return tokens.filter(col("kind") != "malformed").select(
        substring_index("token", ":", 1).alias("contig")
    )


def raise_on_invalid_tokens(invalid_tokens: DataFrame) -> None:
    """Raise `InvalidLociError` if there are any rows, reporting the first ``token`` in sort order and its ``verdict``."""
    for row in (
        invalid_tokens.select("token", "verdict").orderBy("token", "verdict").take(1)
    ):
        raise InvalidLociError(f"bad loci token {row.token!r}: {row.verdict}")
