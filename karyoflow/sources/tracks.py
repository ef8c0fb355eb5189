"""Readers for the tracks written by `karyoflow.sinks.tracks`.

``tumor_id`` is parsed from the name of the track's parent directory, and is null if that name is not numeric.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    max_by,
    min_by,
    split,
    struct,
)

from karyoflow.functions.contigs import locus_label, parse_locus_label
from karyoflow.functions.text import MISSING, parse_value
from karyoflow.sources.text import (
    read_numbered_lines,
    read_lines_with_sort_keys,
    source_name_columns,
)

LOGR_TOTALS = ["n_lines", "n_missing", "tumor_depth_sum", "normal_depth_sum"]


def read_logr(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read logR tracks as ``line_no``, ``locus``, ``log_r`` and depths. Depths are null if they were not written."""
    return _with_fields(read_numbered_lines(spark, paths)).select(
        _tumor_id(),
        "line_no",
        _get_field(0).alias("locus"),
        parse_value(_get_field(1)).alias("log_r"),
        parse_value(_get_field(2)).cast("long").alias("tumor_depth"),
        parse_value(_get_field(3)).cast("long").alias("normal_depth"),
    )


def summarize_logr(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Compute the `LOGR_TOTALS`, ``first_locus`` and ``last_locus`` of each logR output in one pass."""
    totals = [
        count("*"),
        count_if(_get_field(1) == MISSING),
        F.sum(parse_value(_get_field(2)).cast("long")),
        F.sum(parse_value(_get_field(3)).cast("long")),
    ]
    # Group by contig so loci are numeric positions. Aggregating strings here would make Spark sort all lines.
    partial_aggregates = (
        _with_fields(read_lines_with_sort_keys(spark, paths))
        .select("*", *parse_locus_label(_get_field(0)))
        .groupBy("path", "split", "contig")
        .agg(
            *(
                total.alias(name)
                for name, total in zip(LOGR_TOTALS, totals, strict=True)
            ),
            F.min("serial").alias("first_line"),
            F.max("serial").alias("last_line"),
            min_by("pos", "serial").alias("first_pos"),
            max_by("pos", "serial").alias("last_pos"),
        )
    )
    return (
        partial_aggregates.select("*", *source_name_columns())
        .groupBy(_tumor_id())
        .agg(
            *(F.sum(name).alias(name) for name in LOGR_TOTALS),
            min_by(
                locus_label(pos="first_pos"), struct("path", "split", "first_line")
            ).alias("first_locus"),
            max_by(
                locus_label(pos="last_pos"), struct("path", "split", "last_line")
            ).alias("last_locus"),
        )
    )


def read_tracks(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read tracks with one value per line as ``output_name``, ``line_no``, ``locus`` and ``metric_value``."""
    return _with_fields(read_numbered_lines(spark, paths)).select(
        _tumor_id(),
        col("file_name").alias("output_name"),
        "line_no",
        _get_field(0).alias("locus"),
        parse_value(_get_field(1)).alias("metric_value"),
    )


def _tumor_id() -> Column:
    return col("folder_name").try_cast("long").alias("tumor_id")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split("line_text", "\t"))


def _get_field(index: int) -> Column:
    return get("fields", index)
