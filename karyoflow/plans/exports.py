"""Text exports used as input by copy-number callers."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_repeat,
    col,
    collect_list,
    concat,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from karyoflow.functions.contigs import locus_label, parse_locus_label
from karyoflow.functions.ratios import baf, log_ratio
from karyoflow.functions.text import format_count, tsv_line, value_text
from karyoflow.operators.cohort import Cohort
from karyoflow.operators.depth import LOCUS_KEYS, pair_allele_counts, pair_depth_at
from karyoflow.operators.ordering import genome_ordering, with_row_number
from karyoflow.operators.range_join import LocusIndex, VariantIndex
from karyoflow.operators.sizing import collect_bounded, create_local_dataframe
from karyoflow.sinks.text import write_text
from karyoflow.sinks.tracks import write_tracks
from karyoflow.sources.tracks import read_tracks
from karyoflow.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

# File names that downstream tools expect for each metric.
LOGR_TRACK = "tumor_logR.txt"
TUMOR_DEPTH_TRACK = "tumor_readDepth.txt"
NORMAL_DEPTH_TRACK = "normal_readDepth.txt"

CALLER_TRACKS = {
    "tumor_log_r": LOGR_TRACK,
    "normal_log_r": "normal_logR.txt",
    "tumor_baf": "tumor_BAF.txt",
    "normal_baf": "normal_BAF.txt",
}
MATRIX_OUTPUTS = {
    "tumor_log_r": "tumor_logR_matrix.txt",
    "normal_log_r": "normal_logR_matrix.txt",
}


def write_metrics(
    reads: DataFrame, loci: LocusIndex, cohort: Cohort, out_dir: str
) -> dict[str, int]:
    """Write logR, tumor depth and normal depth tracks for each pair; return the line count per path."""
    tracks = {
        LOGR_TRACK: value_text("log_r"),
        TUMOR_DEPTH_TRACK: format_count("tumor_depth"),
        NORMAL_DEPTH_TRACK: format_count("normal_depth"),
    }
    with scratch_scope(cohort.spark):
        depths = materialize(pair_depth_at(reads, loci, cohort))
        write_tracks(depths, out_dir, cohort.pairs, tracks)
        locus_counts = dict(
            collect_bounded(
                depths.groupBy("tumor_id").count(), len(cohort.pairs), "pairs"
            )
        )
    line_counts = {
        f"{out_dir}/{tumor_id}/{track}": locus_counts.get(tumor_id, 0)
        for tumor_id in cohort.pairs
        for track in tracks
    }
    for path, n_lines in line_counts.items():
        logger.info("%s has %d lines", path, n_lines)
    return line_counts


def write_caller_inputs(
    reads: DataFrame, sites: VariantIndex, cohort: Cohort, out_dir: str
) -> list[str]:
    """Write the four `CALLER_TRACKS` for each pair at its covered SNP sites, and return their paths.

    The normal is its own baseline, so its logR is always 0.
    """
    metrics = {
        "tumor_log_r": log_ratio(),
        "normal_log_r": lit(0.0),
        "tumor_baf": baf("tumor_"),
        "normal_baf": baf("normal_"),
    }
    tracks = {CALLER_TRACKS[name]: value_text(value) for name, value in metrics.items()}
    return write_tracks(
        pair_allele_counts(reads, sites, cohort), out_dir, cohort.pairs, tracks
    )


def read_caller_inputs(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read `write_caller_inputs` output, pivoted to one column per track, with the line number as ``ordinal``."""
    metric_cols = [
        F.max(when(col("output_name") == track, col("metric_value"))).alias(name)
        for name, track in CALLER_TRACKS.items()
    ]
    pivoted = (
        read_tracks(spark, paths)
        .groupBy("tumor_id", "line_no", "locus")
        .agg(*metric_cols)
    )
    return pivoted.select(
        "tumor_id",
        *parse_locus_label("locus"),
        col("line_no").alias("ordinal"),
        *CALLER_TRACKS,
    )


def logr_matrix(reads: DataFrame, loci: LocusIndex, cohort: Cohort) -> DataFrame:
    """Return one row per covered locus, with arrays of per-pair logR ordered by ascending ``tumor_id``."""
    observed_entries = collect_list(struct("tumor_id", "log_r"))
    per_locus = (
        pair_depth_at(reads, loci, cohort)
        .groupBy(*LOCUS_KEYS)
        .agg(observed_entries.alias("seen"))
    )
    missing_entries = transform(
        array_except(lit(list(cohort.pairs)).cast("array<long>"), "seen.tumor_id"),
        lambda tumor_id: struct(
            tumor_id.alias("tumor_id"), lit(None).cast("double").alias("log_r")
        ),
    )
    dense_matrix = per_locus.select(
        *LOCUS_KEYS,
        sort_array(concat("seen", missing_entries)).log_r.alias("tumor_log_r"),
    )
    return with_row_number(dense_matrix, genome_ordering()).select(
        *LOCUS_KEYS,
        "ordinal",
        "tumor_log_r",
        array_repeat(lit(0.0), len(cohort.pairs)).alias("normal_log_r"),
        size(array_compact("tumor_log_r")).alias("n_values"),
    )


def write_logr_matrix(matrix: DataFrame, cohort: Cohort, out_dir: str) -> int:
    """Write a `logr_matrix` to the two `MATRIX_OUTPUTS`, each with a header row of the pairs' tumor IDs."""
    header_line = "\t".join(["locus", *map(str, cohort.pairs)])
    header_rows = [(0, name, header_line) for name in MATRIX_OUTPUTS]
    headers = create_local_dataframe(
        cohort.spark, header_rows, "ordinal long, name string, line string"
    )
    line_structs = [
        struct(
            lit(name).alias("name"),
            tsv_line(locus_label(), transform(name, value_text)).alias("line"),
        )
        for name in MATRIX_OUTPUTS
    ]
    lines = matrix.select("ordinal", inline(array(*line_structs)))
    return write_text(
        headers.unionByName(lines), out_dir, MATRIX_OUTPUTS, "name", ["ordinal"], "line"
    )
