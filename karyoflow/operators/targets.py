"""Capture targets (the ranges an assay enriches) and their read counts and log ratios."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from karyoflow.functions.contigs import is_autosome, strip_chr
from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import Cohort, with_pair_values
from karyoflow.operators.intervals import range_length
from karyoflow.operators.ordering import Ordering, position_ordering
from karyoflow.operators.range_join import RangeIndex
from karyoflow.operators.statistics import exact_medians
from karyoflow.storage.scratch import materialize

RANGE_COLUMNS = ["contig", "range_start", "range_end"]


class Targets:
    """A set of valid capture targets.

    ``rows`` has ``target_id``, an unprefixed ``contig``, ``start_pos``, ``end_pos`` and ``gene``.
    A range shared by several target IDs is measured only once.
    """

    def __init__(self, df: DataFrame):
        self.rows = df

    @classmethod
    def from_table(cls, df: DataFrame) -> "Targets":
        """Strip contig prefixes and filter out empty, reversed and negative ranges."""
        return cls(
            df.filter((col("start_pos") >= 0) & (range_length() > 0)).withColumn(
                "contig", strip_chr("contig")
            )
        )

    def autosomal(self) -> "Targets":
        """Return the targets on autosomes, where a normal sample is diploid regardless of sex."""
        return Targets(self.rows.filter(is_autosome()))

    @cached_property
    def index(self) -> RangeIndex:
        """An index of the distinct target ranges."""
        return RangeIndex(self.rows.select("contig", "start_pos", "end_pos").distinct())

    def per_target(self, per_range_df: DataFrame) -> DataFrame:
        """Expand rows keyed by an `index` range into one row per target with that range."""
        renamed = per_range_df.withColumnsRenamed(
            {"range_start": "start_pos", "range_end": "end_pos"}
        )
        return renamed.join(self.rows, ["contig", "start_pos", "end_pos"])

    def read_counts(self, reads: DataFrame) -> DataFrame:
        """Count overlapping reads per sample and target as ``read_count``, omitting zero counts."""
        counts = (
            self.index.overlapping(reads)
            .groupBy("sample_id", *RANGE_COLUMNS)
            .agg(count("*").alias("read_count"))
        )
        return self.per_target(counts)


def target_ordering() -> Ordering:
    """Return the ordering of each pair's targets by position within a contig."""
    return position_ordering(
        ["tumor_id", "contig"], "start_pos", "end_pos", "target_id"
    )


def target_points(reads: DataFrame, targets: Targets, cohort: Cohort) -> DataFrame:
    """Compute each pair's *points*: the read count log ratio ``log_r`` at autosomal targets covered by both samples.

    The result is materialized because it is small and every downstream analysis scans it several times.
    """
    target_cols = ["target_id", "contig", "start_pos", "end_pos"]
    counts = cohort.pair_up(
        targets.autosomal().read_counts(cohort.paired(reads)),
        target_cols,
        ["read_count"],
    )
    points = counts.select(
        "tumor_id",
        *target_cols,
        log_ratio("tumor_read_count", "normal_read_count").alias("log_r")
    )
    return materialize(points.filter(col("log_r").isNotNull()))


def median_center_logr(points: DataFrame) -> DataFrame:
    """Subtract each pair's median from ``log_r`` to center its most common copy number at 0."""
    medians = exact_medians(points, ["tumor_id"], "log_r").select("tumor_id", "median")
    return (
        with_pair_values(points, medians)
        .withColumn("log_r", col("log_r") - col("median"))
        .drop("median")
    )
