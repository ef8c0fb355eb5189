"""Segmentation and copy number calling from logR and BAF.

``points`` is the output of `karyoflow.operators.targets.target_points`, and ``informative_counts``
is the output of `karyoflow.plans.alleles.informative_sites`.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    floor,
    size,
    sort_array,
)

from karyoflow.functions.contigs import bin_index
from karyoflow.functions.ratios import (
    LOG_R_THRESHOLD,
    allele_depth,
    baf,
    copy_state,
    log_ratio,
)
from karyoflow.operators.cohort import Cohort, with_pair_values
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.ordering import position_ordering
from karyoflow.operators.segmentation import with_segments
from karyoflow.operators.state_paths import with_viterbi_states
from karyoflow.operators.statistics import cumulative_value_counts
from karyoflow.operators.targets import median_center_logr, target_ordering
from karyoflow.operators.tasks import Record, flat_map_rows

# Expected logR for each state, in tie-breaking order.
STATE_LEVELS = {"neutral": 0.0, "loss": -0.7, "gain": 0.5}

_BUCKETS_PER_UNIT = 256
_N_RANK_BUCKETS = 1024


def segment_logr(points: DataFrame, penalty: float = 0.7) -> DataFrame:
    """Compute the minimum-cost piecewise-constant segmentation of centered logR per pair and contig."""
    return (
        with_segments(
            median_center_logr(points), target_ordering(), [col("log_r")], penalty
        )
        .groupBy("tumor_id", "contig", "segment_no")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            count("*").alias("n_targets"),
            avg("log_r").alias("mean_log_r"),
        )
    )


def segment_logr_baf(
    informative_counts: DataFrame, penalty: float = 2.3, baf_weight: float = 16.0
) -> DataFrame:
    """Jointly segment each pair's contigs on logR and the tumor BAF's absolute deviation from 0.5.

    ``mean_baf_shift`` is the mean deviation, which sampling noise biases above 0.
    ``squared_imbalance`` is an unbiased estimate of the squared deviation, based on ``allele_reads`` reads.
    """
    tumor_baf = baf("tumor_")
    n_reads = allele_depth("tumor_")
    sites = informative_counts.select(
        "tumor_id",
        *LOCUS_KEYS,
        log_ratio().alias("log_r"),
        F.abs(tumor_baf - 0.5).alias("shift"),
        ((tumor_baf - 0.5) ** 2 - tumor_baf * (1 - tumor_baf) / (n_reads - 1)).alias(
            "excess"
        ),
        n_reads.alias("n_reads"),
    )
    signals = [col("log_r"), col("shift") * baf_weight**0.5]
    return (
        with_segments(
            sites, position_ordering(["tumor_id", "contig"], "pos"), signals, penalty
        )
        .groupBy("tumor_id", "contig", "segment_no")
        .agg(
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count("*").alias("n_sites"),
            avg("log_r").alias("mean_log_r"),
            avg("shift").alias("mean_baf_shift"),
            avg("excess").alias("squared_imbalance"),
            F.sum("n_reads").alias("allele_reads"),
        )
        .drop("segment_no")
    )


def call_copy_states(
    points: DataFrame,
    levels: Mapping[str, float] = STATE_LEVELS,
    transition_cost: float = 0.37,
) -> DataFrame:
    """Call each point's ``copy_state`` by Viterbi decoding of centered logR, penalizing state transitions."""
    calls = with_viterbi_states(
        median_center_logr(points), target_ordering(), "log_r", levels, transition_cost
    )
    return calls.select(
        "tumor_id", "target_id", "log_r", col("state").alias("copy_state")
    )


def recurrent_copy_changes(
    points: DataFrame, cohort: Cohort, threshold: float = LOG_R_THRESHOLD
) -> DataFrame:
    """Count the patients with a gain or loss at each target. A patient with several tumors counts once."""
    state = copy_state("log_r", threshold)
    cases = cohort.sheet.select(col("sample_id").alias("tumor_id"), "case_id")
    return (
        with_pair_values(median_center_logr(points), cases)
        .groupBy("target_id", "case_id")
        .agg(
            bool_or(state == "gain").alias("gained"),
            bool_or(state == "loss").alias("lost"),
        )
        .groupBy("target_id")
        .agg(
            count("*").alias("n_cases"),
            count_if("gained").alias("n_gain"),
            count_if("lost").alias("n_loss"),
        )
        .withColumns(
            {
                f"{change}_share": col(f"n_{change}") / col("n_cases")
                for change in ("gain", "loss")
            }
        )
    )


def cluster_copy_levels(points: DataFrame, n_levels: int = 4) -> DataFrame:
    """Cluster each pair's points into logR levels that minimize squared error (1-D k-means).

    Regardless of input size, values are first bucketed by both logR (width 1/256) and rank (1/1,024 of
    the distinct values), giving at most a few thousand buckets per pair. The buckets are then clustered
    exactly, with no random initialization. Only points within one bucket of a cluster boundary can be
    assigned differently than in the optimal clustering of the unbucketed values.
    """
    value_counts = points.groupBy("tumor_id", "log_r").agg(count("*").alias("n_points"))
    ranks = cumulative_value_counts(value_counts, ["tumor_id"], "log_r")
    log_r = col("log_r")
    n_points = col("n_points")
    rank_bucket = bin_index(col("n_up_to") * _N_RANK_BUCKETS, col("n_values"))
    buckets = (
        value_counts.join(ranks, ["tumor_id", "log_r"])
        .groupBy("tumor_id", floor(log_r * _BUCKETS_PER_UNIT), rank_bucket)
        .agg(
            array(F.min(log_r), F.sum(n_points), F.sum(log_r * n_points)).alias(
                "bucket"
            )
        )
        .groupBy("tumor_id")
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
    )
    schema = "tumor_id long, floors array<double>, centers array<double>"
    levels = flat_map_rows(
        buckets, partial(_cluster_buckets, n_levels=n_levels), schema
    )
    return (
        with_pair_values(points, levels)
        .withColumn(
            "level_no",
            size(F.filter("floors", lambda lower_bound: lower_bound <= log_r)),
        )
        .withColumn("center", element_at("centers", col("level_no")))
        .select("tumor_id", "target_id", "log_r", "level_no", "center")
    )


def _cluster_buckets(pair: Record, n_levels: int) -> Iterator[Record]:
    lower_bounds, counts, sums = np.array(pair["buckets"]).T
    counts = np.append(0, counts.cumsum())
    sums = np.append(0, sums.cumsum())
    n_buckets = len(lower_bounds)

    # Minimizing squared error is equivalent to maximizing the total of sum^2 / count over clusters. scores[j] is the
    # best total for the first j buckets with the clusters so far; backpointers[k][j] is where the last cluster starts.
    scores = np.append(0, np.full(n_buckets, -np.inf))
    backpointers = np.zeros((min(n_levels, n_buckets), n_buckets + 1), int)
    for cluster_starts in backpointers:
        for end in range(n_buckets, 0, -1):
            candidate_scores = scores[:end] + (sums[end] - sums[:end]) ** 2 / (
                counts[end] - counts[:end]
            )
            cluster_starts[end], scores[end] = (
                candidate_scores.argmax(),
                candidate_scores.max(),
            )
        scores[0] = -np.inf

    edges = [n_buckets]
    for cluster_starts in backpointers[::-1]:
        edges.insert(0, cluster_starts[edges[0]])
    yield {
        **pair,
        "floors": lower_bounds[edges[:-1]],
        "centers": np.diff(sums[edges]) / np.diff(counts[edges]),
    }
