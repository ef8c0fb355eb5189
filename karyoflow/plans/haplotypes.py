"""Read-backed phasing of normal samples, and haplotype BAF in their matched tumors.

A fragment that covers several heterozygous sites shows which alleles share a haplotype. Fragments
are pre-aggregated by allele call pattern, so a block's task scales with its distinct patterns rather
than its depth. The phase is initialized from the best-supported links between sites, then refined
by a greedy minimum error correction (MEC) search.
"""

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from karyoflow.operators.cohort import Cohort, filter_samples
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.range_join import ALLELE_COLUMNS, VariantIndex
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.plans.alleles import phase_blocks
from karyoflow.storage.scratch import materialize

_BLOCK_KEYS = ["normal_id", "contig", "block_start"]
_PHASE_SCHEMA = "normal_id long, contig string, block_start long, block_errors long, flipped array<long>"


def haplotype_baf(reads: DataFrame, sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the phase and block-level tumor BAF for each pair and each site in its normal's `phase_blocks`.

    ``alt_haplotype`` is the haplotype that carries the alternate allele, and is 1 at the start of a block.
    ``block_errors`` counts the normal's calls that conflict with the phase. ``block_baf`` is the fraction
    of tumor fragments assigned to haplotype 1 by a majority vote of their calls, excluding ties.
    """
    sites = materialize(sites)
    normal_reads = filter_samples(reads, cohort.pairs.values())
    blocks = phase_blocks(normal_reads, sites, cohort).withColumnRenamed(
        "sample_id", "normal_id"
    )
    index = VariantIndex(
        blocks.join(sites, LOCUS_KEYS).select(*_BLOCK_KEYS, "pos", *ALLELE_COLUMNS),
        ["normal_id"],
    )
    allele_sign = when(col("base_code") == col("alt"), 1).when(
        col("base_code") == col("ref"), -1
    )
    calls = (
        index.bases(cohort.per_member(cohort.paired(reads)))
        .groupBy(
            *_BLOCK_KEYS,
            when(col("is_tumor"), col("tumor_id")).alias("tumor_id"),
            "read_name",
            "pos"
        )
        .agg(
            when(F.min(allele_sign) == F.max(allele_sign), F.min(allele_sign)).alias(
                "sign"
            )
        )
    )
    calls = materialize(calls.filter(col("sign").isNotNull()))

    normal_fragments = calls.filter(col("tumor_id").isNull()).groupBy(
        *_BLOCK_KEYS, "read_name"
    )
    patterns = normal_fragments.agg(
        sort_array(collect_list(array("pos", "sign"))).alias("calls")
    )
    patterns = patterns.filter(size("calls") > 1).groupBy(*_BLOCK_KEYS, "calls").count()
    block_patterns = patterns.groupBy(*_BLOCK_KEYS).agg(
        collect_list(struct("calls", "count")).alias("patterns")
    )
    block_phases = materialize(
        flat_map_rows(block_patterns, _optimize_block_phase, _PHASE_SCHEMA)
    )
    flipped_sites = block_phases.select(
        *_BLOCK_KEYS, explode("flipped").alias("pos"), lit(0).alias("alt_haplotype")
    )
    phased_sites = materialize(
        blocks.join(flipped_sites, [*_BLOCK_KEYS, "pos"], "left").fillna(
            1, ["alt_haplotype"]
        )
    )

    vote = col("vote")
    haplotype_counts = (
        calls.filter(col("tumor_id").isNotNull())
        .join(phased_sites, [*_BLOCK_KEYS, "pos"])
        .groupBy("tumor_id", *_BLOCK_KEYS, "read_name")
        .agg(F.sum(col("sign") * (2 * col("alt_haplotype") - 1)).alias("vote"))
        .groupBy("tumor_id", *_BLOCK_KEYS)
        .agg(
            count_if(vote < 0).alias("hap0_fragments"),
            count_if(vote > 0).alias("hap1_fragments"),
        )
    )
    pairs = cohort.members.filter("is_tumor").select("tumor_id", "normal_id")
    count_cols = ["block_errors", "hap0_fragments", "hap1_fragments"]
    return (
        phased_sites.join(broadcast(pairs), "normal_id")
        .join(block_phases, _BLOCK_KEYS, "left")
        .join(haplotype_counts, ["tumor_id", *_BLOCK_KEYS], "left")
        .fillna(0, count_cols)
        .select(
            "tumor_id",
            *LOCUS_KEYS,
            "block_start",
            "block_sites",
            "alt_haplotype",
            *count_cols
        )
        .withColumn(
            "block_baf",
            try_divide("hap1_fragments", col("hap0_fragments") + col("hap1_fragments")),
        )
    )


def _optimize_block_phase(block: Record) -> Iterator[Record]:
    """Greedily flip a single site or a suffix of the block until no flip reduces the conflicting calls."""
    patterns = block["patterns"]
    weights, sizes = np.array(
        [(pattern["count"], len(pattern["calls"])) for pattern in patterns]
    ).T
    call_positions, signs = np.array(
        [call for pattern in patterns for call in pattern["calls"]]
    ).T
    positions, site_idx = np.unique(call_positions, return_inverse=True)
    pattern_idx = np.repeat(np.arange(len(patterns)), sizes)
    offsets = sizes.cumsum() - sizes
    link_idx = np.flatnonzero(pattern_idx[1:] == pattern_idx[:-1])
    initial_phase = _phase_by_spanning_forest(patterns)
    phase = np.array([initial_phase[position] for position in positions.tolist()])

    while True:
        votes = signs * phase[site_idx]
        pattern_totals = np.add.reduceat(votes, offsets)
        totals_by_call = pattern_totals[pattern_idx]
        prefix_sums = (
            votes.cumsum() - (pattern_totals.cumsum() - pattern_totals)[pattern_idx]
        )
        site_gains = np.bincount(
            site_idx,
            weights[pattern_idx]
            * (abs(totals_by_call - 2 * votes) - abs(totals_by_call)),
        )
        link_gains = (
            weights[pattern_idx]
            * (abs(2 * prefix_sums - totals_by_call) - abs(totals_by_call))
        )[link_idx]
        start_deltas, end_deltas = (
            np.bincount(site_idx[endpoints] + 1, link_gains, len(phase) + 1)
            for endpoints in (link_idx, link_idx + 1)
        )
        suffix_gains = (start_deltas - end_deltas).cumsum()
        if max(site_gains.max(), suffix_gains.max()) <= 0:
            break
        phase[
            (
                site_gains.argmax()
                if site_gains.max() >= suffix_gains.max()
                else slice(suffix_gains.argmax(), None)
            )
        ] *= -1
    yield {
        **block,
        "block_errors": weights @ (sizes - abs(pattern_totals)) // 2,
        "flipped": positions[phase != phase[0]],
    }


def _phase_by_spanning_forest(patterns: list[Record]) -> dict[int, int]:
    """Phase each position as +1 or -1 using a maximum spanning forest. Finds an error-free phasing if one exists."""
    edge_weights: dict[int, Counter] = {}
    for pattern in patterns:
        for (left, left_sign), (right, right_sign) in pairwise(pattern["calls"]):
            edge_weights.setdefault(left, Counter())[right] += (
                pattern["count"] * left_sign * right_sign
            )
            edge_weights.setdefault(right, Counter())[left] = edge_weights[left][right]
    phase: dict[int, int] = {}
    for root in sorted(edge_weights):
        heap = [(0, root, 1)]
        while heap:
            _, position, sign = heappop(heap)
            if position not in phase:
                phase[position] = sign
                for neighbor, weight in edge_weights[position].items():
                    heappush(
                        heap, (-abs(weight), neighbor, sign if weight >= 0 else -sign)
                    )
    return phase
