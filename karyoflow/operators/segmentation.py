"""Exact least-squares segmentation of ordered points, with a penalty per segment.

Implements optimal partitioning with pruning (Killick et al., JASA 2012; Maidstone et al., Statistics
and Computing 2017). The algorithm scans each group backward and retains only the candidate
changepoints that can still be optimal. Long groups are therefore processed one block per Spark pass,
carrying the candidates over between passes, with all groups running in parallel. Within a block,
the work is vectorized with NumPy in strides of a few dozen points.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from karyoflow.functions.contigs import bin_index
from karyoflow.operators.intervals import split_into_bins, explode_positions
from karyoflow.operators.ordering import (
    BLOCK_ROWS,
    Ordering,
    pack_into_blocks,
    with_row_number,
)
from karyoflow.operators.tasks import Record, extend_schema, flat_map_rows
from karyoflow.storage.scratch import materialize, materialize_with_metrics

# Total costs within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-9
_PRUNING_MARGIN = 100 * TIE_TOLERANCE
_STRIDE = 48
_CARRYOVER_SCHEMA = "candidates array<double>, links map<long, long>, segments array<struct<start_pos: long, end_pos: long>>"


def with_segments(
    points: DataFrame,
    ordering: Ordering,
    values: Sequence[Column],
    penalty: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each point's ``segment_no`` (1-based per group) from the minimum-cost segmentation.

    A segment's cost is ``penalty`` plus the sum of squared deviations of all ``values`` from their
    segment means. Ties are broken by fewest segments, then earliest changepoints.
    """
    group_cols = list(ordering.group)
    numbered, metrics = materialize_with_metrics(
        with_row_number(points, ordering), longest=F.max("ordinal")
    )
    n_passes = -(-(metrics["longest"] or 1) // block_rows)
    vectors = numbered.select(
        *group_cols,
        "ordinal",
        array(*values).cast("array<double>").alias("values"),
        bin_index(col("ordinal") - 1, block_rows).alias("pass_no"),
    )
    if n_passes > 1:
        vectors = materialize(vectors, partition_by=["pass_no"])
    schema = extend_schema(points, group_cols, _CARRYOVER_SCHEMA)

    carryover = None
    for pass_no in reversed(range(n_passes)):
        blocks = pack_into_blocks(
            vectors.filter(col("pass_no") == pass_no),
            group_cols,
            ["values"],
            block_rows,
        )
        if carryover is not None:
            blocks = blocks.join(materialize(carryover), group_cols, "left")
        carryover = flat_map_rows(
            blocks, partial(_segment_block, penalty=penalty), schema, batch_rows=4
        )

    segments = carryover.select(
        *group_cols, posexplode("segments").alias("place", "segment")
    )
    spans = segments.select(
        *group_cols, (col("place") + 1).alias("segment_no"), "segment.*"
    )
    assignments = explode_positions(split_into_bins(spans)).withColumnRenamed(
        "pos", "ordinal"
    )
    # Force a sort-merge join: the planner can't tell there is one assignment per point and might broadcast them.
    return numbered.join(assignments.hint("merge"), [*group_cols, "ordinal"]).drop(
        "ordinal"
    )


def _candidate_dtype(n_values: int) -> np.dtype:
    """Return the structured dtype for a candidate end of the segment containing the current point.

    ``end`` is the first point after that segment, and ``n_segments`` counts the segments from ``end``
    onward. ``cost`` is their total cost plus the squared deviations from the open segment's ``mean``.
    If the final mean is within ``rival_radius`` of ``rival_mean``, a later end has a lower cost.
    """
    scalar_fields = [
        (name, float) for name in ("end", "n_segments", "cost", "rival_radius")
    ]
    return np.dtype(
        [
            *scalar_fields,
            ("mean", float, (n_values,)),
            ("rival_mean", float, (n_values,)),
        ]
    )


def _segment_block(block: Record, penalty: float) -> Iterator[Record]:
    """Process one block and yield the carryover state, or the final segments if it is the group's first block.

    ``links`` maps each point to the end of the optimal segment starting at that point.
    """
    points = block["points"]
    values = np.array([point["values"] for point in reversed(points)])
    ordinal = points[-1]["ordinal"] + 1
    dtype = _candidate_dtype(values.shape[1])
    if block.get("candidates"):
        candidates = np.array(block["candidates"]).view(dtype)
        links = dict(block["links"])
    else:
        candidates = np.array([(ordinal, 0, 0, 0, 0, 0)], dtype)
        links = {}
    for stride in np.split(values, range(_STRIDE, len(values), _STRIDE)):
        candidates, ends = _process_stride(candidates, stride, ordinal, penalty)
        links.update(zip(range(ordinal - 1, 0, -1), ends.tolist(), strict=False))
        ordinal -= len(stride)

    reachable_links: dict[int, int] = {}
    for start in [1] if ordinal == 1 else candidates["end"].astype(int).tolist():
        while start in links and start not in reachable_links:
            reachable_links[start] = links[start]
            start = links[start]
    if ordinal == 1:
        yield {**block, "segments": list(reachable_links.items())}
    else:
        yield {
            **block,
            "candidates": candidates.view(float),
            "links": list(reachable_links.items()),
        }


def _process_stride(
    active: np.ndarray, values: np.ndarray, stride_end: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Scan one stride backward from ordinal ``stride_end`` (exclusive).

    Return the candidates that remain after pruning and each point's optimal segment end.
    """
    n_active = len(active)
    lengths = np.arange(1, len(values) + 1)
    means, sse = _interval_stats(values)
    open_lengths = active["end"] - stride_end
    sq_dists = ((active["mean"] - means[:, :1]) ** 2).sum(axis=2)
    active_costs = (
        active["cost"]
        + sse[:, :1]
        + open_lengths * lengths[:, None] / (open_lengths + lengths[:, None]) * sq_dists
    )
    best_active = np.flatnonzero(
        (active_costs <= active_costs.min(axis=1, keepdims=True) + TIE_TOLERANCE).any(
            axis=0
        )
    )

    candidates = np.concatenate([active, np.zeros(len(values), active.dtype)])
    new_candidates = candidates[n_active:]
    eligible = np.append(best_active, np.arange(n_active, len(candidates) - 1))
    new_candidates["end"], new_candidates["cost"] = stride_end - lengths, np.inf
    costs = np.hstack([active_costs[:, best_active], sse[:, 1:]])
    # A new candidate depends only on earlier ones in the stride, so each iteration finalizes at least one more segment.
    while True:
        costs[:, len(best_active) :] = new_candidates["cost"][:-1] + sse[:, 1:]
        tie_order = np.lexsort(
            (candidates["end"][eligible], candidates["n_segments"][eligible])
        )
        selected = tie_order[
            (costs <= costs.min(axis=1, keepdims=True) + TIE_TOLERANCE)[
                :, tie_order
            ].argmax(axis=1)
        ]
        best = eligible[selected]
        cost = costs[lengths - 1, selected] + penalty
        n_segments = candidates["n_segments"][best] + 1
        if (cost == new_candidates["cost"]).all() and (
            n_segments == new_candidates["n_segments"]
        ).all():
            break
        new_candidates["cost"], new_candidates["n_segments"] = cost, n_segments

    def compute_segment_means(
        point_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Return the mean of each segment from a point in the stride to the corresponding candidate's end."""
        stride_means = means[point_idx, np.maximum(candidate_idx - n_active + 1, 0)]
        n_after = np.maximum(candidates["end"][candidate_idx] - stride_end, 0)
        return (
            stride_means
            + (candidates["mean"][candidate_idx] - stride_means)
            * (n_after / (n_after + point_idx + 1))[:, None]
        )

    ends = candidates["end"][best]
    new_candidates["rival_mean"] = compute_segment_means(lengths - 1, best)
    new_candidates["rival_radius"] = np.sqrt(
        max(penalty - _PRUNING_MARGIN, 0) / (ends - new_candidates["end"])
    )
    previous = candidates[:-1]
    previous["mean"] = compute_segment_means(
        np.full(len(previous), len(values) - 1), np.arange(len(previous))
    )
    previous["cost"] = np.append(active_costs[-1], costs[-1, len(best_active) :])
    return _prune_candidates(candidates), ends.astype(np.int64)


def _interval_stats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sum of squared errors (SSE) of every interval, indexed by ``[last, first]``.

    Empty intervals have infinite SSE.
    """
    shifted = np.vstack([np.zeros_like(values[:1]), values - values[0]])
    sums = shifted.cumsum(axis=0)
    sq_sums = (shifted**2).sum(axis=1).cumsum()
    lengths = np.arange(1, len(sums))[:, None] - np.arange(len(values))
    means = (sums[1:, None] - sums[:-1]) / np.maximum(lengths, 1)[:, :, None]
    sse = sq_sums[1:, None] - sq_sums[:-1] - lengths * (means**2).sum(axis=2)
    return means + values[0], np.where(lengths > 0, sse, np.inf)


def _prune_candidates(candidates: np.ndarray) -> np.ndarray:
    """Drop candidates that can no longer be optimal. The last one must be a changepoint at the current point.

    A candidate costs less than that changepoint only for segment means near its own. If all such means
    are within ``rival_radius`` of ``rival_mean``, it is dominated regardless of the remaining points.
    """
    candidates["cost"] -= candidates["cost"].min()
    previous = candidates[:-1]
    current = candidates[-1]
    slack = current["cost"] + _PRUNING_MARGIN - previous["cost"]
    distance = np.linalg.norm(previous["mean"] - previous["rival_mean"], axis=1)
    max_distance = distance + np.sqrt(
        np.abs(slack) / (previous["end"] - current["end"])
    )
    return candidates[
        np.append((slack >= 0) & (max_distance >= previous["rival_radius"]), True)
    ]
