"""Parallel computation of the minimum-cost state sequence (Viterbi path) over ordered points.

A block of points affects its neighbors only through its first and last state. Each block therefore
computes its optimal path for every such pair, and a lightweight step per group selects one path per block.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from karyoflow.operators.ordering import (
    BLOCK_ROWS,
    Ordering,
    pack_into_blocks,
    with_row_number,
)
from karyoflow.operators.segmentation import TIE_TOLERANCE
from karyoflow.operators.tasks import Record, extend_schema, flat_map_rows
from karyoflow.storage.scratch import materialize


def with_viterbi_states(
    points: DataFrame,
    ordering: Ordering,
    value: str,
    levels: Mapping[str, float],
    transition_cost: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each point a ``state`` so that the total cost of its group is minimized.

    A point's emission cost is the squared distance between its ``value`` and its state's level, and each
    state change adds ``transition_cost``. Ties are broken at the first differing point, in favor of the
    state listed first in ``levels``.
    """
    group_cols = list(ordering.group)
    transition_costs = transition_cost * (1 - np.eye(len(levels)))
    fields = [name for name in points.columns if name not in group_cols]
    blocks = pack_into_blocks(
        with_row_number(points, ordering), group_cols, fields, block_rows
    )
    paths_ddl = "paths array<array<tinyint>>, options array<struct<first: int, last: int, cost: double>>"
    solve = partial(
        _solve_block,
        value=value,
        levels=np.array(list(levels.values())),
        changes=transition_costs,
    )
    solved = materialize(
        flat_map_rows(
            blocks,
            solve,
            extend_schema(blocks, blocks.columns, paths_ddl),
            batch_rows=4,
        )
    )

    summary = struct("block_no", "options")
    summaries = solved.groupBy(*group_cols).agg(
        sort_array(collect_list(summary)).alias("blocks")
    )
    schema = extend_schema(blocks, [*group_cols, "block_no"], "pick int")
    selected_paths = flat_map_rows(
        summaries, partial(_select_block_paths, changes=transition_costs), schema
    )
    labelled = (
        solved.join(selected_paths, [*group_cols, "block_no"])
        .withColumn("state", col("paths")[col("pick")])
        .select(*group_cols, inline(arrays_zip("points", "state")))
    )
    state = lit(list(levels))[col("state").cast("int")]
    return labelled.select(
        *group_cols, *(f"points.{name}" for name in fields), state.alias("state")
    )


def _solve_block(
    block: Record, value: str, levels: np.ndarray, changes: np.ndarray
) -> Iterator[Record]:
    emission_costs = (
        np.array([point[value] for point in block["points"]])[:, None] - levels
    ) ** 2
    n_points, n_states = emission_costs.shape
    states = np.arange(n_states)

    # cost_to_go[i, s, e] is the minimum cost from point i onward, given state s at i and state e at the last point.
    # It is a min-plus product of one matrix per point, computed for all points at once by recursive doubling.
    cost_to_go = emission_costs[:, :, None] + changes
    cost_to_go[-1] = np.where(states[:, None] == states, emission_costs[-1], np.inf)
    for offset in _doubling_offsets(n_points):
        cost_to_go[:-offset] = reduce(
            np.minimum,
            (
                cost_to_go[:-offset, :, k, None] + cost_to_go[offset:, None, k]
                for k in states
            ),
        )

    next_costs = changes[None, :, :, None] + cost_to_go[1:, None]
    successor = (
        next_costs <= next_costs.min(axis=2, keepdims=True) + TIE_TOLERANCE
    ).argmax(axis=2)
    paths = np.empty((n_points, n_states, n_states), np.int8)
    paths[0] = states[:, None]
    paths[1:] = successor
    for offset in _doubling_offsets(n_points):
        paths[offset:] = np.take_along_axis(paths[offset:], paths[:-offset], axis=1)

    state_pairs = sorted(
        np.argwhere(np.isfinite(cost_to_go[0])).tolist(),
        key=lambda pair: paths[:, pair[0], pair[1]].tobytes(),
    )
    yield {
        **block,
        "paths": [paths[:, first, last].copy() for first, last in state_pairs],
        "options": [
            (first, last, cost_to_go[0, first, last]) for first, last in state_pairs
        ],
    }


def _doubling_offsets(n_points: int) -> list[int]:
    return [1 << bit for bit in range((n_points - 1).bit_length())]


def _select_block_paths(group: Record, changes: np.ndarray) -> Iterator[Record]:
    def compute_total_costs(
        options: list[Record], entry_costs: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [entry_costs[option["first"]] + option["to_end"] for option in options]
        )

    cost_to_go = np.zeros(len(changes))
    for block in reversed(group["blocks"]):
        for option in block["options"]:
            option["to_end"] = option["cost"] + cost_to_go[option["last"]]
        cost_to_go = [
            compute_total_costs(block["options"], transition_costs).min()
            for transition_costs in changes
        ]

    transition_costs = np.zeros(len(changes))
    for block in group["blocks"]:
        costs = compute_total_costs(block["options"], transition_costs)
        best_idx = int((costs <= costs.min() + TIE_TOLERANCE).argmax())
        transition_costs = changes[block["options"][best_idx]["last"]]
        yield {**group, "block_no": block["block_no"], "pick": best_idx}
