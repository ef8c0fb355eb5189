"""Greedy thinning of positions to a minimum spacing.

Selection is sequential along a contig, but within a tile it depends only on which of the first few
sites is selected first. Each tile therefore summarizes the result for every candidate start, the
summaries are scanned per contig to resolve the actual starts, and each tile then selects its sites.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    posexplode,
    sort_array,
    struct,
)

from karyoflow.functions.contigs import bin_index
from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.operators.tasks import Record, flat_map_rows
from karyoflow.storage.scratch import materialize

_TILE_SUMMARY_SCHEMA = "contig string, tile long, n_sites long, firsts array<long>, lasts array<long>, n_chosen array<long>"
_TILE_PLAN_SCHEMA = (
    "contig string, tile long, first long, n_chosen_before long, n_skipped_after long"
)
_SELECTED_SITES_SCHEMA = (
    "contig string, n_chosen_before long, pos array<long>, n_skipped array<long>"
)


def thin_sites(sites: DataFrame, distance: int, tile: int = TILE_SIZE) -> DataFrame:
    """Greedily select sites at least ``distance`` apart, starting from each contig's first site.

    ``site_no`` numbers the selected sites per contig, and ``n_skipped`` counts the sites dropped after each.
    """
    if distance < 1:
        raise ValueError("distance must be at least 1")
    sorted_positions = sort_array(collect_set("pos")).alias("sites")
    tiles = materialize(
        sites.groupBy("contig", bin_index("pos", tile).alias("tile")).agg(
            sorted_positions
        )
    )
    summaries = flat_map_rows(
        tiles,
        partial(_summarize_tile, distance=distance),
        _TILE_SUMMARY_SCHEMA,
        batch_rows=8,
    )
    contigs = summaries.groupBy("contig").agg(
        sort_array(collect_list(struct(*summaries.columns))).alias("reports")
    )
    planned_tiles = tiles.join(
        flat_map_rows(
            contigs, partial(_plan_tiles, distance=distance), _TILE_PLAN_SCHEMA
        ),
        ["contig", "tile"],
    )
    selected = flat_map_rows(
        planned_tiles,
        partial(_select_tile_sites, distance=distance),
        _SELECTED_SITES_SCHEMA,
        batch_rows=8,
    )
    return selected.select(
        "*", posexplode(arrays_zip("pos", "n_skipped")).alias("place", "site")
    ).select(
        "contig",
        "site.pos",
        (col("n_chosen_before") + col("place") + 1).alias("site_no"),
        "site.n_skipped",
    )


def _summarize_tile(tile: Record, distance: int) -> Iterator[Record]:
    sites = np.array(tile["sites"])
    next_indices = np.searchsorted(sites, sites + distance)
    first_indices = last_indices = np.arange(min(next_indices[0] + 1, len(sites)))
    n_selected = np.ones_like(first_indices)
    while (has_next := next_indices[last_indices] < len(sites)).any():
        last_indices = np.where(has_next, next_indices[last_indices], last_indices)
        n_selected += has_next
    yield {
        **tile,
        "n_sites": len(sites),
        "firsts": sites[first_indices],
        "lasts": sites[last_indices],
        "n_chosen": n_selected,
    }


def _plan_tiles(contig: Record, distance: int) -> list[Record]:
    plans: list[Record] = []
    min_next_pos, n_selected = float("-inf"), 0
    for summary in contig["reports"]:
        first_index = bisect_left(summary["firsts"], min_next_pos)
        if plans:
            plans[-1]["n_skipped_after"] += first_index
        if first_index < summary["n_sites"]:
            plans.append(
                {
                    **summary,
                    "first": first_index,
                    "n_chosen_before": n_selected,
                    "n_skipped_after": 0,
                }
            )
            min_next_pos = summary["lasts"][first_index] + distance
            n_selected += summary["n_chosen"][first_index]
    return plans


def _select_tile_sites(tile: Record, distance: int) -> Iterator[Record]:
    sites, index = tile["sites"], tile["first"]
    selected_indices = []
    while index < len(sites):
        selected_indices.append(index)
        index = bisect_left(sites, sites[index] + distance, index)
    n_skipped = (
        np.diff(selected_indices, append=len(sites) + tile["n_skipped_after"]) - 1
    )
    yield {
        **tile,
        "pos": [sites[index] for index in selected_indices],
        "n_skipped": n_skipped,
    }
