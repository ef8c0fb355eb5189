"""Tests that sequential algorithms over a contig give the same results for any block or tile size."""

import random

import pytest
from pyspark.sql.functions import col

from karyoflow.operators.components import connected_components
from karyoflow.operators.ordering import position_ordering
from karyoflow.operators.segmentation import with_segments
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.state_paths import with_viterbi_states
from karyoflow.operators.thinning import thin_sites
from tests.support import brute_force
from tests.support.compare import collect_sorted
from tests.support.frames import LOCI_SCHEMA


def generate_sequences(seed):
    """Generate sequences of 2D points: noisy steps, low-noise trends, and discrete or constant values that cause ties."""
    rng = random.Random(seed)
    generators = [
        lambda i: (i // 9 % 2 + rng.gauss(0, 0.4), rng.gauss(0, 0.3)),
        lambda i: (i / 90 + rng.gauss(0, 0.05), rng.gauss(0, 0.05)),
        lambda i: (rng.choice([-0.5, 0.0, 0.5, 1.0]), 0.0),
        lambda i: (0.5, 0.0),
    ]
    return [
        [generator(i) for i in range(rng.choice([1, 2, 3, 17, 40]))]
        for generator in generators * 25
    ]


def make_points_df(spark, sequences):
    rows = [
        (group, 10 * i, *point)
        for group, points in enumerate(sequences)
        for i, point in enumerate(points)
    ]
    return create_local_dataframe(
        spark, rows, "group long, pos long, x double, y double"
    )


@pytest.mark.parametrize("block_rows", [13, 1000])
def test_segmentation_matches_brute_force(spark, block_rows):
    sequences = generate_sequences(block_rows)
    result_df = with_segments(
        make_points_df(spark, sequences),
        position_ordering(["group"], "pos"),
        [col("x"), col("y")],
        0.5,
        block_rows,
    )
    assert collect_sorted(result_df, "group", "pos", "segment_no") == [
        (group, 10 * i, segment_no)
        for group, points in enumerate(sequences)
        for segment_no, segment in enumerate(brute_force.segments(points, 0.5), start=1)
        for i in range(len(points))[segment]
    ]


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_viterbi_states_match_brute_force(spark, block_rows):
    sequences = generate_sequences(block_rows)
    levels = {"even": 0.0, "down": -1.0, "up": 1.0}
    result_df = with_viterbi_states(
        make_points_df(spark, sequences),
        position_ordering(["group"], "pos"),
        "x",
        levels,
        1.0,
        block_rows,
    )
    assert collect_sorted(result_df, "group", "pos", "state") == [
        (group, 10 * i, state)
        for group, points in enumerate(sequences)
        for i, state in enumerate(
            brute_force.find_optimal_states([x for x, _ in points], levels, 1.0)
        )
    ]


@pytest.mark.parametrize("tile", [3, 25, 10_000])
def test_thinning_matches_sequential_greedy_selection(spark, tile):
    rng = random.Random(tile)
    sites_by_contig = {
        "dense": range(300),
        "one": [7],
        "sparse": sorted(rng.sample(range(900), 150)),
    }
    expected = []
    for contig, sites in sites_by_contig.items():
        selected = []
        for pos in sites:
            if selected and pos < selected[-1][1] + 10:
                selected[-1][3] += 1
            else:
                selected.append([contig, pos, len(selected) + 1, 0])
        expected += map(tuple, selected)
    sites_df = create_local_dataframe(
        spark,
        [(contig, pos) for contig, sites in sites_by_contig.items() for pos in sites]
        * 2,
        LOCI_SCHEMA,
    )
    assert collect_sorted(thin_sites(sites_df, 10, tile)) == expected


@pytest.mark.parametrize("tile", [8, 10_000])
def test_connected_components_handles_long_and_interleaved_chains(spark, tile):
    rng = random.Random(0)
    nodes = rng.sample(range(120), 100)
    components = {
        "a": [nodes[:70], nodes[70:98], nodes[98:]],
        "b": [list(range(0, 90, 2)), list(range(1, 90, 2))],
    }
    chains = [
        (group, chain)
        for group, group_chains in components.items()
        for chain in group_chains
    ]
    edges = [
        (group, *sorted(endpoints))
        for group, chain in chains
        for endpoints in zip(chain, chain[1:])
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "group string, low long, high long"),
        ["group"],
        tile,
    )
    assert collect_sorted(result_df, "group", "node", "root") == sorted(
        (group, node, min(chain)) for group, chain in chains for node in chain
    )
