"""Test that blockwise window functions and statistics match their unpartitioned equivalents."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, struct

from karyoflow.operators.ordering import (
    TILE_SIZE,
    position_ordering,
    with_preceding_max,
    with_bounded_window_columns,
    with_running_sum,
)
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.operators.statistics import gram_matrix, exact_medians
from tests.support.compare import approx_rows, collect_sorted

VALUES = [3, 0, 0, 7, 1, 9, 2, 0, 4, 4, 11, 5]


@pytest.fixture
def sequences(spark):
    """Return two groups with identical values and a few rows per tile, at negative and positive positions."""
    rows = [
        (name, (i - 5) * TILE_SIZE // 2, value)
        for name in ("a", None)
        for i, value in enumerate(VALUES)
    ]
    return create_local_dataframe(
        spark, rows[::-1], "name string, pos long, value long"
    )


def collect_in_order(df, column):
    return [row[2] for row in collect_sorted(df, "name", "pos", column)]


def test_running_sum(sequences):
    result_df = with_running_sum(
        sequences, position_ordering(["name"], "pos"), "so_far", "value", total="total"
    )
    sums = struct("so_far", "total")
    assert (
        collect_in_order(result_df, sums)
        == [(running_sum, sum(VALUES)) for running_sum in accumulate(VALUES)] * 2
    )


def test_preceding_max(sequences):
    result_df = with_preceding_max(
        sequences, position_ordering(["name"], "pos"), "earlier", "value"
    )
    assert (
        collect_in_order(result_df, "earlier")
        == [None, *accumulate(VALUES[:-1], max)] * 2
    )


@pytest.mark.parametrize("block_rows", [1, 5])
def test_bounded_window_spans_block_boundaries(sequences, block_rows):
    def build_window_columns(window):
        return {"near": collect_list("value").over(window.rowsBetween(-3, 3))}

    result_df = with_bounded_window_columns(
        sequences,
        position_ordering(["name"], "pos"),
        3,
        build_window_columns,
        block_rows,
    )
    assert (
        collect_in_order(result_df, "near")
        == [VALUES[max(i - 3, 0) : i + 4] for i in range(len(VALUES))] * 2
    )


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        size: [
            rng.choice([0.0, -1.5, rng.gauss(0, 1), rng.gauss(0, 1e-3)])
            for _ in range(size)
        ]
        for size in range(1, 40)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    result_df = exact_medians(
        create_local_dataframe(spark, [*rows, (0, None)], "size long, value double"),
        ["size"],
        "value",
    )
    assert collect_sorted(result_df) == approx_rows(
        (size, statistics.median(values), size) for size, values in groups.items()
    )


@pytest.mark.parametrize("task_cells", [14, 1000])
def test_gram_matrix_with_single_or_multiple_bands(spark, task_cells):
    matrix = np.random.default_rng(0).integers(-1, 3, (40, 7)).astype(float)
    cells = [
        (int(row), int(column), matrix[row, column])
        for row, column in np.argwhere(matrix)
    ]
    result_df = gram_matrix(
        create_local_dataframe(spark, cells, "row long, column int, value double"),
        ["row"],
        7,
        task_cells,
    )
    expected = np.triu(matrix.T @ matrix)
    assert collect_sorted(result_df) == [
        (i, j, expected[i, j]) for i, j in np.argwhere(expected)
    ]
