"""Compute the first principal component of a tall distributed matrix.

Uses block iteration with Rayleigh-Ritz steps (Knyazev, "Toward the Optimal Preconditioned
Eigensolver", 2001). Each step is one Spark pass, which multiplies a few trial vectors by the Gram matrix
without materializing it. Only those vectors, with one entry per column, are held on the driver.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from karyoflow.storage.scratch import materialize

logger = logging.getLogger(__name__)

BLOCK_SIZE = 16
_MAX_BASIS_BLOCKS = 4
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


def leading_eigenvector(
    entries: DataFrame, row_key: str, n_columns: int, block_size: int = BLOCK_SIZE
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of the input's Gram matrix and the corresponding eigenvector.

    ``entries`` must have a ``value`` for every ``row_key`` and every ``column`` in ``range(n_columns)``.
    """
    values = sort_array(collect_list(struct("column", "value")))["value"]
    rows = materialize(
        entries.groupBy(row_key).agg(values.alias("values")).drop(row_key)
    )
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(n_columns, min(block_size, n_columns)))
    ).Q
    gram_products = _multiply_by_gram(rows, basis)
    for _ in range(_MAX_ITERATIONS):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_products)
        basis = basis @ rotation[:, -_MAX_BASIS_BLOCKS * block_size :]
        gram_products = gram_products @ rotation[:, -_MAX_BASIS_BLOCKS * block_size :]
        residuals = (
            gram_products[:, -block_size:]
            - basis[:, -block_size:] * eigenvalues[-block_size:]
        )
        if (
            np.linalg.norm(residuals[:, -1]) <= _TOLERANCE * eigenvalues[-1]
            or basis.shape[1] == n_columns
        ):
            break
        trial_vectors = np.linalg.qr(np.hstack([basis, residuals[:, ::-1]])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([trial_vectors, basis])
        gram_products = np.hstack(
            [_multiply_by_gram(rows, trial_vectors), gram_products]
        )
    else:
        logger.warning(
            "the strongest patterns are too alike to be told apart in %d passes",
            _MAX_ITERATIONS,
        )
    return eigenvalues[-1], basis[:, -1]


def _multiply_by_gram(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(vectors.shape)
        for batch in batches:
            matrix = batch["values"].flatten().to_numpy().reshape(-1, len(vectors))
            partial_sum += matrix.T @ (matrix @ vectors)
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "part": partial_sum.ravel()}
        )

    sums = (
        rows.mapInArrow(multiply_partition, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
    )
    product = np.zeros(vectors.size)
    collected_sums = sums.toArrow()
    product[collected_sums["cell"].to_numpy()] = collected_sums["total"].to_numpy()
    return product.reshape(vectors.shape)
