"""A document quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate a Gaussian kernel with a linear model. The normal equations are aggregated per partition, so
every labelled row is used and the system to solve stays small. Isotonic regression then maps scores to
probabilities. It is fitted on out-of-fold scores, from models solved using the same per-fold aggregates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from karyoflow.llm.arrays import list_array, to_matrix
from karyoflow.llm.labels import labelled_texts
from karyoflow.llm.statistics import STATISTICS, document_statistics
from karyoflow.llm.texts import make_text_udf
from karyoflow.storage.scratch import materialize

N_FOLDS = 5
# Calibration bins per unit of ridge score. Binning bounds the amount of data collected to the driver.
SCORE_BINS = 256
_SCORE_RANGE = (-1.0, 2.0)
# Floor on the standard deviation, so statistics that are near-constant in training do not amplify small differences.
_MIN_STD = 0.05
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel on standardized statistics."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, widths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for a kernel with per-statistic standard deviations ``widths``."""
        return cls(
            center,
            np.random.default_rng(seed).normal(size=(len(center), n_features // 2))
            / widths[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.center) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, small enough (a few kilobytes) to serialize in task closures."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed from the full text only.

        Null and empty texts are scored as all-zero statistics. An out-of-distribution text has a
        ridge score near 0 and is therefore treated as label 0.
        """
        return make_text_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(document_statistics(texts)) @ self.weights,
            self.knots,
            self.probabilities,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_features: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents labelled 0 or 1 in ``labels``; see `labelled_texts` for the selection rules.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Documents are not
    deduplicated. If only one class is present, every score equals that class; with no labels, it is 0.5.
    """
    n_statistics = len(STATISTICS)
    statistics_udf = make_text_udf(
        lambda texts: list_array(
            np.arange(len(texts) + 1) * n_statistics, document_statistics(texts).ravel()
        ),
        "array<double>",
    )
    examples = labelled_texts(docs, labels, label_col, id_col, text_col)
    fold = pmod(xxhash64("text"), lit(N_FOLDS))
    examples = materialize(
        examples.select(
            fold.alias("fold"), statistics_udf("text").alias("statistics"), "label"
        )
    )

    columns = [col("statistics")[index] for index in range(n_statistics)]
    n_examples, means, stddevs = examples.agg(
        count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    if not n_examples:
        features = FourierFeatures.draw(
            np.zeros(n_statistics), np.ones(n_statistics), 2, seed
        )
        return QualityModel(features, np.zeros(2), np.zeros(1), np.full(1, 0.5))

    features = FourierFeatures.draw(
        np.array(means), bandwidth * np.maximum(stddevs, _MIN_STD), n_features, seed
    )
    equations_by_fold = _normal_equations(examples, features)
    total = equations_by_fold.sum(axis=0)
    oof_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in equations_by_fold]
    )
    knots, probabilities = isotonic_fit(
        *_score_histogram(examples, features, oof_weights)
    )
    return QualityModel(features, _solve_ridge(total, ridge), knots, probabilities)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, *, text_col: str = "text"
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all columns unchanged. Requires no shuffle."""
    return docs.filter(model.score(text_col) >= threshold)


def isotonic_fit(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            yield rows["fold"].to_numpy(), features(
                to_matrix(rows["statistics"])
            ), rows["label"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix ``X.T @ X``, augmented with ``X.T @ y`` as the last column."""
    width = 2 * features.frequencies.shape[1]
    shape = (N_FOLDS, width, width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for folds, vectors, labels in _iter_example_batches(batches, features):
            for fold in range(N_FOLDS):
                in_fold = folds == fold
                sums[fold] += vectors[in_fold].T @ np.column_stack(
                    [vectors[in_fold], labels[in_fold]]
                )
        if sums.any():
            row_ids = np.arange(N_FOLDS * width + 1)
            yield pa.record_batch(
                {
                    "line": row_ids[:-1],
                    "sums": list_array(row_ids * (width + 1), sums.ravel()),
                }
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FOLDS * width, width + 1))
        for batch in batches:
            np.add.at(sums, batch["line"].to_numpy(), to_matrix(batch["sums"]))
        row_ids = np.flatnonzero(sums.any(axis=1))
        offsets = np.arange(len(row_ids) + 1) * (width + 1)
        yield pa.record_batch(
            {"line": row_ids, "sums": list_array(offsets, sums[row_ids].ravel())}
        )

    schema = "line long, sums array<double>"
    parallelism = min(
        examples.sparkSession.sparkContext.defaultParallelism, N_FOLDS * width
    )
    sums_df = (
        examples.mapInArrow(sum_partition, schema)
        .repartition(parallelism, "line")
        .mapInArrow(merge_sums, schema)
    )
    equations = np.zeros(shape)
    sums_table = sums_df.toArrow()
    equations.reshape(-1, width + 1)[sums_table["line"].to_numpy()] = to_matrix(
        sums_table["sums"]
    )
    return equations


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> np.ndarray:
    """Return the out-of-fold score bins in ascending order, with each bin's example and positive counts."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folds, vectors, labels in _iter_example_batches(batches, features):
            scores = np.einsum("ij,ij->i", vectors, oof_weights[folds]).clip(
                *_SCORE_RANGE
            )
            yield pa.record_batch(
                {"step": np.rint(scores * SCORE_BINS).astype(np.int64), "label": labels}
            )

    bins = examples.mapInArrow(score_partition, "step long, label double").groupBy(
        (col("step") / SCORE_BINS).alias("score")
    )
    return np.array(sorted(bins.agg(count("*"), F.sum("label")).collect())).T
