"""Genotype and copy-state classifiers trained on labels from other assays."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    get,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from karyoflow.functions.contigs import strip_chr
from karyoflow.functions.ratios import allele_depth, alt_copies, baf, copy_state
from karyoflow.operators.depth import LOCUS_KEYS
from karyoflow.operators.ordering import with_bounded_window_columns
from karyoflow.operators.targets import median_center_logr, target_ordering
from karyoflow.storage.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

GENOTYPES = [0, 1, 2]
COPY_STATES = ["loss", "neutral", "gain"]
# Hold out every Nth position. Splitting by position keeps a test locus out of training across all samples.
HOLD_OUT_EVERY = 5

_SMOOTHING_RADII = (2, 6)


@dataclass(frozen=True)
class ClassificationResult:
    """Rows with ``predicted`` and ``confidence`` columns, and their accuracy on the held-out labels.

    ``learned`` is False if the rule-based fallback was used, because a class had no training examples
    or the rule had higher training accuracy. The accuracies are None if there are no held-out labels.
    """

    rows: DataFrame
    learned: bool
    n_held_out: int
    accuracy: float | None
    rule_accuracy: float | None


def genotype_model(
    counts: DataFrame, array_genotypes: DataFrame
) -> ClassificationResult:
    """Call genotypes from ``ref_count`` and ``alt_count``, training on unambiguous genotyping array calls.

    The model is a shallow decision tree that learns BAF thresholds conditional on allele depth.
    """
    join_keys = ["sample_id", *LOCUS_KEYS]
    calls = array_genotypes.filter(col("alt_copies").isin(GENOTYPES)).withColumn(
        "contig", strip_chr("contig")
    )
    labeled_counts = counts.select(*join_keys, "ref_count", "alt_count").join(
        _unanimous_labels(calls, join_keys, "alt_copies"), join_keys, "left"
    )
    return _classify(
        labeled_counts.withColumn("held_out", col("pos") % HOLD_OUT_EVERY == 0),
        GENOTYPES,
        DecisionTreeClassifier(
            maxDepth=4, maxBins=128, minWeightFractionPerNode=0.003, seed=0
        ),
        features=[baf(), allele_depth()],
        rule=alt_copies(baf()),
    )


def copy_state_model(
    points: DataFrame, assay_copies: DataFrame
) -> ClassificationResult:
    """Call losses and gains at target points, training on unambiguous copy numbers from another assay.

    The model is a logistic regression on each point's centered logR and its rolling means and medians.
    """

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for radius in _SMOOTHING_RADII:
            frame = window.rowsBetween(-radius, radius)
            sorted_values = sort_array(collect_list("log_r").over(frame))
            columns[f"mean_{radius}"] = avg("log_r").over(frame)
            columns[f"median_{radius}"] = get(
                sorted_values, shiftright(size(sorted_values), 1)
            )
        return columns

    join_keys = ["tumor_id", "target_id"]
    copy_number = col("label")
    labels = _unanimous_labels(
        assay_copies.withColumnRenamed("sample_id", "tumor_id"), join_keys, "copies"
    )
    labels = labels.withColumn(
        "label",
        when(copy_number < 2, "loss")
        .when(copy_number == 2, "neutral")
        .otherwise("gain"),
    )
    point_features = with_bounded_window_columns(
        median_center_logr(points),
        target_ordering(),
        max(_SMOOTHING_RADII),
        build_rolling_features,
    )
    return _classify(
        point_features.join(labels, join_keys, "left").withColumn(
            "held_out", col("start_pos") % HOLD_OUT_EVERY == 0
        ),
        COPY_STATES,
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
        features=[
            col("log_r"),
            *(
                col(name)
                for name in point_features.columns
                if name not in points.columns
            ),
        ],
        rule=copy_state("log_r"),
    )


def _unanimous_labels(calls: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one ``label`` per key, dropping keys with conflicting calls."""
    labels = calls.groupBy(*keys).agg(
        when(F.min(value) == F.max(value), F.min(value)).alias("label")
    )
    return labels.filter(col("label").isNotNull())


def _classify(
    df: DataFrame,
    classes: list,
    estimator: Estimator,
    features: list[Column],
    rule: Column,
) -> ClassificationResult:
    """Train on labeled rows that are not ``held_out`` and predict all rows, with ``rule`` as the fallback."""
    label = col("label")
    splits = {
        "training": label.isNotNull() & ~col("held_out"),
        "test": label.isNotNull() & col("held_out"),
    }

    def count_correct(prediction: Column) -> dict[str, Column]:
        return {
            split: count_if(in_split & (prediction == label))
            for split, in_split in splits.items()
        }

    dataset, rule_metrics = materialize_with_metrics(
        df,
        n_rarest=least(
            *(
                count_if(splits["training"] & (label == class_label))
                for class_label in classes
            )
        ),
        n_training=count_if(splits["training"]),
        n_test=count_if(splits["test"]),
        **count_correct(rule),
    )
    rule_confidence = (rule_metrics["training"] + 1) / (
        rule_metrics["n_training"] + len(classes)
    )
    predictions = dataset.withColumns(
        {"predicted": rule, "confidence": lit(rule_confidence)}
    )
    use_model, n_correct = False, rule_metrics["test"]
    if rule_metrics["n_rarest"]:
        model_predictions = _fit_and_predict(
            dataset, splits["training"], classes, estimator, features
        )
        model_predictions, model_metrics = materialize_with_metrics(
            model_predictions, **count_correct(col("predicted"))
        )
        if model_metrics["training"] >= rule_metrics["training"]:
            predictions = model_predictions
            use_model = True
            n_correct = model_metrics["test"]

    if not use_model:
        reason = (
            "the rule fits the training labels better"
            if rule_metrics["n_rarest"]
            else "a class has no training labels"
        )
        logger.warning(
            "predicting by the fixed rule and not by a model, because %s", reason
        )
    n_test = rule_metrics["n_test"]
    accuracy, rule_accuracy = (
        (n_correct / n_test, rule_metrics["test"] / n_test) if n_test else (None, None)
    )
    logger.info(
        "accuracy on %d held-out rows: %s, by the fixed rule: %s",
        n_test,
        accuracy,
        rule_accuracy,
    )
    return ClassificationResult(predictions, use_model, n_test, accuracy, rule_accuracy)


def _fit_and_predict(
    df: DataFrame,
    is_training: Column,
    classes: list,
    estimator: Estimator,
    features: list[Column],
) -> DataFrame:
    feature_array = array(*features).cast("array<double>")
    # Deduplicate examples and weight them by count: billions of sites have few distinct read counts.
    weighted_examples = (
        df.filter(is_training)
        .groupBy(
            feature_array.alias("features"),
            (array_position(lit(classes), col("label")) - 1).alias("label"),
        )
        .count()
        .withColumn("features", array_to_vector("features"))
    )
    model = estimator.fit(
        materialize(weighted_examples), {estimator.weightCol: "count"}
    )
    return model.transform(
        df.withColumn("features", array_to_vector(feature_array))
    ).select(
        *df.columns,
        lit(classes)[col("prediction").cast("int")].alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
