"""Denoising methods that remove technical variation from logR at capture targets."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    log2,
    median,
    skewness,
    stddev_pop,
    try_divide,
    when,
)

from karyoflow.functions.ratios import log_ratio
from karyoflow.operators.cohort import (
    Cohort,
    filter_samples,
    sequenced_samples,
    with_pair_values,
    with_sample_number,
    fill_missing_with_zeros,
)
from karyoflow.operators.genome import gc_content_aggregates, extract_range_bases
from karyoflow.operators.principal import leading_eigenvector
from karyoflow.operators.sizing import collect_bounded, create_local_dataframe
from karyoflow.operators.targets import Targets
from karyoflow.storage.scratch import materialize

_MIN_VARIANCE = 1e-20
_COUNT_COLUMNS = ["sample_id", "target_id", "read_count"]


def coverage_fractions(reads: DataFrame, targets: Targets, cohort: Cohort) -> DataFrame:
    """Compute each autosomal target's fraction (``share``) of a sample's read counts, omitting samples with none."""
    autosomal = targets.autosomal()
    counts = materialize(
        autosomal.read_counts(filter_samples(reads, cohort.samples)).select(
            *_COUNT_COLUMNS
        )
    )
    totals = collect_bounded(
        counts.groupBy("sample_id").agg(F.sum("read_count")),
        len(cohort.samples),
        "samples",
    )
    return (
        fill_missing_with_zeros(
            counts,
            autosomal.rows,
            ["target_id"],
            [sample_id for sample_id, _ in totals],
        )
        .join(
            broadcast(
                create_local_dataframe(
                    cohort.spark, totals, "sample_id long, total long"
                )
            ),
            "sample_id",
        )
        .select(
            "sample_id", "target_id", (col("read_count") / col("total")).alias("share")
        )
    )


def panel_of_normals(fractions: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute each target's baseline ``panel_share`` as the median of the normals' `coverage_fractions`."""
    return (
        filter_samples(fractions, cohort.normal_ids)
        .groupBy("target_id")
        .agg(median("share").alias("panel_share"))
    )


def logr_against_panel(
    fractions: DataFrame, panel: DataFrame, cohort: Cohort
) -> DataFrame:
    """Compute each tumor's logR against a `panel_of_normals`. No matched normal is required."""
    tumors = filter_samples(fractions, cohort.tumor_ids).withColumnsRenamed(
        {"sample_id": "tumor_id", "share": "tumor_share"}
    )
    return tumors.join(panel, "target_id", "left").select(
        "tumor_id",
        "target_id",
        "tumor_share",
        "panel_share",
        log_ratio("tumor_share", "panel_share").alias("log_r"),
    )


def pca_denoised_logr(reads: DataFrame, targets: Targets, cohort: Cohort) -> DataFrame:
    """Compute each tumor's log coverage relative to the normals, before and after PCA denoising.

    Denoising removes the normals' first principal component. It is computed iteratively over the
    distributed profiles, so it scales to any number of normals.
    """
    autosomal = targets.autosomal()
    reads = filter_samples(reads, cohort.normal_ids + cohort.tumor_ids)
    counts = materialize(autosomal.read_counts(reads).select(*_COUNT_COLUMNS))
    sequenced_ids = set(sequenced_samples(reads, counts))
    normal_ids, tumor_ids = (
        sorted(sequenced_ids.intersection(ids))
        for ids in (cohort.normal_ids, cohort.tumor_ids)
    )
    residuals = _residuals(
        fill_missing_with_zeros(
            counts, autosomal.rows, ["target_id"], sequenced_ids if normal_ids else []
        ),
        cohort,
    )

    normals = with_sample_number(residuals, normal_ids)
    weights = _first_component_weights(
        normals.withColumnsRenamed({"sample_no": "column", "log_r": "value"}),
        len(normal_ids),
    )
    weights = create_local_dataframe(
        cohort.spark, enumerate(weights), "sample_no int, weight double"
    )
    weighted = normals.join(broadcast(weights), "sample_no")
    first_component = weighted.groupBy("target_id").agg(
        F.sum(col("log_r") * col("weight")).alias("pattern")
    )

    tumors = (
        filter_samples(residuals, tumor_ids)
        .withColumnRenamed("sample_id", "tumor_id")
        .join(first_component, "target_id")
    )
    loadings = tumors.groupBy("tumor_id").agg(
        F.sum(col("log_r") * col("pattern")).alias("loading")
    )
    denoised = col("log_r") - col("loading") * col("pattern")
    return with_pair_values(tumors, loadings).select(
        "tumor_id", "target_id", "log_r", denoised.alias("denoised_log_r")
    )


def _residuals(counts: DataFrame, cohort: Cohort) -> DataFrame:
    """Center log counts on the normals' mean at each target, then on each sample's own mean."""
    log_count = log2(col("read_count") + 1)
    baseline = avg(when(col("sample_id").isin(cohort.normal_ids), log_count)).over(
        Window.partitionBy("target_id")
    )
    log_ratios = materialize(
        counts.select("sample_id", "target_id", (log_count - baseline).alias("log_r"))
    )
    means = log_ratios.groupBy("sample_id").agg(avg("log_r").alias("mean"))
    # Safe to broadcast: there is one row per sample, and the cohort size is validated.
    centered = log_ratios.join(broadcast(means), "sample_id").withColumn(
        "log_r", col("log_r") - col("mean")
    )
    return centered.drop("mean")


def _first_component_weights(matrix_entries: DataFrame, n_normals: int) -> np.ndarray:
    """Return weights that combine the normals' residuals into their unit-length first principal component."""
    eigenvalue, eigenvector = (
        leading_eigenvector(matrix_entries, "target_id", n_normals)
        if n_normals
        else (0, None)
    )
    return (
        eigenvector / np.sqrt(eigenvalue)
        if eigenvalue > _MIN_VARIANCE
        else np.zeros(n_normals)
    )


def gc_corrected_logr(
    points: DataFrame, targets: Targets, genome: DataFrame
) -> DataFrame:
    """Fit each pair's logR as a quadratic in target GC content, and subtract the ``fitted`` values."""
    target_bases = extract_range_bases(targets.autosomal().rows, genome)
    gc_stats = (
        target_bases.groupBy("target_id")
        .agg(*gc_content_aggregates("bases", "known", "gc"))
        .filter(col("known") > 0)
    )
    observed = materialize(
        points.join(gc_stats, "target_id").select(
            "tumor_id", "target_id", "gc", "log_r"
        )
    )
    return _with_quadratic_fit(observed, "gc", "log_r").withColumn(
        "corrected_log_r", col("log_r") - col("fitted")
    )


def _with_quadratic_fit(points: DataFrame, x_name: str, y_name: str) -> DataFrame:
    """Add a ``fitted`` column from each pair's least-squares polynomial of degree at most 2.

    With x standardized to z, the terms 1, z and z^2 - skew*z - 1 are orthogonal, so each coefficient is
    fitted independently. A term that is zero at all points (too few distinct x values) is omitted.
    """
    x, y = col(x_name), col(y_name)
    moments = points.groupBy("tumor_id").agg(
        avg(x).alias("mean"),
        stddev_pop(x).alias("spread"),
        skewness(x).alias("skew"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    z = try_divide(x - col("mean"), col("spread"))
    terms = with_pair_values(points, moments).withColumns(
        {"line": z, "bend": z * z - col("skew") * z - 1}
    )

    def fit_coefficient(term: str, supports_term: Column) -> Column:
        projection = try_divide(F.sum(y * col(term)), F.sum(col(term) ** 2))
        return when(bool_or(supports_term), projection).alias(f"{term}_weight")

    coefficients = terms.groupBy("tumor_id").agg(
        avg(y).alias("level"),
        fit_coefficient("line", x > col("low")),
        fit_coefficient("bend", (x > col("low")) & (x < col("high"))),
    )
    linear, quadratic = (
        coalesce(col(term) * col(f"{term}_weight"), lit(0)) for term in ("line", "bend")
    )
    return with_pair_values(terms, coefficients).select(
        *points.columns, (col("level") + linear + quadratic).alias("fitted")
    )
