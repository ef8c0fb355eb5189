"""Estimate purity, ploidy and allele-specific copy numbers from logR and BAF segments.

A sample is modeled as a mixture of tumor cells (fraction ``purity``) and normal cells with one copy of
each allele. For a segment with ``major`` and ``minor`` copies, the mean copy number per cell is

    total = 2 (1 - purity) + purity (major + minor)

Its depth ratio is ``total`` divided by the same sum at the tumor's average ``ploidy``, and its major
allele frequency is (1 - purity + purity major) / total (Van Loo et al., PNAS 2010). A coarse grid
search over purity and ploidy is followed by a fine search around each tumor's top candidates. Segment
costs are partially aggregated before the shuffle, and each tumor is assigned the grid point at which
integer copy numbers fit best.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    log2,
    min_by,
    rint,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
)

from karyoflow.operators.cohort import with_pair_values
from karyoflow.operators.sizing import LookupTable
from karyoflow.operators.tasks import repartition_for_compute
from karyoflow.storage.scratch import materialize

# Grid search ranges, in hundredths: (minimum, maximum, coarse step, fine step).
SEARCH_GRID = {"purity": (5, 100, 5, 1), "ploidy": (100, 800, 10, 2)}
# Maximum number of coarse candidates to refine per tumor: in total, and per ploidy bucket.
_N_LEADS, _LEADS_PER_PLOIDY = 10, 3
# A fit is ambiguous if an alternative differs by more than this ploidy and is within this cost margin.
_OTHER_PLOIDY, _CLEAR_MARGIN = 0.5, 5.0

# The variance of a log2 ratio of two read counts is roughly this constant divided by either count.
_LOG_RATIO_VARIANCE = 4.2
# Depth-independent noise floors, caused by GC waves, mapping bias and subclones.
_LOG_RATIO_FLOOR = 0.05
_BAF_FLOOR = 0.015
# Doubling all copy numbers, or lowering purity, always fits at least as well. Penalizing each copy gain
# or loss and each whole-genome doubling favors the most parsimonious solution among similar fits.
# The doubling penalty does not scale with the data, so it matters most when there are few sites.
_COST_PER_CHANGE = 1.0
_COST_PER_DOUBLING = 8.0
# Above this squared error a segment's loss grows logarithmically, so no single outlier dominates the fit.
_OUTLIER_LOSS_SCALE = 8.0
# Lower bound on expected copies: even a homozygous deletion in a pure tumor has a few mismapped reads.
_BACKGROUND_COPIES = 0.01


def allele_specific_copy_number(segments: DataFrame) -> DataFrame:
    """Annotate the segments from `segment_logr_baf` with integer copy numbers and tumor purity and ploidy.

    ``goodness_of_fit`` is the fraction of a tumor's sites in segments within three standard errors of
    their copy numbers. If no segment has a copy number change, purity is not identifiable and is
    reported as 1. Two flags mark unreliable fits: ``at_search_limit``, if the true values may lie
    outside `SEARCH_GRID`, and ``is_ambiguous``, if a clearly different ploidy fits nearly as well.
    """
    observations = repartition_for_compute(
        materialize(_segment_observations(materialize(segments))),
        "tumor_id",
        "contig",
        "first_pos",
    )
    coarse_candidates = observations
    for name, (min_value, max_value, step, _) in SEARCH_GRID.items():
        coarse_candidates = coarse_candidates.withColumn(
            name,
            explode(
                lit([value / 100 for value in range(min_value, max_value + 1, step)])
            ),
        )
    fine_candidates = observations.join(
        LookupTable(_refine_grid(_compute_fit_costs(coarse_candidates))).side,
        "tumor_id",
    )

    best_fit = min_by(
        struct("purity", "ploidy", "goodness_of_fit", "cost"), _fit_sort_key()
    )
    has_different_ploidy = F.abs(col("ploidy") - col("best.ploidy")) > _OTHER_PLOIDY
    has_similar_cost = col("cost") < col("best.cost") + _CLEAR_MARGIN
    at_limit = col("best.ploidy").isin(
        [value / 100 for value in SEARCH_GRID["ploidy"][:2]]
    )
    at_limit |= col("best.purity") == SEARCH_GRID["purity"][0] / 100
    fits = (
        _compute_fit_costs(fine_candidates)
        .withColumn("best", best_fit.over(Window.partitionBy("tumor_id")))
        .groupBy(
            "tumor_id",
            "best.purity",
            "best.ploidy",
            "best.goodness_of_fit",
            at_limit.alias("at_search_limit"),
        )
        .agg(bool_or(has_different_ploidy & has_similar_cost).alias("is_ambiguous"))
    )
    return _with_copy_numbers(with_pair_values(observations, fits)).select(
        "tumor_id",
        "contig",
        "first_pos",
        "last_pos",
        "n_sites",
        "log_r",
        "major_baf",
        "major_copies",
        "minor_copies",
        *fits.columns[1:],
    )


def _compute_fit_costs(candidates: DataFrame) -> DataFrame:
    """Aggregate segment costs and goodness of fit by tumor, purity and ploidy."""
    baseline_copies = greatest(rint(col("ploidy") / 2), lit(1))
    n_changes = F.abs(col("major_copies") - baseline_copies) + F.abs(
        col("minor_copies") - baseline_copies
    )
    cost = (
        _OUTLIER_LOSS_SCALE / 2 * log1p(col("misfit") / _OUTLIER_LOSS_SCALE)
        + _COST_PER_CHANGE * n_changes
    )
    n_inlier_sites = when(col("misfit") <= 9, col("n_sites")).otherwise(0)
    return (
        _with_copy_numbers(candidates)
        .groupBy("tumor_id", *SEARCH_GRID)
        .agg(
            (F.sum(cost) + _COST_PER_DOUBLING * F.abs(log2(col("ploidy") / 2))).alias(
                "cost"
            ),
            (F.sum(n_inlier_sites) / F.sum("n_sites")).alias("goodness_of_fit"),
        )
    )


def _fit_sort_key() -> Column:
    return struct(F.round("cost", 6), -col("purity"), "ploidy")


def _refine_grid(costs: DataFrame) -> DataFrame:
    """Return the fine grid points within one coarse step of each tumor's top coarse candidates."""
    for partition_cols, top_n in (
        ([rint(col("ploidy") / _OTHER_PLOIDY)], _LEADS_PER_PLOIDY),
        ([], _N_LEADS),
    ):
        rank = row_number().over(
            Window.partitionBy("tumor_id", *partition_cols).orderBy(_fit_sort_key())
        )
        costs = costs.withColumn("rank", rank).filter(col("rank") <= top_n)
    for name, (min_value, max_value, coarse_step, fine_step) in SEARCH_GRID.items():
        center = F.round(col(name) * 100).cast("int")
        start = greatest(center - coarse_step + fine_step, lit(min_value))
        stop = least(center + coarse_step - fine_step, lit(max_value))
        costs = costs.withColumn(name, explode(sequence(start, stop, lit(fine_step))))
        costs = costs.withColumn(name, col(name) / 100)
    return costs.select("tumor_id", *SEARCH_GRID).distinct()


def _segment_observations(segments: DataFrame) -> DataFrame:
    """Add logR normalized to the tumor's average, the major allele frequency, and their variances."""
    n_sites = col("n_sites")
    n_reads = col("allele_reads")
    imbalance = col("squared_imbalance")
    log_mean_ratio = log2(F.sum(n_sites * F.pow(2.0, "mean_log_r")) / F.sum(n_sites))
    # In a balanced segment, the estimate's standard error is sqrt(2 / sites) times the per-site BAF variance.
    is_imbalanced = imbalance > 2 * sqrt(2 * n_sites) * 0.25 / n_reads
    return with_pair_values(
        segments, segments.groupBy("tumor_id").agg(log_mean_ratio.alias("average"))
    ).withColumns(
        {
            "log_r": col("mean_log_r") - col("average"),
            "ratio": F.pow(2.0, col("mean_log_r") - col("average")),
            "major_baf": 0.5 + when(is_imbalanced, sqrt(imbalance)).otherwise(0),
            "log_r_variance": _LOG_RATIO_VARIANCE / n_reads + _LOG_RATIO_FLOOR**2,
            "baf_variance": 0.25 / n_reads + _BAF_FLOOR**2,
        }
    )


def _with_copy_numbers(segments: DataFrame) -> DataFrame:
    """Add the nearest integer copy numbers and their squared error (``misfit``) at each row's purity and ploidy.

    LogR determines the total copy number, and BAF determines its split between the alleles.
    """
    purity = col("purity")
    major_baf = col("major_baf")
    total = col("total_copies")
    minor = col("minor_copies")

    def to_mixture_copies(tumor_copies: Column, normal_copies: int) -> Column:
        return purity * tumor_copies + (1 - purity) * normal_copies

    def to_tumor_copies(mixture_copies: Column, normal_copies: int) -> Column:
        return greatest(
            rint((mixture_copies - (1 - purity) * normal_copies) / purity), lit(0)
        ).cast("long")

    mixture_ploidy = to_mixture_copies(col("ploidy"), 2)
    expected_copies = greatest(to_mixture_copies(total, 2), lit(_BACKGROUND_COPIES))
    log_r_error = col("log_r") - log2(expected_copies / mixture_ploidy)
    baf_error = major_baf - to_mixture_copies(total - minor, 1) / expected_copies
    misfit = log_r_error * log_r_error / col(
        "log_r_variance"
    ) + baf_error * baf_error / col("baf_variance")
    return (
        segments.withColumn(
            "total_copies", to_tumor_copies(col("ratio") * mixture_ploidy, 2)
        )
        .withColumn(
            "minor_copies",
            least(
                to_tumor_copies((1 - major_baf) * expected_copies, 1),
                shiftright(total, 1),
            ),
        )
        .withColumns({"major_copies": total - minor, "misfit": misfit})
    )
