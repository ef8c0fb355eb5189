"""LogR, B-allele frequency (BAF) and the fixed-threshold calls derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log2, try_divide, when

from karyoflow.functions.text import as_column

MIN_ALLELE_DEPTH = 10
HOMOZYGOUS_LIMITS = (0.1, 0.9)
HETEROZYGOUS_RANGE = (0.25, 0.75)
LOG_R_THRESHOLD = 0.3


def log_ratio(
    tumor: Column | str = "tumor_depth", normal: Column | str = "normal_depth"
) -> Column:
    """Return ``log2(tumor / normal)`` without scaling or a pseudocount, or null if either is 0 or null."""
    return log2(try_divide(tumor, normal))


def allele_depth(prefix: str = "") -> Column:
    """Return the sum of the ``<prefix>ref_count`` and ``<prefix>alt_count`` columns."""
    return col(f"{prefix}ref_count") + col(f"{prefix}alt_count")


def baf(prefix: str = "") -> Column:
    """Return the alternate allele count as a fraction of `allele_depth`, or null if the depth is 0."""
    return try_divide(f"{prefix}alt_count", allele_depth(prefix))


def is_heterozygous(prefix: str = "") -> Column:
    """Return whether a site meets the minimum depth and has a BAF in the heterozygous range."""
    return (allele_depth(prefix) >= MIN_ALLELE_DEPTH) & baf(prefix).between(
        *HETEROZYGOUS_RANGE
    )


def alt_copies(frequency: Column) -> Column:
    """Call the genotype from a BAF, as 0, 1 or 2 copies of the alternate allele."""
    low, high = HOMOZYGOUS_LIMITS
    return when(frequency < low, 0).when(frequency <= high, 1).when(frequency > high, 2)


def copy_state(
    centered_log_r: Column | str, threshold: float = LOG_R_THRESHOLD
) -> Column:
    """Classify a logR centered on its pair's median as ``loss``, ``neutral`` or ``gain``."""
    log_r = as_column(centered_log_r)
    return (
        when(log_r < -threshold, "loss")
        .when(log_r <= threshold, "neutral")
        .when(log_r > threshold, "gain")
    )
