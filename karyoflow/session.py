"""Spark session setup with settings tuned for the jobs.

These settings only affect performance; the jobs return the same results on any session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # The jobs share most of their stages, so size the codegen cache to hold all their generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Applied only when not set by the cluster configuration or the caller.
DEFAULTS = {
    # High-depth loci are common in sequencing data, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reads compress well and are expensive to process per byte, so split even small files across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value from ``spark-submit``."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("karyoflow").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULTS.items():
        if key not in merged_settings and not spark.sparkContext.getConf().contains(
            key
        ):
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. The overrides also affect jobs in other threads."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
