"""Parquet table writer."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

logger = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, log its row count and read it back."""
    observation = Observation()
    df.observe(observation, count("*").alias("n_rows")).write.mode(
        "errorifexists"
    ).parquet(path)
    logger.info("wrote %d rows to %s", observation.get["n_rows"], path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
