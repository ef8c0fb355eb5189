"""Salted shuffle joins for skewed keys, such as the bins of the mitochondrial genome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def salted_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys so none exceeds about one partition's share of ``probe_df``.

    ``key_counts`` is a materialized table of the distinct join keys and their ``count`` in ``probe_df``.
    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries. Rows of
    ``lookup_df`` with a hot key are replicated for every salt value. The counts affect only the plan,
    not the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    keys = key_counts.drop("count").columns
    n_partitions = int(probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows = (key_counts.agg(F.sum("count")).first()[0] or 0) // n_partitions + 1
    # There are always fewer hot keys than partitions, which bounds the size of the broadcast.
    hot_keys = key_counts.filter(col("count") > max_rows).select(
        *keys, ceil(col("count") / max_rows).alias("_n_parts")
    )
    probe_df, lookup_df = (
        df.join(broadcast(hot_keys), keys, "left") for df in (probe_df, lookup_df)
    )

    n_salts = coalesce("_n_parts", lit(1))
    salted_df = probe_df.withColumn("_part", pmod(xxhash64(*spread_by), n_salts)).drop(
        "_n_parts"
    )
    replicated_df = lookup_df.withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    ).drop("_n_parts")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_part"], how).drop(
        "_part"
    )
