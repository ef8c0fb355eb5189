"""Tests for salted joins, where the lookup table is too large to broadcast and the other side is skewed."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from karyoflow.operators.range_join import LocusIndex, RangeIndex, SpanIndex
from karyoflow.operators.sizing import BROADCAST_BYTES_KEY, LookupTable

N_READS = 6000


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure(
        {
            BROADCAST_BYTES_KEY: "0",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_probes", [0, 300])
def test_salted_join_matches_unsalted_join(spark, how, n_probes):
    probe_df = spark.range(n_probes).selectExpr(
        "id % 100 AS id", "if(id < 150, 0, if(id < 250, NULL, id)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (0, "b"), (260, "c"), (None, "d"), (7, "e")],
        ["key", "value"],
    )
    salted_df = LookupTable(lookup_df).join(probe_df, ["key"], how, spread_by=["id"])
    assert Counter(salted_df.collect()) == Counter(
        probe_df.join(lookup_df, "key", how).collect()
    )


def test_precomputed_count_column_skips_key_count_scan(spark):
    failing_df = spark.range(9).selectExpr(
        "id", "CAST(raise_error('read too early') AS long) AS key"
    )
    lookup = LookupTable(spark.range(3).selectExpr("id AS key", "id * 100 AS size"))
    assert lookup.join(
        failing_df, ["key"], spread_by=["id"], count_col="size"
    ).columns == ["key", "id", "size"]


@pytest.mark.parametrize(
    "join",
    [
        lambda ranges, reads: LocusIndex(
            ranges.selectExpr("contig", "start_pos AS pos")
        ).covering(reads),
        lambda ranges, reads: SpanIndex(ranges).clip(reads),
        lambda ranges, reads: RangeIndex(ranges).overlapping(reads),
    ],
    ids=["loci", "spans", "ranges"],
)
def test_skewed_bin_is_spread_across_partitions(spark, join):
    ranges = spark.range(1).selectExpr(
        "'MT' AS contig", "200L AS start_pos", "210L AS end_pos"
    )
    reads = spark.range(N_READS).selectExpr(
        "'MT' AS contig", "101 + id % 100 AS start_pos", "201 + id % 97 AS end_pos"
    )
    partition_counts = [
        row["count"]
        for row in join(ranges, reads).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == N_READS
    assert max(partition_counts) < N_READS / 3
