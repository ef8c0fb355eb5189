"""Connected components of the near-duplicate graph.

Each iteration merges every node into the neighbor with the lowest random priority, which shrinks the graph
by a constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). Only aggregations and salted joins are used, so nodes may have any degree.
Once the edge count is small enough for a single task, union-find computes the remaining components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from karyoflow.llm.arrays import union_sets
from karyoflow.operators.sizing import LookupTable
from karyoflow.storage.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum id in its component, given integer edges (``node``, ``other``)."""
    merges: list[LookupTable] = []
    while True:
        normalized = edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges, metrics = materialize_with_metrics(
            normalized.filter("node != other").distinct(), n_links=count("*")
        )
        if metrics["n_links"] <= links_per_task:
            break
        merges.append(LookupTable(_choose_merge_targets(edges, len(merges))))
        edges = _replace_with_roots(
            materialize(_replace_with_roots(edges, "node", merges[-1])),
            "other",
            merges[-1],
        )

    roots = edges.coalesce(1).mapInArrow(_union_find, "node long, root long")
    for merge in reversed(merges):
        roots = _replace_with_roots(merge.rows, "root", LookupTable(roots))
    roots = materialize(roots)
    if not merges:
        return roots
    min_ids = LookupTable(
        roots.groupBy("root").agg(
            F.min("node").alias("least"), count("*").alias("size")
        )
    )
    labelled = min_ids.join(roots, ["root"], spread_by=["node"], count_col="size")
    return materialize(labelled.select("node", col("least").alias("root")))


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the ``root`` that each ``node`` merges into: either itself or a neighbor."""
    node, other = col("node"), col("other")
    target = when(
        xxhash64(lit(seed), node) < xxhash64(lit(seed), other), node
    ).otherwise(other)
    candidates = edges.select(
        explode(array(node, other)).alias("end"), target.alias("host")
    )
    best_target = min_by("host", xxhash64(lit(seed), "host"))
    return candidates.groupBy(col("end").alias("node")).agg(best_target.alias("root"))


def _replace_with_roots(pairs: DataFrame, column: str, roots: LookupTable) -> DataFrame:
    """Replace each node in ``column`` of a two-column DataFrame with its root, if it has one."""
    (fixed,) = pairs.drop(column).columns
    joined = roots.join(
        pairs.select(column, fixed).toDF("node", "fixed"),
        ["node"],
        "left",
        spread_by=["fixed"],
    )
    return joined.select(
        coalesce("root", "node").alias(column), col("fixed").alias(fixed)
    ).select(*pairs.columns)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).astype(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
