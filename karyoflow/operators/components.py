"""Connected components of graphs whose nodes are positions on a contig.

Nearly all edges are short. Those within a tile are contracted locally in one pass; the few that
cross tiles are resolved by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014), which converge quickly even for very long chains.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    stack,
)

from karyoflow.functions.contigs import bin_index
from karyoflow.operators.ordering import TILE_SIZE
from karyoflow.operators.tasks import Record, extend_schema, flat_map_rows
from karyoflow.storage.scratch import materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, group_cols: Sequence[str], tile: int = TILE_SIZE
) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, per group. Edges must have ``low`` < ``high``."""
    is_local = bin_index("low", tile) == bin_index("high", tile)
    edges, metrics = materialize_with_metrics(
        edges.select(*group_cols, "low", "high").distinct(),
        n_crossing=count_if(~is_local),
    )
    tiles = (
        edges.filter(is_local)
        .groupBy(*group_cols, bin_index("low", tile).alias("tile"))
        .agg(collect_list(array("low", "high")).alias("edges"))
    )
    schema = extend_schema(edges, group_cols, "roots map<long, long>")
    local_roots = flat_map_rows(tiles, _union_find, schema, batch_rows=8).select(
        *group_cols, explode("roots").alias("node", "root")
    )
    if not metrics["n_crossing"]:
        return local_roots

    local_roots = materialize(local_roots)
    cross_tile_edges = edges.filter(~is_local)
    for endpoint in ("low", "high"):
        cross_tile_edges = _replace_with_roots(
            cross_tile_edges, endpoint, local_roots, group_cols
        )
    merged_roots = _contract_to_stars(
        materialize(cross_tile_edges.distinct()), group_cols
    )
    return (
        _replace_with_roots(local_roots, "root", merged_roots, group_cols)
        .unionByName(merged_roots)
        .distinct()
    )


def _union_find(tile: Record) -> Iterator[Record]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edge in tile["edges"]:
        low, high = sorted(map(find, edge))
        parents[high] = low
    yield {**tile, "roots": [(node, find(node)) for node in parents]}


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    lookup = roots.withColumnsRenamed({"root": "_root", "node": column})
    return (
        df.join(lookup, [*group_cols, column], "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _contract_to_stars(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    node, neighbor = col("node"), col("other")
    while True:
        adjacency = edges.select(
            *group_cols,
            stack(lit(2), "low", "high", "high", "low").alias("node", "other"),
        )
        roots = adjacency.groupBy(*group_cols, "node").agg(
            least(F.min(neighbor), node).alias("root"),
            # In a star, a node either is the center or has the center as its only neighbor.
            ((F.min(neighbor) < node) & (count("*") > 1)).alias("unsettled"),
        )
        roots, metrics = materialize_with_metrics(
            roots, n_unsettled=count_if("unsettled")
        )
        if not metrics["n_unsettled"]:
            return roots.drop("unsettled")
        large_star = (
            adjacency.filter(neighbor > node)
            .join(roots, [*group_cols, "node"])
            .select(*group_cols, col("root").alias("low"), neighbor.alias("high"))
        )
        min_neighbors = large_star.groupBy(*group_cols, "high").agg(
            F.min("low").alias("lowest")
        )
        small_star = large_star.join(min_neighbors, [*group_cols, "high"]).select(
            *group_cols, "lowest", explode(array("low", "high"))
        )
        edges = materialize(
            small_star.toDF(*group_cols, "low", "high")
            .filter(col("low") < col("high"))
            .distinct()
        )
