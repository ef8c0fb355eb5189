"""Exact search for near-duplicate embeddings using dual-tree traversal of cover trees.

Vectors are first partitioned into cells by assigning each to the nearest of a set of well-separated centers.
Each cell's covering radius is computed over all its vectors. Cells are split into shards of bounded size
regardless of skew, and a cover tree is built per shard. Each pair of shards is shuffled to a task for
level-by-level traversal (see `cover_tree`), unless their cells' radii rule out any match.

Pruning depends on how well the vectors cluster. For uniformly distributed high-dimensional vectors,
little can be pruned and the cost approaches one matrix multiplication per pair of shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from karyoflow.llm.arrays import to_matrix, counts_to_offsets, segment_ids, union_sets
from karyoflow.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
)
from karyoflow.llm.graph import connected_components
from karyoflow.llm.rows import shuffle_partitions
from karyoflow.operators.salting import salted_join
from karyoflow.operators.sizing import collect_bounded, create_local_dataframe
from karyoflow.storage.scratch import materialize, materialize_with_metrics

VECTORS_PER_SHARD = 8192
# Centers are selected from a sample of SAMPLE_PER_CELL vectors per cell. Sampling affects only performance.
MAX_CELLS = 512
SAMPLE_PER_CELL = 8
_MAX_DISTINCT_DIMS = 4096
_TREE_SCHEMA = (
    "shard long, partners array<long>, nodes array<long>, tags array<long>, weights array<long>, "
    "points binary, offsets array<array<long>>, radii array<array<double>>"
)


def find_similar_vectors(
    df: DataFrame,
    min_cosine: float = 0.95,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine similarity of at least ``min_cosine``.

    Returns one row per input row with its integer id, ``n_links`` (number of other rows directly linked),
    ``component_id`` (smallest id in its component) and ``kept``. Similarity is computed in double precision.
    Each task counts its links locally and emits only enough edges to keep each component connected.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite elements.
    Rows with a null id are kept, with no links or component. Vectors of different dimensions never link.
    Identical vectors always link, including those from duplicate rows. Empty input produces no rows.
    """

    def count_links(tree_pair: pa.Table) -> pa.Table:
        nodes, tags, weights = (
            _concat_tree_column(tree_pair, column)
            for column in ("nodes", "tags", "weights")
        )
        n_links = np.zeros_like(weights)
        roots = np.arange(len(nodes))
        for left, right, _ in _traverse_tree_pair(tree_pair, min_cosine):
            np.add.at(n_links, left, weights[right])
            np.add.at(n_links, right, weights[left])
            union_sets(roots, left, right)
        return pa.table(
            {"node": nodes, "tag": tags, "other": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    vectors_df = _prepare_vectors(df, id_col, vector_col)
    distinct_df, tree_pairs = _build_tree_pairs(vectors_df, min_cosine, shard_vectors)
    links_df = materialize(
        tree_pairs.applyInArrow(
            count_links, "node long, tag long, other long, n_links long"
        )
    )
    link_counts_df = links_df.groupBy("node", "tag").agg(
        F.sum("n_links").alias("n_links")
    )
    key_counts_df = distinct_df.select("vector", col("weight").alias("count"))
    vector_stats_df = distinct_df.join(link_counts_df, ["node", "tag"], "left")
    members_df = materialize(
        salted_join(vectors_df, vector_stats_df, key_counts_df, spread_by=["id"]).drop(
            "vector"
        )
    )
    duplicate_links_df = members_df.select("node", col("id").alias("other"))
    components_df = connected_components(
        links_df.select("node", "other").union(duplicate_links_df)
    )

    n_links = coalesce("n_links", lit(0)) + col("weight") - 1
    valid_df = members_df.select(col("id").alias("node"), n_links.alias("n_links"))
    invalid_df = vectors_df.filter(col("vector").isNull()).select("id", lit(0))
    component_id = coalesce("root", "node")
    return (
        valid_df.union(invalid_df)
        .join(components_df, "node", "left")
        .select("node", "n_links", component_id, component_id.eqNullSafe(col("node")))
        .toDF(id_col, "n_links", "component_id", "kept")
    )


def similar_vector_pairs(
    df: DataFrame,
    min_cosine: float = 0.95,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Return the pairs linked by `find_similar_vectors` as ``id``, a larger ``other_id`` and their ``cosine``.

    Identical vectors are deduplicated and represented by their smallest id.
    """

    def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_pair = pa.Table.from_batches(list(batches))
        nodes = _concat_tree_column(tree_pair, "nodes")
        for left, right, cosine in _traverse_tree_pair(tree_pair, min_cosine):
            min_ids, max_ids = np.sort([nodes[left], nodes[right]], axis=0)
            yield pa.record_batch(
                {"id": min_ids, "other_id": max_ids, "cosine": cosine}
            )

    _, tree_pairs = _build_tree_pairs(
        _prepare_vectors(df, id_col, vector_col), min_cosine, shard_vectors
    )
    return tree_pairs.applyInArrow(emit_links, "id long, other_id long, cosine double")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, setting the vector to null if it is invalid or the id is null."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col(id_col).isNotNull()
        & is_finite
        & exists(vector_col, lambda value: value != 0)
    )
    return df.select(
        col(id_col).cast("long").alias("id"),
        when(is_valid, col(vector_col)).alias("vector"),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length. Prescaling by a power of two is exact and keeps the squares in range."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_tree_pairs(
    vectors_df: DataFrame, min_cosine: float, shard_vectors: int
) -> tuple[DataFrame, GroupedData]:
    """Return the distinct vectors and their cover trees grouped by candidate shard pair (one tree for a self-join)."""
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    distinct = vectors_df.filter(col("vector").isNotNull()).groupBy("vector")
    distinct = distinct.agg(
        F.min("id").alias("node"),
        xxhash64("vector").alias("tag"),
        count("*").alias("weight"),
    )
    distinct, metrics = materialize_with_metrics(distinct, n_vectors=count("*"))
    centers = _select_farthest_centers(
        distinct, min(math.ceil(metrics["n_vectors"] / shard_vectors), MAX_CELLS)
    )

    assigned_df = materialize(_assign_cells(distinct, centers))
    cells = assigned_df.groupBy("length", "cell").agg(
        count("*").alias("size"), F.max("distance").alias("radius")
    )
    cells = sorted(
        collect_bounded(
            cells,
            MAX_CELLS * SAMPLE_PER_CELL + _MAX_DISTINCT_DIMS,
            "lengths of vectors",
        )
    )
    shard_offsets = counts_to_offsets(
        np.array([math.ceil(cell.size / shard_vectors) for cell in cells], np.int64)
    )
    adjacency = _cell_adjacency_matrix(cells, centers, min_cosine)

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tag", "ascending"), ("node", "ascending")])
        tree, order = CoverTree.build(_l2_normalize(to_matrix(shard["vector"])))
        shard_id = shard["shard"][0].as_py()
        shard_to_cell = segment_ids(shard_offsets)
        row = {
            "shard": shard_id,
            "partners": np.flatnonzero(
                adjacency[shard_to_cell[shard_id]][shard_to_cell]
            ),
            **{
                f"{column}s": shard[column].to_numpy()[order]
                for column in ("node", "tag", "weight")
            },
            "points": tree.points.tobytes(),
            "offsets": tree.offsets,
            "radii": tree.radii,
        }
        return pa.Table.from_pylist([row])

    layout = [
        (*cell[:2], *shard_offsets[index : index + 2].tolist())
        for index, cell in enumerate(cells)
    ]
    layout = create_local_dataframe(
        vectors_df.sparkSession, layout, "length int, cell int, first long, end long"
    )
    shard_expr = col("first") + pmod("tag", col("end") - col("first"))
    sharded_df = assigned_df.join(broadcast(layout), ["length", "cell"]).withColumn(
        "shard", shard_expr
    )
    n_partitions = shuffle_partitions(vectors_df)
    trees_df = (
        sharded_df.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(build_tree, _TREE_SCHEMA)
    )
    pairs_df = trees_df.withColumn("partner", explode("partners")).drop("partners")
    pairs_df = pairs_df.withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    return distinct, pairs_df.repartition(n_partitions, "low", "high").groupBy(
        "low", "high"
    )


def _select_farthest_centers(
    distinct_df: DataFrame, n_cells: int
) -> dict[int, np.ndarray]:
    """Select centers by farthest-first traversal of a bounded sample, keyed by vector dimension."""
    sample = [
        row.vector
        for row in distinct_df.orderBy("tag")
        .select("vector")
        .take(n_cells * SAMPLE_PER_CELL)
    ]
    centers = {}
    for dim in set(map(len, sample)):
        points = _l2_normalize(
            np.array([vector for vector in sample if len(vector) == dim])
        )
        selected = []
        max_cosines = np.full(len(points), -np.inf)
        for _ in range(math.ceil(len(points) / SAMPLE_PER_CELL)):
            selected.append(points[max_cosines.argmin()])
            max_cosines = np.maximum(max_cosines, points @ selected[-1])
        centers[dim] = np.array(selected)
    return centers


def _get_centers(centers: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Return the centers for ``dim``, defaulting to one center on the first axis if it was not sampled."""
    return centers.get(dim, np.eye(1, dim))


def _assign_cells(distinct_df: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's ``length``, its ``cell`` and its ``distance`` from that cell's center."""

    def find_nearest_center(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cells = np.zeros(len(vectors), np.int32)
        distances = np.zeros(len(vectors))
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            cosines = (
                _l2_normalize(to_matrix(vectors.filter(mask)))
                @ _get_centers(centers, dim).T
            )
            cells[mask], distances[mask] = cosines.argmax(axis=1), chord_distance(
                cosines.max(axis=1)
            )
        return pa.StructArray.from_arrays(
            [dims, cells, distances], ["length", "cell", "distance"]
        )

    assignment = arrow_udf(
        find_nearest_center, "length int, cell int, distance double"
    )("vector")
    return distinct_df.withColumn("place", assignment).select(
        *distinct_df.columns, "place.*"
    )


def _cell_adjacency_matrix(
    cells: list, centers: dict[int, np.ndarray], min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the cell pairs that could contain a match, given their covering radii."""
    adjacency = np.zeros((len(cells), len(cells)), bool)
    dims = np.array([cell.length for cell in cells])
    radii = np.array([cell.radius for cell in cells])
    for dim in set(dims.tolist()):
        rows = np.flatnonzero(dims == dim)
        points = _get_centers(centers, dim)[[cells[row].cell for row in rows]]
        max_distances = (
            chord_distance(min_cosine) + TOLERANCE + radii[rows, None] + radii[rows]
        )
        adjacency[np.ix_(rows, rows)] = (
            chord_distance(points @ points.T) <= max_distances
        )
    return adjacency | adjacency.T


def _concat_tree_column(tree_pair: pa.Table, column: str) -> np.ndarray:
    """Concatenate a per-point column across the one or two trees in ``tree_pair``, in row order."""
    return tree_pair[column].combine_chunks().flatten().to_numpy()


def _traverse_tree_pair(
    tree_pair: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield similar point pairs between the trees in ``tree_pair``, indexed as in `_concat_tree_column`."""
    trees = []
    for row in range(len(tree_pair)):
        points = np.frombuffer(tree_pair["points"][row].as_py()).reshape(
            len(tree_pair["nodes"][row]), -1
        )
        offsets, radii = (
            [level.values.to_numpy() for level in tree_pair[name][row]]
            for name in ("offsets", "radii")
        )
        trees.append(CoverTree(points, offsets, radii))
    right_offset = len(trees[0].points) * (len(trees) - 1)
    for left, right, cosine in find_similar_pairs(trees[0], trees[-1], min_cosine):
        yield left, right + right_offset, cosine
