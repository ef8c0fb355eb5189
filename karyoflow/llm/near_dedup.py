"""Near-duplicate detection using a chosen-path similarity join on MinHash tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018:

1. Compute a MinHash signature per document. Documents with identical shingle sets share one representative.
2. In each of several independent trees, a node picks a random signature position and partitions its
   documents by the token at that position. Large nodes split further; small ones become leaves.
3. Compare all pairs in a leaf on their full shingle sets. Leaves with the same minimum document id
   mostly overlap, so they are merged into one candidate group (the ``family`` column).

A large cluster of near duplicates stays in one node at any depth. Its group is split into blocks that
share one document, which connects most of the cluster in linear work. Documents still outside the group's
largest component are then compared with every member, unless their unique shingles rule out a match.
Every pair that shares a leaf is therefore resolved.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from karyoflow.llm.arrays import (
    distinct_per_segment,
    list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    struct_array,
    union_sets,
)
from karyoflow.llm.graph import connected_components
from karyoflow.llm.rows import replicate_rows, row_key, shuffle_partitions
from karyoflow.llm.texts import (
    TextChunk,
    chunk_slices,
    clean_text,
    ngram_hashes,
    make_text_udf,
)
from karyoflow.operators.sizing import LookupTable
from karyoflow.storage.scratch import materialize, materialize_with_metrics

# Maximum number of document-by-shingle matrix cells that a task holds in memory at once.
_MATRIX_CELLS = 2**22
# A document uses one block slot per this many bytes, which bounds the amount of text in a block.
_BYTES_PER_SLOT = 64 * 1024
_STRAY, _HUB, _N_KINDS = 1, 2, 4


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings. The first three define the match criteria and recall; the rest tune the search."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Minimum probability that a pair exactly at the threshold shares a leaf. More similar pairs have higher recall.
    recall: float = 0.9995
    n_tokens: int = 128
    # Node sizes are counted at these depths; the last is the depth of the trees.
    depths: tuple[int, ...] = (4, 7)
    leaf_size: int = 32
    # Number of slots per comparison block. Long documents use several slots.
    block_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and shingle_words positive"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def n_trees(self) -> int:
        """The minimum number of trees needed to reach ``recall``, given that all trees share one signature."""
        n, p = self.n_tokens, self.threshold
        match_pmf = np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        if match_pmf[0] >= 1 - self.recall:
            raise ValueError(
                "the signature has too few tokens for this threshold and recall"
            )
        miss_prob = 1 - (np.arange(n + 1) / n) ** self.depths[-1]
        n_trees = 1
        while match_pmf @ miss_prob**n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees


def find_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity at or above the threshold.

    Text is split on ASCII whitespace, with A to Z lowercased; a text shorter than a shingle forms a single
    shingle. Shingles are compared by 64-bit hash. Returns one row per input row with its integer id,
    ``n_shingles``, ``component_id`` (the minimum id in its connected component), ``kept`` and ``row_key``.

    Null texts and texts without words never match. Neither do rows with a null id, which are kept and
    have no component. Rows with the same id are treated as one document and share its edges. Texts are
    never truncated; empty input returns no rows.
    """
    sketch_udf = make_text_udf(
        lambda texts: _compute_minhash(texts, settings),
        "n_shingles long, sum long, mixed_sum long, tokens array<int>",
    )
    slots = least(
        ceil(octet_length(text_col) / _BYTES_PER_SLOT), lit(settings.block_size)
    ).alias("places")
    node = col(id_col).cast("long").alias("node")
    sketches = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        node,
        slots,
        sketch_udf(text_col).alias("sketch"),
    )
    sketches = materialize(sketches.select("row_key", "node", "places", "sketch.*"))

    set_key = ["n_shingles", "sum", "mixed_sum"]
    comparable = sketches.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    groups = comparable.groupBy(*set_key).agg(
        F.min("node").alias("other"), count("*").alias("n_equal")
    )
    duplicates = LookupTable(groups.filter("n_equal > 1")).join(
        comparable, set_key, spread_by=["node"], count_col="n_equal"
    )
    duplicates = LookupTable(
        duplicates.filter("node != other").select("node", "sum", "other")
    )
    deduplicated = comparable.join(duplicates.side, ["node", "sum"], "left_anti")

    members, max_group_size = _build_candidate_groups(
        _assign_leaves(deduplicated, settings)
    )
    candidate_ids = LookupTable(members.select("node").distinct())
    texts = docs.select(node, clean_text(text_col).alias("text"))
    texts = materialize(texts.join(candidate_ids.side, "node", "left_semi"))

    edges = _compare(_build_initial_blocks(members, settings), texts, settings)
    roots = connected_components(edges.unionByName(duplicates.rows.drop("sum")))
    if max_group_size > settings.block_size:
        blocks, metrics = materialize_with_metrics(
            _build_remaining_blocks(members, roots, texts, settings), n_rows=count("*")
        )
        if metrics["n_rows"]:
            roots = connected_components(_compare(blocks, texts, settings).union(roots))

    component = coalesce("root", "node")
    return sketches.join(roots, "node", "left").select(
        col("row_key.id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each `find_near_duplicates` cluster.

    All columns are preserved, and duplicate rows are kept only once.
    """
    clusters = find_near_duplicates(docs, settings, id_col=id_col, text_col=text_col)
    counts = clusters.select("row_key", col("kept").alias("copies"))
    return replicate_rows(docs, row_key(id_col, text_col), counts, at_most=1)


def _shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk = TextChunk(texts, lower_case=True)
    words = chunk.words()
    return distinct_per_segment(
        *ngram_hashes(chunk.hashes(words.starts, words.ends), words.offsets, n_words)
    )


def _compute_minhash(texts: pa.Array, settings: ChosenPathConfig) -> pa.StructArray:
    """Compute each shingle set's size, two checksums and MinHash signature."""
    shingles, offsets = _shingle_sets(texts, settings.shingle_words)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    starts = offsets[:-1][sizes > 0]
    checksums = np.zeros((2, len(texts)), np.uint64)
    checksums[:, non_empty] = np.add.reduceat(shingles, starts), np.add.reduceat(
        mix64(shingles), starts
    )

    keys = (
        mix64(np.arange(settings.n_tokens) + settings.seed * settings.n_tokens)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    shingles32 = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    tokens = np.zeros((settings.n_tokens, len(texts)), np.uint32)
    for i, (xor_mask, multiplier) in enumerate(keys):
        np.bitwise_xor(shingles32, xor_mask, out=permuted)
        permuted *= multiplier | np.uint32(1)
        tokens[i, non_empty] = np.minimum.reduceat(permuted, starts)
    return struct_array(
        n_shingles=sizes,
        sum=checksums[0].view(np.int64),
        mixed_sum=checksums[1].view(np.int64),
        tokens=list_array(
            np.arange(len(texts) + 1) * settings.n_tokens,
            tokens.T.ravel().view(np.int32),
        ),
    )


def _assign_leaves(sketches: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return each ``node`` of every leaf with two or more documents, with the leaf's minimum id as ``family``.

    A path depends only on the document's own tokens, so it is computed to full depth before any
    shuffle. Only the tree node hashes at ``settings.depths`` are shuffled.
    """
    trees = explode(sequence(lit(1), lit(settings.n_trees))).alias("tree")
    paths = sketches.select("node", "places", "tokens", trees)
    paths = paths.withColumn("at", xxhash64(lit(settings.seed), "tree"))
    for depth in range(1, settings.depths[-1] + 1):
        token = get("tokens", pmod("at", lit(settings.n_tokens)).cast("int"))
        paths = paths.withColumn("at", xxhash64("at", token))
        if depth in settings.depths:
            paths = paths.withColumn(f"depth_{depth}", col("at"))
    return _expand_paths(
        paths, [f"depth_{depth}" for depth in settings.depths], settings.leaf_size
    )


def _expand_paths(paths: DataFrame, levels: list[str], leaf_size: int) -> DataFrame:
    level, *deeper_levels = levels
    sizes = paths.groupBy(level).agg(
        count("*").alias("size"), F.min("node").alias("family")
    )
    shared_buckets = LookupTable(sizes.filter("size > 1"), largest=F.max("size"))
    assigned = shared_buckets.join(paths, [level], spread_by=["node"], count_col="size")
    member_cols = ["family", "node", "places"]
    if not deeper_levels or (shared_buckets.measures["largest"] or 0) <= leaf_size:
        return assigned.select(*member_cols)
    assigned = materialize(assigned.select(*member_cols, "size", *deeper_levels))
    is_leaf = col("size") <= leaf_size
    expanded = _expand_paths(
        assigned.filter(~is_leaf).select("node", "places", *deeper_levels),
        deeper_levels,
        leaf_size,
    )
    return assigned.filter(is_leaf).select(*member_cols).union(expanded)


def _build_candidate_groups(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return each group's distinct members with the group ``size`` in slots, and the maximum group size."""
    members = materialize(
        leaves.groupBy("family", "node").agg(F.max("places").alias("places"))
    )
    sizes = LookupTable(
        members.groupBy("family").agg(F.sum("places").alias("size")),
        largest=F.max("size"),
    )
    return (
        sizes.join(members, ["family"], spread_by=["node"], count_col="size"),
        sizes.measures["largest"] or 0,
    )


def _n_blocks(n_slots: Column, settings: ChosenPathConfig) -> Column:
    return ceil(n_slots / settings.block_size)


def _build_initial_blocks(members: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating its lowest-id document to every block."""
    n_blocks = _n_blocks(col("size"), settings)
    block_id = pmod(xxhash64("family", "node"), n_blocks)
    blocks = when(
        col("node") == col("family"), sequence(lit(0), n_blocks - 1)
    ).otherwise(array(block_id))
    return members.select("family", "node", explode(blocks).alias("block"))


def _build_remaining_blocks(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Build block pairs for split groups, covering every member pair that includes a ``stray`` and a ``hub``.

    ``stray`` flags members outside the group's largest component; see `_find_linkable_nodes` for ``hub``.
    Groups with the same largest component are merged first, so a cluster found by several trees is
    processed only once.
    """
    split = members.filter(col("size") > settings.block_size).join(
        roots, "node", "left"
    )
    split = materialize(
        split.select("family", "node", "places", coalesce("root", "node").alias("root"))
    )
    components = split.groupBy("family", "root").count()
    largest = components.groupBy("family").agg(
        min_by("root", struct(-col("count"), "root")).alias("largest")
    )
    is_outlier = (col("root") != col("largest")).alias("stray")
    groups = LookupTable(largest).join(split, ["family"], spread_by=["node"])
    groups = materialize(
        groups.select(
            col("largest").alias("family"), "node", "places", is_outlier
        ).distinct()
    )

    kind = col("kind")
    other_kind = col("other_kind")
    groups = groups.join(
        _find_linkable_nodes(texts.join(groups, "node", "left_semi"), settings), "node"
    )
    bitmask = col("stray").cast("int") * _STRAY + col("hub").cast("int") * _HUB
    groups = materialize(groups.withColumn("kind", bitmask))
    n_slots = (
        F.sum(when(kind == k, col("places")).otherwise(0)) for k in range(_N_KINDS)
    )
    n_blocks = array(*(_n_blocks(n, settings) for n in n_slots)).alias("n_blocks")
    block_pairs = (
        LookupTable(groups.groupBy("family").agg(n_blocks))
        .join(groups, ["family"], spread_by=["node"])
        .select("*", posexplode("n_blocks").alias("other_kind", "n_other"))
        .filter((kind.bitwiseOR(other_kind) == _STRAY | _HUB) & (col("n_other") > 0))
        .withColumn("other", explode(sequence(lit(0), col("n_other") - 1)))
    )
    block_id = pmod(xxhash64("node"), get("n_blocks", kind))
    pair_key = sort_array(
        array(block_id * _N_KINDS + kind, col("other") * _N_KINDS + other_kind)
    )
    return block_pairs.select("family", "node", pair_key.alias("block"))


def _find_linkable_nodes(texts: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return each ``node`` that could match another of these texts, with a ``hub`` flag.

    Shingles unique to one text add to the Jaccard union but never the intersection, so the threshold limits
    how many a matching text can have. Texts over the limit are pruned. In any matching pair, at least one text
    is within half the limit and is flagged as a ``hub``. This avoids comparing large numbers of templated texts.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            shingles, offsets = _shingle_sets(chunk["text"], settings.shingle_words)
            shingles, first_index, n_texts = np.unique(
                shingles.view(np.int64), return_index=True, return_counts=True
            )
            rows = segment_ids(offsets)[first_index]
            yield pa.record_batch(
                [shingles, n_texts, chunk["node"].take(rows), np.diff(offsets)[rows]],
                columns,
            )

    columns = ["shingle", "n_texts", "node", "size"]
    freqs = texts.mapInArrow(
        count_shingles, ", ".join(f"{name} long" for name in columns)
    ).groupBy("shingle")
    freqs = freqs.agg(
        F.sum("n_texts").alias("n_texts"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = freqs.filter("n_texts = 1").groupBy("node", "size").count()
    penalty = col("count") * settings.share.numerator
    limit = (col("size") - col("count")) * (
        settings.share.denominator - settings.share.numerator
    )
    # The bound does not apply to texts with no unique shingles or to ids with multiple texts.
    is_exempt = col("count").isNull() | (col("n_rows") > 1)
    nodes = (
        texts.groupBy("node")
        .agg(count("*").alias("n_rows"))
        .join(unique_counts, "node", "left")
    )
    return nodes.filter(is_exempt | (penalty <= limit)).select(
        "node", (is_exempt | (2 * penalty <= limit)).alias("hub")
    )


def _compare(
    blocks: DataFrame, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Compare all pairs within each block and return only the edges needed to connect similar documents."""
    threshold = settings.share

    def find_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        sets = [
            _shingle_sets(block["text"][rows], settings.shingle_words)
            for rows in chunk_slices(block["text"])
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        overlap = _intersection_sizes(
            np.concatenate([shingles for shingles, _ in sets]), counts_to_offsets(sizes)
        )
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            sizes[:, None] + sizes - overlap
        )
        nodes = block["node"].to_numpy()
        roots = np.arange(len(block))
        union_sets(roots, *np.nonzero(np.triu(is_similar & (overlap > 0), 1)))
        non_root = nodes != nodes[roots]
        return pa.table({"node": nodes[non_root], "other": nodes[roots][non_root]})

    block_texts = blocks.join(texts, "node").repartition(
        shuffle_partitions(texts), "family", "block"
    )
    return block_texts.groupBy("family", "block").applyInArrow(
        find_edges, "node long, other long"
    )


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying the incidence matrix by its transpose."""
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    has_previous = np.r_[False, is_duplicate][: len(order)]
    has_next = np.r_[is_duplicate, False][: len(order)]
    is_shared = has_previous | has_next
    rows = segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~has_previous[is_shared]) - 1

    n_sets = len(offsets) - 1
    n_columns = columns.max(initial=-1) + 1
    overlap = np.zeros((n_sets, n_sets), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
