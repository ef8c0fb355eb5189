"""Remove exact and near-duplicate passages across documents using seed-chain-align.

1. Use every word k-mer as a seed, with k small enough that each passage has an unedited k-mer.
2. Join each seed to its first occurrence in the corpus (see `seeds`). A passage repeated in a
   million documents therefore produces a million matches, all against the retained copy.
3. Chain the matches wherever a document has many with the same source (see `chaining`).
4. Fetch the source window around each chain and align it with the document word by word.
5. First occurrences can miss duplicates, since other texts may contain each fragment of a passage but not all of it.
   Shared seeds that were not removed are therefore unresolved (``is_doubt``) and are compared with all earlier
   documents containing them (see `passages`). Documents sharing a passage around them yield additional chains.
   These comparisons grow superlinearly, so they run in passes (waves), freeing shuffle files after each one.
   Consecutive repeats of the same few words are collapsed into a single window before the shuffle.

Exact duplicates of at least ``min_words`` are removed in full, and near-duplicates at least in part.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from karyoflow.llm.arrays import (
    list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    struct_array,
)
from karyoflow.llm.chaining import (
    Match,
    align,
    find_collinear_chains,
    merge_diagonal_runs,
)
from karyoflow.llm.passages import (
    SeedOccurrences,
    PassageSearch,
    may_share_passage,
    word_codes,
)
from karyoflow.llm.rows import shuffle_partitions
from karyoflow.llm.seeds import find_shared_runs, word_hashes
from karyoflow.llm.texts import NOT_SPACE, chunk_slices, clean_text
from karyoflow.operators.sizing import LookupTable
from karyoflow.operators.tasks import flat_map_rows
from karyoflow.session import temporary_settings
from karyoflow.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)

PASSAGES_SCHEMA = "array<struct<start: long, end: long, n_words: long, source_id: long, source_word: long, identity: double>>"
_CHAIN_SCHEMA = (
    "id long, source_id long, first int, last int, source_first int, source_last int,"
    " matches array<array<int>>, is_late boolean"
)
_RESULT_SCHEMA = f"id long, n_passages long, removed_words long, passages {PASSAGES_SCHEMA}, text string"
_CELL_KEYS = ["source_id", "tile", "low", "high"]
_ENCODED_SCHEMA = (
    "places array<struct<source_id: long, source_at: int, n_blocks: int, id: long, at: int, n_seeds: int,"
    " is_doubt: boolean, block: long, n_words: long>>, codes binary"
)
_WINDOW_SCHEMA = (
    "source_id long, source_at int, id long, at int, n_seeds int, is_doubt boolean,"
    " tile long, low long, high long, stretch binary"
)
_MATCHED_RUN_SCHEMA = "id long, run array<long>"
# Seeds are grouped by the tile (fixed-size word range) of their first occurrence. A tile fits in one integer bitmask.
_TILE_SIZE = 62
# A tile's occurrences are split into blocks of about this size and compared two blocks at a time.
_HOLDERS_PER_BLOCK = 8192
# Each wave shuffles roughly the size of the input texts, with a minimum so that small inputs need only one wave.
_PASS_BYTES_PER_WORD = 6
_LEAST_WAVE_BYTES = 256 * 1024 * 1024
_WINDOWS_PER_BATCH = 4096
_DOCUMENTS_PER_BATCH = 256
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Salt heavily duplicated sources to limit skew, with about this many chains per salt bucket.
_CHAINS_PER_FETCH = 256


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. Returns one row per input
    row: its id, ``n_passages``, ``removed_words``, ``passages`` (each with its code point offsets in the
    original text, its source id and its starting word index in the source) and the remaining text.

    Null texts become empty strings. Rows with a null id are neither deduplicated nor used as sources.
    Duplicates within a text or between rows with the same id are retained. Texts of any length are
    searched in full, and an empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), clean_text(text_col).alias("text")
    )
    changed = _compute_changed_texts(texts, search)
    zero = lit(0).cast("long")
    unchanged = texts.join(
        LookupTable(changed.select("id").distinct()).side, "id", "left_anti"
    )
    unchanged = unchanged.select(
        "id", zero, zero, array().cast(PASSAGES_SCHEMA), "text"
    )
    return changed.union(unchanged).toDF(
        id_col, "n_passages", "removed_words", "passages", text_col
    )


def _compute_changed_texts(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Materialize the results for documents that have chains, then free the much larger seed data."""
    spark = texts.sparkSession
    texts = texts.where(col("id").isNotNull())
    path = scratch_path(spark, "cut")
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        min_matching_words = search.min_words - search.most_edits(search.min_words)
        runs = materialize(
            find_shared_runs(texts, search.seed_words, min_matching_words)
        )
        chains = materialize(
            _map_runs(
                _repartition_by_id(runs),
                partial(_find_candidate_chains, search=search),
                _CHAIN_SCHEMA,
            )
        )
        deduped = materialize(_remove_chain_passages(chains, texts, search))

        runs_with_removed = _repartition_by_id(runs).join(
            deduped.select("id", "removed").hint("merge"), "id", "left"
        )
        unresolved = materialize(
            _map_runs(
                runs_with_removed, partial(_doubts, search=search), _MATCHED_RUN_SCHEMA
            )
        )
        resolved = _repartition_by_id(
            _find_alternate_sources(unresolved, runs, texts, search)
        ).groupBy("id")
        resolved = resolved.agg(collect_list("run").alias("runs"))
        late_chains = materialize(
            _map_runs(
                resolved, partial(_build_resolved_chains, search=search), _CHAIN_SCHEMA
            )
        )
        if not late_chains.isEmpty():
            late_ids = LookupTable(late_chains.select("id").distinct())
            updated = _remove_chain_passages(
                chains.join(late_ids.side, "id", "left_semi").union(late_chains),
                texts,
                search,
            )
            deduped = deduped.join(late_ids.side, "id", "left_anti").union(updated)
        deduped.drop("removed").write.parquet(path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(path)


def _repartition_by_id(df: DataFrame) -> DataFrame:
    """Repartition by id with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df), "id")


def _map_runs(
    documents: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Like `flat_map_rows`, but convert the large ``runs`` column via NumPy instead of one Arrow scalar at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _DOCUMENTS_PER_BATCH
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            runs = chunk["runs"].flatten().flatten().to_numpy().reshape(-1, 4)
            runs = np.split(
                runs, np.cumsum(chunk["runs"].value_lengths().to_numpy())[:-1]
            )
            rows = zip(chunk.drop_columns(["runs"]).to_pylist(), runs, strict=True)
            results = [
                result
                for row, row_runs in rows
                for result in func({**row, "runs": row_runs.tolist()})
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return documents.mapInArrow(map_batches, schema)


def _find_candidate_chains(document: dict, search: PassageSearch) -> Iterator[dict]:
    """Yield a document's chains that are likely duplicate passages, each with its alignment windows.

    A window covers the surrounding cluster of seeds from the same source, up to any higher-scoring chain, plus padding.
    Chains inside a higher-scoring chain's passages are not aligned, and consecutive repeats of a run do not start
    new chains. Anything skipped here and not removed is reconsidered by `_doubts`.
    """
    clusters, latest_by_source = [], {}
    for pos, source_id, source_pos, n_seeds in sorted(
        run for run in document["runs"] if run[1] != document["id"]
    ):
        length, cluster = n_seeds + search.seed_words - 1, latest_by_source.get(
            source_id
        )
        if not cluster or pos > cluster["end"] + 2 * search.max_gap:
            cluster = latest_by_source[source_id] = {
                "source_id": source_id,
                "start": pos,
                "end": pos,
                "runs": [],
            }
            clusters.append(cluster)
        cluster["end"] = max(cluster["end"], pos + length)
        if not cluster["runs"] or cluster["runs"][-1][1:] != (source_pos, length):
            cluster["runs"].append((pos, source_pos, length))

    # Break ties by hash so that the windows of equal-scoring chains shrink by repeated halving.
    ranked = sorted(
        (
            -score,
            hash(chain[0]),
            cluster["source_id"],
            cluster["start"],
            cluster["end"],
            chain,
        )
        for cluster in clusters
        if cluster["end"] - cluster["start"] >= search.min_words
        for score, chain in find_collinear_chains(
            merge_diagonal_runs(cluster["runs"], search.seed_words), search.gap_cost
        )
    )
    n_words = max((cluster["end"] for cluster in clusters), default=0)
    boundaries = [0, n_words]
    covered = np.zeros(n_words, bool)
    for *_, source_id, cluster_start, cluster_end, chain in ranked:
        if all(covered[match.start : match.end].all() for match in chain):
            continue
        for start, end in _find_dense_spans(chain, search):
            covered[start:end] = True
        head, tail = chain[0], chain[-1]
        before = (
            head.start
            - max(cluster_start, boundaries[bisect_right(boundaries, head.start) - 1])
            + search.reach
        )
        after = (
            min(cluster_end, boundaries[bisect_left(boundaries, tail.end)])
            - tail.end
            + search.reach
        )
        for match in chain:
            insort(boundaries, match.start)
            insort(boundaries, match.end)
        yield {
            "id": document["id"],
            "source_id": source_id,
            "is_late": False,
            **_pad_chain(chain, before, after),
        }


def _pad_chain(chain: list[Match], before: int, after: int) -> dict:
    start = max(chain[0].start - before, 0)
    source_start = max(chain[0].source_start - before, 0)
    return {
        "first": start,
        "last": chain[-1].end + after,
        "source_first": source_start,
        "source_last": chain[-1].source_end + after,
        "matches": [match.moved(-start, -source_start)[:4] for match in chain],
    }


def _find_dense_spans(
    chain: list[Match], search: PassageSearch
) -> Iterator[tuple[int, int]]:
    """Yield a chain's spans of at least ``min_words`` whose gaps are too short to contain another passage."""
    start = chain[0].start
    for match, next_match in zip_longest(chain, chain[1:]):
        if next_match:
            gap = next_match.start - match.end
            source_gap = next_match.source_start - match.source_end
            if gap < search.min_words and abs(gap - source_gap) <= search.max_gap:
                continue
        if match.end - start >= search.min_words:
            yield start, match.end
        start = next_match and next_match.start


def _mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true values in a mask."""
    return _mask_boundaries(mask.tobytes()).reshape(-1, 2).tolist()


def _mask_boundaries(mask: bytes) -> np.ndarray:
    padded = np.frombuffer(b"\0" + mask + b"\0", bool)
    return np.flatnonzero(padded[1:] != padded[:-1])


def _doubts(document: dict, search: PassageSearch) -> Iterator[dict]:
    """Yield unresolved runs: seeds shared with an earlier document whose words were not all removed.

    Short runs are skipped as long as any passage containing them must also contain a seed from a yielded run.
    Nothing is skipped near a removed span or inside a possible exact duplicate, where every word matters.
    """
    runs = [run for run in document["runs"] if run[1] != document["id"]]
    k = search.seed_words
    if not document["removed"] and sum(run[3] for run in runs) < search.least_seeds[0]:
        return
    n_words = max((pos + n_seeds for pos, _, _, n_seeds in runs), default=0) + k
    removed, required = np.zeros((2, n_words), bool)
    for start, end in document["removed"] or []:
        removed[start:end] = required[
            max(start - search.min_words, 0) : end + search.min_words
        ] = True
    removed_bytes = removed.tobytes()
    shared_mask = bytearray(n_words)
    unresolved = []
    skipped = []
    for pos, source_id, source_pos, n_seeds in runs:
        shared_mask[pos : pos + n_seeds] = b"\1" * n_seeds
        word_span = slice(pos, pos + n_seeds + k - 1)
        if 1 not in removed_bytes[word_span]:
            unresolved.append((n_seeds, pos, source_id, source_pos))
        elif 0 in removed_bytes[word_span]:
            remaining_cumsum = counts_to_offsets(~removed[word_span])
            spans = _mask_to_spans(remaining_cumsum[k:] > remaining_cumsum[:n_seeds])
            unresolved += [
                (end - start, pos + start, source_id, source_pos + start)
                for start, end in spans
            ]
    for exact_candidate in re.finditer(
        b"\1{%d,}" % (search.min_words - k + 1), shared_mask
    ):
        required[exact_candidate.start() : exact_candidate.end()] = True
    for n_seeds, pos, source_id, source_pos in sorted(unresolved):
        if not required[pos]:
            nearby = slice(
                bisect_left(skipped, pos - search.reach),
                bisect_left(skipped, pos + n_seeds + search.reach),
            )
            if not _has_enough_seeds(
                merged := sorted([*skipped[nearby], *range(pos, pos + n_seeds)]), search
            ):
                skipped[nearby] = merged
                continue
        yield {"id": document["id"], "run": [pos, source_id, source_pos, n_seeds]}


def _has_enough_seeds(seeds: list[int], search: PassageSearch) -> bool:
    """Return whether the seeds at these sorted positions are dense enough to support a passage on their own."""
    min_seeds = search.least_seeds
    return len(seeds) >= min_seeds[0] and any(
        (length := seeds[last] - seeds[first] + search.seed_words) < len(min_seeds)
        and last - first + 1 >= min_seeds[length]
        for first in range(len(seeds))
        for last in range(first + min_seeds[0] - 1, len(seeds))
    )


def _find_alternate_sources(
    unresolved: DataFrame, runs: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Match each unresolved ``run`` to earlier documents that share a passage around it."""
    tile_keys = ["source_id", "tile"]
    occurrence_keys = ["source_id", "source_at", "n_blocks", "id", "at", "n_seeds"]
    unresolved = _split_runs_by_tile(unresolved, is_doubt=True)
    candidates = _split_runs_by_tile(
        runs.select("id", explode("runs").alias("run")), False
    )
    target_tiles = LookupTable(
        unresolved.groupBy(*tile_keys).agg(
            bit_or("seeds").alias("wanted"), F.max("id").alias("last_id")
        )
    )
    candidates = target_tiles.join(candidates, tile_keys, spread_by=["id"]).where(
        "(seeds & wanted) != 0 AND id < last_id"
    )
    occurrences = materialize(
        unresolved.union(candidates.select(*unresolved.columns)).drop("seeds")
    )
    counts = LookupTable(
        occurrences.groupBy(*tile_keys).agg(
            count_distinct("id", "at").alias("n_holders")
        )
    )
    doc_occurrences = (
        counts.join(occurrences, tile_keys, spread_by=["id"], count_col="n_holders")
        .withColumn("n_blocks", ceil(col("n_holders") / _HOLDERS_PER_BLOCK).cast("int"))
        .repartition("id")
        .groupBy(*occurrence_keys)
        .agg(F.max("is_doubt").alias("is_doubt"))
        .withColumn("block", pmod(xxhash64("id"), "n_blocks"))
    )
    doc_occurrences = LookupTable(
        doc_occurrences.groupBy("id").agg(collect_list(struct("*")).alias("places"))
    )
    candidate_texts = texts.join(doc_occurrences.side, "id").select("places", "text")
    encoded, metrics = materialize_with_metrics(
        candidate_texts.mapInArrow(
            partial(_encode_texts, search=search), _ENCODED_SCHEMA
        ),
        n_code_bytes=F.sum(octet_length("codes")),
        sent=F.sum(
            expr(
                "aggregate(places, 0L, (total, place) -> total + 2 * place.n_words * place.n_blocks)"
            )
        ),
    )

    wave_bytes = max(
        _PASS_BYTES_PER_WORD * (metrics["n_code_bytes"] or 0) // 2, _LEAST_WAVE_BYTES
    )
    n_waves = (metrics["sent"] or 0) // wave_bytes + 1
    path = scratch_path(texts.sparkSession, "found")
    for wave in range(n_waves):
        windows = encoded.mapInArrow(
            partial(_extract_windows, search=search, wave=wave, n_waves=n_waves),
            _WINDOW_SCHEMA,
        )
        cells = windows.repartition(
            shuffle_partitions(texts), *_CELL_KEYS
        ).sortWithinPartitions(*_CELL_KEYS)
        cells.mapInArrow(
            partial(_match_within_cells, search=search), _MATCHED_RUN_SCHEMA
        ).write.mode("append").parquet(path)
    return texts.sparkSession.read.schema(_MATCHED_RUN_SCHEMA).parquet(path)


def _split_runs_by_tile(runs: DataFrame, is_doubt: bool) -> DataFrame:
    """Split each ``run`` at the tile boundaries of its first occurrence and add a ``seeds`` bitmask."""
    pos, source_id, source_pos, n_seeds = (col("run")[field] for field in range(4))
    tiles = sequence(
        floor(source_pos / _TILE_SIZE), floor((source_pos + n_seeds - 1) / _TILE_SIZE)
    )
    start = greatest(source_pos, col("tile") * _TILE_SIZE)
    end = least(source_pos + n_seeds, (col("tile") + 1) * _TILE_SIZE)
    segment_cols = {
        "at": pos + start - source_pos,
        "source_at": start,
        "n_seeds": end - start,
    }
    segments = runs.withColumn("tile", explode(tiles)).select(
        "id",
        source_id.alias("source_id"),
        "tile",
        *(value.cast("int").alias(name) for name, value in segment_cols.items()),
    )
    seed_mask = expr(f"shiftleft(shiftleft(1L, n_seeds) - 1, source_at % {_TILE_SIZE})")
    return segments.withColumns({"seeds": seed_mask, "is_doubt": lit(is_doubt)})


def _encode_texts(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Encode each text as word ``codes`` and collapse consecutive repeats in its ``places``."""
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        hashes, offsets = word_hashes(chunk["text"])
        codes = [
            text_codes.tobytes()
            for text_codes in np.split(word_codes(hashes), offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "places": _collapse_repeated_runs(chunk["places"], search),
                "codes": pa.array(codes, pa.binary()),
            }
        )


def _collapse_repeated_runs(
    places: pa.ListArray, search: PassageSearch
) -> pa.ListArray:
    """Collapse consecutive repeats of a run into the first, with a window of ``n_words`` covering them all."""
    flat = places.flatten()
    rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    fields = {
        name: flat.field(name).to_numpy(zero_copy_only=False)
        for name in flat.type.names
    }
    keys = [
        *(fields[name] for name in ("is_doubt", "n_seeds", "source_at", "source_id")),
        rows,
    ]
    order = np.lexsort([fields["at"], *keys])
    is_nonadjacent = np.diff(fields["at"][order], prepend=0) != fields["n_seeds"][order]
    starts = np.flatnonzero(
        np.any([is_nonadjacent, *(run_starts(key[order]) for key in keys)], axis=0)
    )
    first_idx = order[starts]
    n_seeds = np.add.reduceat(fields["n_seeds"][order], starts, dtype=np.int64)
    fields = {name: values[first_idx] for name, values in fields.items()}
    collapsed = struct_array(
        **fields, n_words=n_seeds + search.seed_words - 1 + 2 * search.reach
    )
    return list_array(
        np.searchsorted(rows[first_idx], np.arange(len(places) + 1)), collapsed
    )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearch, wave: int, n_waves: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per occurrence and cell in this wave, with the window (``stretch``) that `SeedOccurrences` needs.

    A cell is a pair of blocks, ``low`` and ``high``, of a tile's occurrences to compare with each other.
    """
    padding = bytes(2 * search.reach)
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["codes"])
    ):
        texts = [padding + codes + padding for codes in chunk["codes"].to_pylist()]
        occurrences = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
        source_ids, source_pos, pos, n_seeds, n_words, blocks, n_blocks = (
            occurrences[name].to_numpy().astype(np.int64)
            for name in (
                "source_id",
                "source_at",
                "at",
                "n_seeds",
                "n_words",
                "block",
                "n_blocks",
            )
        )
        rows = np.repeat(
            np.arange(len(chunk)), chunk["places"].value_lengths().to_numpy()
        )
        # If rows share an id but differ in text, an occurrence or its trailing repeats may belong to the other row.
        excess = np.maximum(
            pos + n_words - np.array([len(text) // 2 for text in texts])[rows], 0
        )
        n_words -= (excess + n_seeds - 1) // n_seeds * n_seeds
        starts, ends = 2 * pos, 2 * (pos + n_words)
        n_cells = n_blocks * (n_words >= search.seed_words + 2 * search.reach)
        idx, other_block = segment_ids(counts_to_offsets(n_cells)), concat_ranges(
            np.zeros_like(n_cells), n_cells
        )
        tile = source_pos[idx] // _TILE_SIZE
        low = np.minimum(blocks[idx], other_block)
        high = np.maximum(blocks[idx], other_block)
        cell_hashes = mix64(source_ids[idx])
        for values in (tile, low, high):
            cell_hashes = mix64(cell_hashes ^ values.astype(np.uint64))
        wave_cells = np.flatnonzero(cell_hashes % np.uint64(n_waves) == wave)
        for offset in range(0, len(wave_cells), _WINDOWS_PER_BATCH):
            cells = wave_cells[offset : offset + _WINDOWS_PER_BATCH]
            spans = zip(
                *(values[idx[cells]].tolist() for values in (rows, starts, ends)),
                strict=True,
            )
            windows = pa.array(
                [texts[row][start:end] for row, start, end in spans], pa.binary()
            )
            selected = occurrences.drop_columns(["block", "n_blocks", "n_words"]).take(
                idx[cells]
            )
            extra_cols = {
                "tile": tile[cells],
                "low": low[cells],
                "high": high[cells],
                "stretch": windows,
            }
            yield pa.record_batch(
                {name: selected[name] for name in selected.column_names} | extra_cols
            )


def _match_within_cells(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the runs shared within each cell. Input must be sorted by cell; only one cell is buffered at a time."""
    for _, cell in groupby(
        (row for batch in batches for row in _iter_flat_rows(batch)),
        itemgetter(*_CELL_KEYS),
    ):
        if may_share_passage(rows := list(cell), search) and (
            matched_runs := list(SeedOccurrences(rows, search).sources())
        ):
            yield pa.RecordBatch.from_pylist(matched_runs)


def _iter_flat_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over rows as dicts, converting column by column. The batch must have no nulls or nested columns."""
    names = batch.column_names
    columns = [
        column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
    ]
    return (
        dict(zip(names, values, strict=True)) for values in zip(*columns, strict=True)
    )


def _build_resolved_chains(document: dict, search: PassageSearch) -> Iterator[dict]:
    """Yield chains covering all of a document's previously unresolved runs for which a source was found."""
    runs_by_source, seen = defaultdict(list), set()
    for pos, source_id, source_pos, n_seeds in sorted(document["runs"]):
        if (pos, n_seeds) not in seen:
            seen.add((pos, n_seeds))
            runs_by_source[source_id].append(
                (pos, source_pos, n_seeds + search.seed_words - 1)
            )
    for source_id, runs in runs_by_source.items():
        for _, chain in find_collinear_chains(
            merge_diagonal_runs(runs, 0), search.gap_cost
        ):
            padded_chain = _pad_chain(chain, search.reach, search.reach)
            yield {
                "id": document["id"],
                "source_id": source_id,
                "is_late": True,
                **padded_chain,
            }


def _remove_chain_passages(
    chains: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Deduplicate each document that has chains, returning its result and the ``removed`` word spans."""
    chains_by_doc = (
        _fetch_sources(chains, texts)
        .groupBy("id")
        .agg(collect_list(struct("*")).alias("chains"))
    )
    candidate_texts = texts.join(
        LookupTable(chains.select("id").distinct()).side, "id", "left_semi"
    )
    schema = f"{_RESULT_SCHEMA}, removed array<array<int>>"
    return flat_map_rows(
        candidate_texts.join(chains_by_doc, "id"),
        partial(_remove_document_passages, search=search),
        schema,
    )


def _fetch_sources(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``source_words``, the words in each chain's source window."""

    def attach_source_words(source: dict) -> Iterator[dict]:
        words = _split_words(source["text"])
        for chain in source["chains"]:
            yield {
                **chain,
                "source_words": b" ".join(
                    words[chain["source_first"] : chain["source_last"]]
                ),
            }

    sources = LookupTable(
        chains.groupBy("source_id").agg(
            ceil(count("*") / _CHAINS_PER_FETCH).alias("n_fetches")
        )
    )
    salted_groups = chains.join(sources.side, "source_id").groupBy(
        "source_id", pmod(xxhash64("id"), "n_fetches")
    )
    salted_groups = salted_groups.agg(
        collect_list(struct(*chains.columns)).alias("chains")
    )
    source_texts = texts.withColumnRenamed("id", "source_id").join(
        sources.side, "source_id", "left_semi"
    )
    chains_with_text = salted_groups.join(source_texts, "source_id").select(
        "text", "chains"
    )
    return flat_map_rows(
        chains_with_text, attach_source_words, f"{_CHAIN_SCHEMA}, source_words binary"
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _word_boundaries(text: str) -> tuple[list[int], list[int]]:
    """Return word start and end offsets in code points, with the text length appended to the starts."""
    boundaries = _mask_boundaries(
        text.encode("ascii", "replace").translate(NOT_SPACE)
    ).tolist()
    return [*boundaries[::2], len(text)], boundaries[1::2]


def _align_passages(
    target: list,
    source: list,
    chain: list[Match],
    removed: np.ndarray,
    search: PassageSearch,
) -> Iterator[Match]:
    """Yield the passages aligned along a chain, then those around any match not yet fully marked ``removed``."""
    yield from filter(search.holds, align(target, source, chain, search.max_gap))
    for match in chain:
        if not removed[match.start : match.end].all() and (
            passage := search.around(target, source, match)
        ):
            yield passage


def _remove_document_passages(document: dict, search: PassageSearch) -> Iterator[dict]:
    """Align a document's chains, longest first, and remove the verified passages from its text."""
    text = document["text"]
    words = _split_words(document["text"])
    removed, passages = np.zeros(len(words), bool), []

    # Sort late chains last so they can only add to what the initial chains remove.
    def chain_sort_key(chain: dict) -> tuple:
        length = chain["matches"][-1][1] - chain["matches"][0][0]
        return (
            chain["is_late"],
            -length,
            chain["source_id"],
            chain["first"],
            chain["matches"],
        )

    for chain in sorted(document["chains"], key=chain_sort_key):
        matches = [Match(*match) for match in chain["matches"]]
        window = slice(chain["first"], chain["last"])
        target = words[window]
        source = chain["source_words"].split()
        window_removed = removed[window]
        # If rows share an id but differ in text, a chain may belong to the other row.
        in_bounds = matches[-1].end <= len(target) and matches[-1].source_end <= len(
            source
        )
        if not in_bounds or window_removed.all():
            continue
        for passage in _align_passages(target, source, matches, window_removed, search):
            if not window_removed[passage.start : passage.end].all():
                window_removed[passage.start : passage.end] = True
                origin = (
                    chain["source_id"],
                    chain["source_first"] + passage.source_start,
                    passage.identity,
                )
                passages.append(
                    (window.start + passage.start, window.start + passage.end, origin)
                )

    (starts, ends), removed_spans = _word_boundaries(
        text if passages else ""
    ), _mask_to_spans(removed)
    boundaries = [
        0,
        *(starts[word_idx] for span in removed_spans for word_idx in span),
        len(text),
    ]
    yield {
        "id": document["id"],
        "n_passages": len(passages),
        "removed_words": int(removed.sum()),
        "passages": [
            (starts[start], ends[end - 1], end - start, *origin)
            for start, end, origin in sorted(passages)
        ],
        "text": "".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ),
        "removed": removed_spans,
    }
