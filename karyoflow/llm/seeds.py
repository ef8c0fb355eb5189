"""Find all word k-mers (seeds) shared between documents and map each to its first occurrence in the corpus.

There is one seed per word, so seeds are shuffled as packed arrays rather than as individual rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from karyoflow.llm.arrays import list_array, mix64, segment_ids, run_starts
from karyoflow.llm.rows import shuffle_partitions
from karyoflow.llm.texts import TextChunk, chunk_slices, ngram_hashes

_SEED_DTYPE = np.dtype([("seed", "<u4"), ("id", "<i8"), ("at", "<i4")])
_SHARED_SEED_DTYPE = np.dtype(
    [("id", "<i8"), ("at", "<i4"), ("source_id", "<i8"), ("offset", "<i4")]
)
_PACKED_SCHEMA = "bucket long, records binary"
_TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and each text's offset into those hashes."""
    chunk = TextChunk(texts, lower_case=True)
    words = chunk.words()
    return chunk.hashes(words.starts, words.ends), words.offsets


def find_shared_runs(texts: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """For each ``id``, return the ``runs`` of seeds shared with another text of at least ``min_words`` words.

    Each run is ``[position, source id, source position, seed count]``, where the source is the lowest id
    containing those seeds (possibly the document itself). Seeds are compared by hash, so there may be a
    few false positives but no false negatives.
    """
    n_partitions = shuffle_partitions(texts)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(4 * n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET)
    # Each seed bucket emits a row per id bucket, so only one of the two counts scales with the shuffle partitions.
    n_id_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _TEXT_BYTES_PER_BUCKET,
    )

    def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], _TEXT_BYTES_PER_BUCKET)
        ):
            chunks = [
                _extract_seeds(part[rows], seed_words, min_words)
                for rows in chunk_slices(part["text"])
            ]
            records, keys = map(np.concatenate, zip(*chunks, strict=True))
            yield from _pack_buckets(records, keys, n_buckets).to_batches()

    by_seed = (
        texts.mapInArrow(pack_seeds, _PACKED_SCHEMA)
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
    )
    shared = by_seed.applyInArrow(
        lambda bucket: _find_shared_seeds(bucket, n_id_buckets), _PACKED_SCHEMA
    )
    by_document = shared.repartition(n_partitions, "bucket").groupBy("bucket")
    return by_document.applyInArrow(
        _merge_seed_runs, "id long, runs array<array<long>>"
    )


def _extract_seeds(
    chunk: pa.RecordBatch, seed_words: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed records and bucket keys. Records hold the low 32 bits of each hash; keys are the high 32 bits."""
    words, word_offsets = word_hashes(chunk["text"])
    hashes, offsets = ngram_hashes(words, word_offsets, seed_words)
    rows = segment_ids(offsets)
    indices = np.flatnonzero((np.diff(word_offsets) >= min_words)[rows])
    rows, hashes = rows[indices], hashes[indices]
    return _build_records(
        _SEED_DTYPE, hashes, chunk["id"].to_numpy()[rows], indices - offsets[rows]
    ), hashes >> np.uint64(32)


def _find_shared_seeds(bucket: pa.Table, n_buckets: int) -> pa.Table:
    seeds = _unpack(bucket, _SEED_DTYPE)
    order = _radix_argsort(seeds["seed"])
    is_start = run_starts(seeds["seed"][order])
    seeds = seeds.take(order[~(is_start & np.roll(is_start, -1))])
    is_start = run_starts(seeds["seed"])
    starts = np.flatnonzero(is_start)
    group = np.cumsum(is_start) - 1
    ids = seeds["id"]
    pos = seeds["at"]
    min_ids, max_ids = (
        ufunc.reduceat(ids, starts)[group] for ufunc in (np.minimum, np.maximum)
    )
    source_pos = np.minimum.reduceat(
        np.where(ids == min_ids, pos, np.iinfo(np.int32).max), starts
    )[group]
    indices = np.flatnonzero(min_ids != max_ids)
    shared = _build_records(
        _SHARED_SEED_DTYPE, ids, pos, min_ids, source_pos - pos
    ).take(indices[_radix_argsort(ids[indices])])
    return _pack_buckets(shared, mix64(shared["id"]), n_buckets)


def _merge_seed_runs(bucket: pa.Table) -> pa.Table:
    shared = _unpack(bucket, _SHARED_SEED_DTYPE)
    shared = shared.take(
        _radix_argsort(*(shared[name] for name in ("at", "offset", "source_id", "id")))
    )
    ids, pos, source_ids, offsets = (shared[name] for name in _SHARED_SEED_DTYPE.names)
    is_start = (
        run_starts(ids)
        | run_starts(source_ids)
        | run_starts(offsets)
        | (np.diff(pos, prepend=0) > 1)
    )
    ids = ids[is_start]
    starts = pos[is_start]
    ends = pos[np.roll(is_start, -1)] + 1
    runs = np.column_stack(
        [starts, source_ids[is_start], starts + offsets[is_start], ends - starts]
    )
    runs = list_array(4 * np.arange(len(runs) + 1), runs.ravel())
    doc_starts = np.flatnonzero(run_starts(ids))
    return pa.table(
        {
            "id": ids[doc_starts],
            "runs": list_array(np.append(doc_starts, len(ids)), runs),
        }
    )


def _radix_argsort(*keys: np.ndarray) -> np.ndarray:
    """Argsort integer keys like `np.lexsort`, using 16-bit digits that NumPy can radix sort in linear time."""
    digits = []
    for key in filter(len, keys):
        zero_based = (key.astype(np.int64) - key.min()).view(np.uint64)
        shifts = range(0, int(zero_based.max()).bit_length(), 16)
        digits += [
            (zero_based >> np.uint64(shift)).astype(np.uint16) for shift in shifts
        ]
    return np.lexsort(digits) if digits else np.arange(len(keys[0]))


def _build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _pack_buckets(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> pa.Table:
    """Pack records into one row per bucket, byte-transposed for better compression."""
    buckets = (keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    starts = np.flatnonzero(run_starts(buckets))
    # Make a contiguous copy first; otherwise NumPy serializes the transposed array one byte at a time.
    packed = pa.array(
        [part.T.copy().tobytes() for part in np.split(matrix, starts)[1:]], pa.binary()
    )
    return pa.table({"bucket": buckets[starts].astype(np.int64), "records": packed})


def _unpack(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    parts = [
        np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1)
        for part in bucket["records"].to_pylist()
    ]
    return np.hstack(parts).T.ravel().view(dtype)
