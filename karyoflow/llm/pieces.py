"""SentencePiece encoding with seeded BPE dropout, and decoding.

A BPE model keeps a priority queue of adjacent symbols that form a piece, and merges the best-ranked pair
first. With dropout (Provilkov, Emelianenko and Voita, "BPE-Dropout", 2020) each dequeued candidate may be
skipped, based on a hash of the seed, the document, its position and its piece. The same word is therefore
segmented differently across occurrences, but a rerun or a retried task produces the same ids.

No merge crosses two characters that are never adjacent in any piece, so a text splits into short runs with
independent queues. All runs in a chunk are processed in lockstep, vectorized with numpy.
"""

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from karyoflow.llm.arrays import (
    GOLDEN,
    IntegerMap,
    list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from karyoflow.llm.texts import chunk_slices, clean_text
from karyoflow.llm.vocabularies import vocabulary_path
from karyoflow.operators.tasks import extend_schema

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Vectorized merging is quadratic in the run length, so longer runs each use their own heap.
LONGEST_SHARED_RUN = 48

# A queue entry packs a piece's rank into the high 32 bits and its position into the low 32 bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_ENTRY = 2**62


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback.

    No normalization is applied, since it is not reversible. The model file is read once, on the
    driver; the tables take a few megabytes and are serialized with the tasks.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        model = SentencePieceProcessor(model_file=vocabulary_path(path, DEFAULT_MODEL))
        self.size = model.get_piece_size()
        self.prefix = " " * model.normalize("a").startswith(SPACE_MARK)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in normal_ids
        }
        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)], pa.binary()
        )

        # The id `self.size` is a sentinel for "no piece". It has no rank and never merges.
        self.ranks = np.full(self.size + 1, _NO_ENTRY)
        scores = np.array([model.get_score(piece) for piece in normal_ids])
        self.ranks[normal_ids] = (
            np.unique(-scores, return_inverse=True)[1] << _POSITION_BITS
        )
        char_ids = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self.letters = np.full(max(char_ids) + 2, self.size, np.int32)
        self.letters[list(char_ids)] = list(char_ids.values())
        merges, neighbors = {}, {}
        for text, piece in ids.items():
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merges[self.pair(ids[text[:split]], ids[text[split:]])] = piece
                if (left := text[split - 1]) in ids and (right := text[split]) in ids:
                    neighbors[self.pair(ids[left], ids[right])] = ids.get(
                        left + right, self.size
                    )
        self.merges = IntegerMap(merges, self.size)
        # Maps each character pair that occurs within some piece to its own two-character piece, if any.
        self.neighbors = IntegerMap(neighbors, -1)

    def pair(self, left, right):
        """Pack two ids into one integer key."""
        return left * (self.size + 1) + right

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids, using its 64-bit key to select the merges to drop."""
        prefixed = [self.prefix + text if text else "" for text in texts]
        offsets = counts_to_offsets(
            np.fromiter(map(len, prefixed), np.int64, len(prefixed)) + 1
        )
        code_points = np.frombuffer(
            "\0".join(["", *prefixed, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = self.letters.take(code_points, mode="clip").astype(np.int64)
        symbols[offsets] = self.size

        positions = concat_ranges(
            np.zeros(len(texts), np.int64), np.diff(offsets)
        ).astype(np.uint64)
        queue = _MergeQueue(
            self,
            symbols,
            keys.view(np.uint64)[segment_ids(offsets)] + positions * GOLDEN,
            dropout,
        )
        queue.work_off()
        symbols[offsets] = -1
        remaining = np.flatnonzero(symbols >= 0)
        return self._with_byte_fallback(
            symbols[remaining],
            code_points[remaining],
            np.searchsorted(remaining, offsets),
        )

    def _with_byte_fallback(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        unknown = np.flatnonzero(ids == self.size)
        utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
        widths = np.ones(len(ids), np.int64)
        widths[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], side="right"
        )
        starts = counts_to_offsets(widths)
        ids = np.repeat(ids.astype(np.int32), widths)
        ids[concat_ranges(starts[unknown], widths[unknown])] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return list_array(starts[offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        pieces = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        ).fill_null(b"")
        piece_lists = list_array(
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pieces
        )
        joined = pc.binary_join(piece_lists, b"").to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in joined
            ],
            pa.string(),
        )


class _MergeQueue:
    """A chunk's symbols as a doubly linked list, each with its candidate merge with the next symbol."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skip_below = np.uint64(round(dropout * 2**32))
        positions = np.arange(len(symbols))
        self.previous = positions - 1
        self.next = positions + 1
        self.candidates = np.append(
            model.neighbors[model.pair(symbols[:-1], symbols[1:])], -1
        )
        run_ends = np.flatnonzero(self.candidates < 0)
        self.candidates[run_ends] = model.size
        self.entries = model.ranks[self.candidates] + positions
        # The first and the last position of each run.
        self.runs = np.column_stack([run_ends[:-1] + 1, run_ends[1:]])

    def work_off(self) -> None:
        """Merge until no candidate is left. A symbol that was merged into its left neighbor becomes -1."""
        lengths = self.runs[:, 1] - self.runs[:, 0]
        self._step_together(self.runs[(lengths > 0) & (lengths < LONGEST_SHARED_RUN)])
        self._step_by_heaps(self.runs[lengths >= LONGEST_SHARED_RUN])

    def _step_together(self, runs: np.ndarray) -> None:
        while len(runs):
            best = np.minimum.reduceat(self.entries, runs.ravel())[::2]
            active = np.flatnonzero(best < _NO_ENTRY)
            runs = runs.take(active, axis=0)
            self._take(best[active] & _POSITION_MASK)

    def _step_by_heaps(self, runs: np.ndarray) -> None:
        heaps = {
            run: sorted(self.entries[first:last].tolist())
            for run, (first, last) in enumerate(runs.tolist())
        }
        run_ends = runs[:, 1].copy()
        while heaps:
            best = []
            for run, heap in list(heaps.items()):
                while heap and self.entries[heap[0] & _POSITION_MASK] != heap[0]:
                    heapq.heappop(heap)
                if heap and heap[0] < _NO_ENTRY:
                    best.append(heapq.heappop(heap) & _POSITION_MASK)
                else:
                    del heaps[run]
            updated = self._take(np.array(best, np.int64))
            updated = updated[self.entries[updated] < _NO_ENTRY]
            for run, entry in zip(
                run_ends.searchsorted(updated).tolist(),
                self.entries[updated].tolist(),
                strict=True,
            ):
                heapq.heappush(heaps[run], entry)

    def _take(self, at: np.ndarray) -> np.ndarray:
        """Dequeue one candidate per run, merge or drop it, and return the positions whose candidates were updated."""
        self.entries[at] = _NO_ENTRY
        if self.skip_below:
            hashes = mix64(
                self.keys[at] + self.candidates[at].view(np.uint64)
            ) >> np.uint64(32)
            at = at[np.flatnonzero(hashes >= self.skip_below)]
        removed = self.next[at]
        successors = self.next[removed]
        self.symbols[at] = self.candidates[at]
        self.symbols[removed], self.entries[removed] = -1, _NO_ENTRY
        self.next[at], self.previous[successors] = successors, at

        left = np.concatenate([self.previous[at], at])
        right = np.concatenate([at, successors])
        pieces = self.model.merges[
            self.model.pair(self.symbols[left], self.symbols[right])
        ]
        self.candidates[left], self.entries[left] = (
            pieces,
            self.model.ranks[pieces] + left,
        )
        return left


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts without a shuffle. With a ``dropout`` of 0 the ids match SentencePiece's own output.

    Returns one row per input row, with its id, ``ids``, ``n_pieces`` and ``lossless``, which is true if
    decoding the ids reproduces the text. A literal U+2581 is encoded as bytes to distinguish it from a space.

    Null and empty texts produce no ids. Segmentation depends only on ``seed``, id and text, so duplicate
    rows get the same ids; a null id is treated like any other key. An empty DataFrame produces no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
                ids = model.encode(
                    chunk["text"].to_pylist(), chunk["key"].to_numpy(), dropout
                )
                n_pieces = ids.value_lengths().cast(pa.int64())
                lossless = pc.equal(model.decode(ids), chunk["text"])
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "ids": ids,
                        "n_pieces": n_pieces,
                        "lossless": lossless,
                    }
                )

    dropout_key = xxhash64(lit(seed), id_col)
    input_df = docs.select(
        col(id_col).alias("id"),
        dropout_key.alias("key"),
        clean_text(text_col).alias("text"),
    )
    schema = extend_schema(
        input_df, ["id"], "ids array<int>, n_pieces long, lossless boolean"
    )
    return input_df.mapInArrow(encode_batches, schema).withColumnRenamed("id", id_col)


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array column of piece ids to text.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and byte pieces
    that are not valid UTF-8 decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return arrow_udf(decode, "string")(ids)
