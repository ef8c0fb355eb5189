"""Vectorized text processing on executors: pack texts into one byte array so NumPy handles all words at once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from karyoflow.llm.arrays import GOLDEN, mix64, counts_to_offsets, concat_ranges
from karyoflow.llm.rows import text_or_empty

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
_PADDING = b"\n" * 8
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(byte in members for byte in range(256))


SPACES = b" \t\n\v\f\r"
DIGITS = b"0123456789"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
NON_ASCII = bytes(range(128, 256))
LETTERS = UPPER_CASE + UPPER_CASE.lower() + NON_ASCII
NOT_SPACE = byte_class(bytes(byte for byte in range(256) if byte not in SPACES))
ALPHANUMERIC = byte_class(LETTERS + DIGITS)
_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices that split a text column into chunks of about ``chunk_bytes``."""
    chunk_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1)).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a chunk of non-null texts to one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[rows])).cast(arrow_type)
            for rows in chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(clean_text(text))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a `TextChunk`. Text i has the ranges at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextChunk:
    """A buffer of UTF-8 texts, each followed by a line feed. Text i starts at byte ``offsets[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([*encoded, _PADDING])
        self.bytes = joined.lower() if lower_case else joined
        self.offsets = counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.bytes.translate(class_table), bool)

    def words(self, class_table: bytes = NOT_SPACE) -> WordSpans:
        """Tokenize into maximal runs of bytes in a `byte_class`, which must not include the line feed."""
        boundaries = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        return range_hashes(self.bytes, starts, ends)

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert each byte range to a text index and start and end code point offsets within that text."""
        continuations = np.flatnonzero(self.mask(_CONTINUATION))
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        text_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self.offsets[rows], starts, ends)
        )
        return rows, starts - text_starts, ends - text_starts


def range_hashes(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Reads are eight bytes wide, so seven bytes must follow each range."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip"))
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        counts = (lengths[long_ranges] - 1) // 8
        offsets = concat_ranges(np.ones_like(counts), counts) * 8
        range_idx = np.repeat(long_ranges, counts)
        blocks = mix64(
            uint64_view[starts[range_idx] + offsets]
            & _LOW_BYTES.take(lengths[range_idx] - offsets, mode="clip")
        )
        hashes[long_ranges] += np.add.reduceat(
            mix64(blocks + offsets.view(np.uint64)), counts_to_offsets(counts)[:-1]
        )
    return hashes + lengths.view(np.uint64)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams, with per-text offsets.

    A text with fewer than ``n`` words produces one hash of all its words. A text with no words produces none.
    """
    counts = np.diff(offsets)
    padded_starts = offsets[:-1] + (n - 1) * np.arange(len(counts))
    padded = np.zeros(len(hashes) + (n - 1) * (len(counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, counts)] = hashes
    rolling = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        rolling *= GOLDEN
        rolling += padded[shift : shift + len(rolling)]
    ngram_counts = np.maximum(counts - n + 1, counts > 0)
    return mix64(
        rolling[concat_ranges(padded_starts, ngram_counts)]
    ), counts_to_offsets(ngram_counts)
