"""Language-agnostic document-level statistics used as features for quality scoring."""

import numpy as np
import pyarrow as pa

from karyoflow.llm.arrays import distinct_per_segment, segment_ids, segment_sums
from karyoflow.llm.texts import (
    DIGITS,
    LETTERS,
    SPACES,
    UPPER_CASE,
    TextChunk,
    byte_class,
    ngram_hashes,
)

_PROSE_MARKS = b".,;:?'\"()-"
_BYTE_KINDS = {
    "upper_case": byte_class(UPPER_CASE),
    "digits": byte_class(DIGITS),
    "prose_marks": byte_class(_PROSE_MARKS),
    "symbols": byte_class(
        bytes(set(range(256)) - set(LETTERS + DIGITS + SPACES + _PROSE_MARKS))
    ),
}
_WITHIN_LINE = byte_class(bytes(set(range(256)) - set(b"\r\n")))
_SENTENCE_END = byte_class(b'.!?"')
_SHORT_WORD = 3

STATISTICS = (
    *(f"share_{kind}" for kind in _BYTE_KINDS),
    "log_words",
    "log_word_length",
    "share_short_words",
    "share_repeated_words",
    "share_doubled_words",
    "share_repeated_trigrams",
    "log_line_length",
    "share_repeated_lines",
    "share_bytes_in_repeated_lines",
    "share_open_lines",
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per `STATISTICS` entry. Texts with no words get zeros."""
    chunk = TextChunk(texts)
    words = chunk.words()
    lines = chunk.words(_WITHIN_LINE)
    n_bytes = np.diff(chunk.offsets) - 1
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_lengths = words.ends - words.starts
    line_lengths = lines.ends - lines.starts

    hashes = chunk.hashes(words.starts, words.ends)
    repeats_previous_word = np.zeros(len(hashes) + 1, bool)
    repeats_previous_word[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous_word[words.offsets] = False

    line_keys = chunk.hashes(lines.starts, lines.ends) + segment_ids(
        lines.offsets
    ).astype(np.uint64)
    is_duplicate_line = np.ones(len(line_keys), bool)
    is_duplicate_line[np.unique(line_keys, return_index=True)[1]] = False

    def count_bytes(char_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(chunk.mask(char_class)), chunk.offsets)
        )

    columns = [
        *(
            _safe_ratio(count_bytes(char_class), n_bytes)
            for char_class in _BYTE_KINDS.values()
        ),
        np.log1p(n_words),
        np.log1p(_safe_ratio(segment_sums(word_lengths, words.offsets), n_words)),
        _safe_ratio(segment_sums(word_lengths <= _SHORT_WORD, words.offsets), n_words),
        _duplicate_fraction(hashes, words.offsets),
        _safe_ratio(segment_sums(repeats_previous_word, words.offsets), n_words),
        _duplicate_fraction(*ngram_hashes(hashes, words.offsets, 3)),
        np.log1p(_safe_ratio(n_words, n_lines)),
        _safe_ratio(segment_sums(is_duplicate_line, lines.offsets), n_lines),
        _safe_ratio(
            segment_sums(is_duplicate_line * line_lengths, lines.offsets), n_bytes
        ),
        _safe_ratio(
            segment_sums(~chunk.mask(_SENTENCE_END)[lines.ends - 1], lines.offsets),
            n_lines,
        ),
    ]
    return np.column_stack(columns) * (n_words > 0)[:, None]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_values = np.diff(offsets)
    return _safe_ratio(
        n_values - np.diff(distinct_per_segment(values, offsets)[1]), n_values
    )
