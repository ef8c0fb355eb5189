"""PII detection using pattern matching, plus a conditional random field (CRF) for context-dependent entities.

The CRF assigns a BIO (beginning, inside, outside) tag to each word in a line. Its features are the shapes
(``Xxxx``, ``999-99-9999``) of the word and its neighbors, plus the words themselves if they are frequent
in the training data, such as "Dr" or "Street". Entity types are inferred from the labelled table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from karyoflow.llm.arrays import IntegerMap, concat_ranges
from karyoflow.llm.crf import LinearChainCrf, fit_crf
from karyoflow.llm.fitting import bounded_sample
from karyoflow.llm.identifiers import find_identifiers
from karyoflow.llm.rows import text_or_empty
from karyoflow.llm.texts import (
    DIGITS,
    NON_ASCII,
    SPACES,
    UPPER_CASE,
    TextChunk,
    byte_class,
    clean_text,
    range_hashes,
    make_text_udf,
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_LOWER_CASE = UPPER_CASE.lower() + NON_ASCII
_SHAPE = bytes.maketrans(
    UPPER_CASE + _LOWER_CASE + DIGITS,
    b"X" * len(UPPER_CASE) + b"x" * len(_LOWER_CASE) + b"9" * len(DIGITS),
)
# Each character class gets one bit; the eighth bit covers all other non-whitespace bytes.
_GROUPS = (UPPER_CASE, _LOWER_CASE, DIGITS, b".", b",", b"-_/", b"\"'")
_GROUP_BIT = bytes(
    next(
        (1 << bit for bit, group in enumerate(_GROUPS) if byte in group),
        128 * (byte not in SPACES),
    )
    for byte in range(256)
)
# Leading and trailing punctuation to strip from words and spans.
_OPENING = byte_class(b"\"'")
_CLOSING = byte_class(b"\"'.,;:!?")
_LENGTH_BINS = np.array([2, 3, 4, 6, 9, 13, 18, 25])
_SHAPE_VIEW, _OUTLINE_VIEW, _SIZE_VIEW, _WORD_VIEW = range(4)
# Feature templates as (view, offset from the current word) pairs.
_TEMPLATES = (
    (_SHAPE_VIEW, 0),
    (_SIZE_VIEW, 0),
    *((_OUTLINE_VIEW, shift) for shift in (-1, 0, 1)),
    *((_WORD_VIEW, shift) for shift in (-2, -1, 0, 1, 2)),
)
_UNKNOWN, _BEYOND_LINE, _N_RESERVED = range(3)
_KEY_SHIFT = np.uint64(24)
# A Viterbi step costs the same regardless of the number of lines, so use larger chunks than elsewhere.
_CHUNK_BYTES = 1024 * 1024


class _LineFeatures:
    """Words grouped by line, each with four feature views (shape, outline, size, word) encoded as 40-bit keys."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.chunk = chunk = TextChunk(texts)
        words = chunk.words()
        line_ends = np.flatnonzero(np.frombuffer(chunk.bytes, np.uint8) == ord("\n"))
        self.offsets = np.unique(np.append(0, np.searchsorted(words.starts, line_ends)))

        is_closing = chunk.mask(_CLOSING)
        lengths = words.ends - words.starts
        self.starts = words.starts + (
            chunk.mask(_OPENING)[words.starts] & (lengths > 1)
        )
        self.ends = words.ends
        for _ in range(2):
            self.ends = self.ends - (
                is_closing[self.ends - 1] & (self.ends - self.starts > 1)
            )

        bits = np.frombuffer(chunk.bytes.translate(_GROUP_BIT), np.uint8)
        group_masks = np.bitwise_or.reduceat(bits, words.starts).astype(np.int64)
        self.views = (
            (
                range_hashes(chunk.bytes.translate(_SHAPE), self.starts, self.ends)
                >> _KEY_SHIFT
            ).view(np.int64),
            (group_masks << 8 | bits[words.starts]) << 8 | bits[words.ends - 1],
            group_masks << 8
            | np.searchsorted(_LENGTH_BINS, np.arange(32), "right").take(
                lengths, mode="clip"
            ),
            (
                range_hashes(chunk.bytes.lower(), self.starts, self.ends) >> _KEY_SHIFT
            ).view(np.int64),
        )


class _FeatureIndex:
    """Collision-free ids for feature keys seen at least ``min_count`` times. All other keys map to `_UNKNOWN`."""

    def __init__(self, lines: _LineFeatures, min_count: int):
        key_counts = (np.unique(view, return_counts=True) for view in lines.views)
        vocabs = [keys[counts >= min_count].tolist() for keys, counts in key_counts]
        self.numbers = [
            IntegerMap({key: n for n, key in enumerate(keys, _N_RESERVED)}, _UNKNOWN)
            for keys in vocabs
        ]
        *self.firsts, self.size = np.cumsum(
            [0, *(len(vocabs[view]) + _N_RESERVED for view, _ in _TEMPLATES)]
        ).tolist()

    def features(self, lines: _LineFeatures) -> np.ndarray:
        """Return a matrix of feature ids with one row per template and one column per word."""
        encoded_views = [
            vocab[view] for vocab, view in zip(self.numbers, lines.views, strict=True)
        ]
        lengths = np.diff(lines.offsets)
        features = np.empty((len(_TEMPLATES), len(lines.starts)), np.int64)
        for row, base_id, (view, shift) in zip(
            features, self.firsts, _TEMPLATES, strict=True
        ):
            np.add(np.roll(encoded_views[view], -shift), base_id, out=row)
            pad_lengths = np.minimum(lengths, abs(shift))
            pad_starts = (
                lines.offsets[:-1] if shift < 0 else lines.offsets[1:] - pad_lengths
            )
            row[concat_ranges(pad_starts, pad_lengths)] = base_id + _BEYOND_LINE
        return features


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF tagger. Label 0 is outside; ``2k + 1`` begins a span of kind k and ``2k + 2`` continues it.

    Across billions of non-PII words, some low-confidence false positives are inevitable. A span on the
    Viterbi path is therefore kept only if its log odds versus no span are at least ``min_margin`` per word.
    """

    kinds: list[str]
    index: _FeatureIndex
    crf: LinearChainCrf
    min_margin: float = 1.0

    def tag(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text, with offsets in code points."""
        lines = _LineFeatures(texts)
        features = self.index.features(lines)
        labels = self.crf.decode(features, lines.offsets)
        kind_ids = (labels - 1) // 2
        is_inside = np.append(
            labels == 2 * np.roll(kind_ids, 1) + 2, False
        ) & np.append(labels > 0, False)
        is_inside[lines.offsets] = False
        first = np.flatnonzero((labels > 0) & ~is_inside[:-1])
        last = np.flatnonzero((labels > 0) & ~is_inside[1:])
        is_confident = (
            self.crf.margins(features, labels, first, last) >= self.min_margin
        )
        first = first[is_confident]
        last = last[is_confident]

        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        rows, starts, ends = lines.chunk.locate(lines.starts[first], lines.ends[last])
        for row, kind_id, start, end in np.column_stack(
            [rows, kind_ids[first], starts, ends]
        ).tolist():
            spans[row].append((self.kinds[kind_id], start, end))
        return spans


def fit_pii_tagger(
    examples: DataFrame,
    *,
    text_col: str = "text",
    spans_col: str = "spans",
    max_examples: int = 20_000,
    max_bytes: int = 2_000_000,
    min_count: int = 4,
    penalty: float = 0.1,
    max_steps: int = 60,
) -> PiiTagger:
    """Train a tagger on texts annotated with spans (`SPANS_SCHEMA`, offsets in code points).

    Any word that overlaps a span is labelled as part of it. Training uses a random sample of at most
    ``max_examples`` rows and ``max_bytes`` of text. Null span arrays are treated as empty, and spans with
    a null field are ignored. A tagger trained without any spans detects none.
    """
    train_df = examples.select(
        clean_text(text_col).alias("text"),
        col(spans_col).cast(SPANS_SCHEMA).alias("spans"),
    )
    sample = bounded_sample(
        train_df,
        xxhash64("text", "spans"),
        max_examples,
        octet_length("text"),
        max_bytes,
    )
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(sample["spans"].to_pylist())
        for span in row_spans or []
        if span and None not in span.values()
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    lines = _LineFeatures(sample["text"])

    word_rows, starts, ends = lines.chunk.locate(lines.starts, lines.ends)
    labels = np.zeros(len(starts), np.int64)
    offsets = np.searchsorted(word_rows, np.arange(len(sample) + 1))
    for row, kind, start, end in spans:
        word_slice = slice(offsets[row], offsets[row + 1])
        overlapping = word_slice.start + np.flatnonzero(
            (starts[word_slice] < end) & (ends[word_slice] > start)
        )
        labels[overlapping] = 2 * kinds.index(kind) + 2
        labels[overlapping[:1]] -= 1

    index = _FeatureIndex(lines, min_count)
    shape = (index.size, 2 * len(kinds) + 1)
    return PiiTagger(
        kinds,
        index,
        fit_crf(
            index.features(lines), labels, lines.offsets, shape, penalty, max_steps
        ),
    )


def find_personal_data(text: Column | str, tagger: PiiTagger) -> Column:
    """Detect PII in the full text and return a struct of two `SPANS_SCHEMA` arrays.

    ``matched`` holds the spans from `find_identifiers`. ``tagged`` holds the tagger's spans, sorted by
    kind and start, excluding any that overlap a matched span. Offsets are in code points and
    end-exclusive. A null or empty text has no spans. The result depends only on the text, so duplicate
    rows get identical results.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        results = []
        for text, tagged in zip(texts.to_pylist(), tagger.tag(texts), strict=True):
            matched = find_identifiers(text)
            if matched and tagged:
                is_matched = np.zeros(len(text), bool)
                for _, start, end in matched:
                    is_matched[start:end] = True
                tagged = [
                    (kind, start, end)
                    for kind, start, end in tagged
                    if not is_matched[start:end].any()
                ]
            results.append((matched, sorted(tagged)))
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        return pa.array(
            results, pa.struct({"matched": spans_type, "tagged": spans_type})
        )

    return make_text_udf(
        detect_spans, f"matched {SPANS_SCHEMA}, tagged {SPANS_SCHEMA}", _CHUNK_BYTES
    )(text)


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span (`SPANS_SCHEMA`) with ``[KIND]``, merging overlaps and treating null inputs as empty."""
    full_text = text_or_empty(text)
    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span.start, span.end, span.kind))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(full_text, acc.end + 1, span.start - acc.end)
        with_placeholder = concat(
            acc.text, gap_text, lit("["), upper(span.kind), lit("]")
        )
        redacted = when(span.start >= acc.end, with_placeholder).otherwise(acc.text)
        return struct(redacted.alias("text"), greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr(full_text, acc.end + 1))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return coalesce(
        aggregate(sorted_spans, initial, redact_span, append_remainder), full_text
    )
