"""Toxicity classification by multiple-instance learning: learn sentence scores from document labels.

Each sentence is scored by a logistic model over its words, and a document is toxic if any sentence is
(noisy-OR; Maron and Lozano-Perez, "A Framework for Multiple-Instance Learning", 1998). A single toxic
sentence therefore flags a document of any length, and training must infer which sentence it is.

Words and their stems are first counted across all labelled documents. Those most overrepresented in toxic
documents become the model's features (cues), reducing each document to a few indices for training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, size, try_divide, xxhash64

from karyoflow.llm.arrays import (
    IntegerMap,
    distinct_per_segment,
    list_array,
    counts_to_offsets,
    segment_ids,
    run_starts,
    struct_array,
)
from karyoflow.llm.fitting import bounded_sample, minimize
from karyoflow.llm.labels import labelled_texts
from karyoflow.llm.texts import (
    ALPHANUMERIC,
    SPACES,
    TextChunk,
    byte_class,
    chunk_slices,
    clean_text,
    make_text_udf,
)
from karyoflow.storage.scratch import materialize, materialize_with_metrics

# Stems are word prefixes of these lengths in bytes.
STEM_BYTES = (5, 7)
# Prior log odds that a sentence without cues is toxic, and that a document without toxic sentences is toxic.
_SENTENCE_PRIOR, _LEAK_PRIOR = -8.0, -4.0
# Minimum log-likelihood ratio for a cue. Among a million benign words, many reach lower values by chance.
_MIN_EVIDENCE = 4.0
_STOP = byte_class(b".!?")
_SPACE = byte_class(SPACES)
_LINE_FEED = byte_class(b"\n")
_KEY_SHIFT = np.uint64(20)


class _Sentences:
    """The sentences that contain words in a chunk of texts, with 44-bit hash keys for each word and its stems.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by whitespace. Case is ignored.
    """

    def __init__(self, texts: pa.Array):
        self.chunk = chunk = TextChunk(pc.utf8_lower(texts))
        words = chunk.words(ALPHANUMERIC)
        word_hashes = chunk.hashes(words.starts, words.ends)
        lengths = words.ends - words.starts
        stem_hashes = [
            np.where(
                lengths < n, word_hashes, ~chunk.hashes(words.starts, words.starts + n)
            )
            for n in STEM_BYTES
        ]
        keys = np.column_stack([word_hashes, *stem_hashes]) >> _KEY_SHIFT
        self.keys = keys.ravel().view(np.int64)
        self.key_offsets = keys.shape[1] * words.offsets

        breaks = np.flatnonzero(
            chunk.mask(_LINE_FEED)
            | (np.roll(chunk.mask(_STOP), 1) & chunk.mask(_SPACE))
        )
        words_before = np.searchsorted(words.starts, breaks)
        has_words = run_starts(words_before) & (words_before > 0)
        self.first_words = np.append(0, words_before[has_words])[:-1]
        self.starts = words.starts[self.first_words]
        self.ends = breaks[has_words]
        self.offsets = np.searchsorted(self.starts, chunk.offsets)

    def cues(self, cue_index: IntegerMap) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs as two parallel arrays."""
        cue_ids = cue_index[self.keys]
        positions = np.flatnonzero(cue_ids >= 0)
        sentence_ids = (
            np.searchsorted(
                self.first_words, positions // (1 + len(STEM_BYTES)), side="right"
            )
            - 1
        )
        return np.divmod(np.unique(sentence_ids << 32 | cue_ids[positions]), 2**32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, small enough (a few kilobytes) to serialize in task closures."""

    cues: IntegerMap
    weights: np.ndarray
    sentence_bias: float
    leak_bias: float

    def assess(self, text: Column | str, min_sentence_score: float = 0.2) -> Column:
        """Return a struct with the document's ``score``, from 0 to 1, and its toxic ``sentences``.

        Sentences scoring at least ``min_sentence_score`` are listed with their code point offsets (end
        exclusive). A null or empty text has no sentences and the minimum score. Duplicate rows get equal results.
        """

        def score_chunk(texts: pa.Array) -> pa.StructArray:
            sentences = _Sentences(texts)
            sentence_ids, cue_ids = sentences.cues(self.cues)
            logits = self.sentence_bias + np.bincount(
                sentence_ids, self.weights[cue_ids], len(sentences.starts)
            )
            hazards = _hazard(logits)
            doc_hazards = _hazard(self.leak_bias) + np.bincount(
                segment_ids(sentences.offsets), hazards, len(texts)
            )
            scores = -np.expm1(-hazards)
            toxic_idx = np.flatnonzero(scores >= min_sentence_score)
            _, starts, ends = sentences.chunk.locate(
                sentences.starts[toxic_idx], sentences.ends[toxic_idx]
            )
            spans = struct_array(start=starts, end=ends, score=scores[toxic_idx])
            spans_by_doc = list_array(
                np.searchsorted(toxic_idx, sentences.offsets), spans
            )
            return struct_array(score=-np.expm1(-doc_hazards), sentences=spans_by_doc)

        return_type = "score double, sentences array<struct<start: long, end: long, score: double>>"
        return make_text_udf(score_chunk, return_type)(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_cues: int = 4096,
    max_documents: int = 100_000,
    max_cue_uses: int = 2_000_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks 0 or 1. See `labelled_texts` for which are included.

    Up to ``n_cues`` features are selected from all examples. Their weights are fitted on a random sample of at most
    ``max_documents`` documents with at most ``max_cue_uses`` cue occurrences in total. Weights are non-negative, so
    benign words cannot offset toxic ones. Duplicate examples count once. Without toxic examples, every score is low.
    """
    examples = labelled_texts(docs, labels, label_col, id_col, text_col)
    examples = materialize(
        examples.select(clean_text("text").alias("text"), "label").distinct()
    )
    cues = _select_cues(examples, n_cues)
    cue_index = IntegerMap({cue.key: idx for idx, cue in enumerate(cues)}, -1)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_ids, cue_ids = sentences.cues(cue_index)
        offsets = np.searchsorted(sentence_ids, sentences.offsets)
        sentence_pos = sentence_ids - sentences.offsets[segment_ids(offsets)]
        return struct_array(
            n_sentences=np.diff(sentences.offsets),
            sentence=list_array(offsets, sentence_pos),
            cue=list_array(offsets, cue_ids),
        )

    bag = make_text_udf(
        extract_features, "n_sentences long, sentence array<int>, cue array<int>"
    )("text")
    bags = examples.select(
        xxhash64("text", "label").alias("lot"), "label", bag.alias("bag")
    )
    bags = materialize(bags.select("lot", "label", "bag.*"))
    sample = bounded_sample(bags, col("lot"), max_documents, size("cue"), max_cue_uses)
    return ToxicityModel(
        cue_index,
        *_fit_noisy_or(sample, np.array([cue.excess for cue in cues]), penalty),
    )


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)``. Hazards are additive under a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_hazard(logits))


def _select_cues(examples: DataFrame, n_cues: int) -> list[Row]:
    """Return the keys most associated with toxicity by log-likelihood ratio, each with its excess risk."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                chunks = (_Sentences(texts[rows]) for rows in chunk_slices(texts))
                keys = [
                    distinct_per_segment(chunk.keys, chunk.key_offsets)[0]
                    for chunk in chunks
                ]
                keys, counts = np.unique(
                    np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True
                )
                yield pa.record_batch(
                    {"key": keys, "n": counts, "n_toxic": counts * label}
                )

    n, n_toxic = col("n"), col("n_toxic")
    counts = examples.mapInArrow(
        count_doc_frequencies, "key long, n long, n_toxic long"
    ).groupBy("key")
    counts = counts.agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
    counts, metrics = materialize_with_metrics(
        counts, usual=try_divide(F.sum(n_toxic), F.sum(n))
    )
    base_rate, rate = metrics["usual"], n_toxic / n
    if base_rate in (None, 0, 1):
        return []
    llr = n_toxic * log(rate / base_rate) + coalesce(
        (n - n_toxic) * log((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    excess_risk = (n_toxic - n * base_rate) / (n + 2) / (1 - base_rate)
    cues = counts.filter((rate > base_rate) & (llr >= _MIN_EVIDENCE)).orderBy(
        llr.desc(), "key"
    )
    return cues.select("key", excess_risk.alias("excess")).take(n_cues)


def _fit_noisy_or(
    bags: pa.Table, excess_risk: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit by maximum likelihood with an L1 penalty. Weights are parameterized as squares to keep them non-negative."""
    is_toxic = bags["label"].to_numpy() == 1
    cue_offsets = counts_to_offsets(pc.list_value_length(bags["cue"]).to_numpy())
    cue_ids, sentence_pos = (
        pc.list_flatten(bags[name]).to_numpy().astype(np.int64)
        for name in ("cue", "sentence")
    )
    is_sentence_start = run_starts(segment_ids(cue_offsets) << 32 | sentence_pos)
    sentence_ids = np.cumsum(is_sentence_start) - 1
    bag_ids = segment_ids(cue_offsets)[is_sentence_start]
    n_without_cues = bags["n_sentences"].to_numpy() - np.bincount(
        bag_ids, minlength=len(bags)
    )
    priors = np.array([_SENTENCE_PRIOR, _LEAK_PRIOR])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, (bias, leak), bias_deltas = (
            params[:-2],
            params[-2:],
            params[-2:] - priors,
        )
        logits = bias + np.bincount(
            sentence_ids, (sqrt_weights**2)[cue_ids], len(bag_ids)
        )
        hazards = (
            _hazard(leak)
            + n_without_cues * _hazard(bias)
            + np.bincount(bag_ids, _hazard(logits), len(bags))
        )
        probs = np.maximum(-np.expm1(-hazards), np.finfo(float).eps)
        loss = np.where(is_toxic, -np.log(probs), hazards).sum() + penalty * (
            sqrt_weights @ sqrt_weights + bias_deltas @ bias_deltas
        )
        grad_hazards = np.where(is_toxic, 1 - 1 / probs, 1)
        grad_logits = grad_hazards[bag_ids] * _sigmoid(logits)
        grad_sqrt_weights = (
            2
            * sqrt_weights
            * (
                np.bincount(cue_ids, grad_logits[sentence_ids], len(sqrt_weights))
                + penalty
            )
        )
        grad_biases = [
            grad_logits.sum() + grad_hazards @ n_without_cues * _sigmoid(bias),
            grad_hazards.sum() * _sigmoid(leak),
        ]
        return loss, np.append(
            grad_sqrt_weights, grad_biases + 2 * penalty * bias_deltas
        )

    initial_weights = np.log(excess_risk / (1 - excess_risk)) - _SENTENCE_PRIOR
    params = minimize(
        objective,
        np.append(np.sqrt(np.maximum(initial_weights, 1)), priors),
        max_steps=200,
    )
    return params[:-2] ** 2, *params[-2:].tolist()
