import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from karyoflow.llm import queries
from karyoflow.llm.fitting import minimize
from karyoflow.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    isotonic_fit,
)
from karyoflow.llm.statistics import STATISTICS, document_statistics
from karyoflow.llm.toxicity import fit_toxicity_model
from tests.llm.support import generate_words, table, generate_text

LABELS = "doc_id long, quality int, toxic int"
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (None, "no id"),
    *[(902, generate_text("twice", 90))] * 2,
]
EDGE_CASE_LABELS = [
    (900, 0, 0),
    (901, None, None),
    (None, 1, 1),
    (902, 0, 1),
    (902, 1, 0),
    (5000, 1, 1),
]


def evaluate_held_out_predictions(spark, stored_dir, scores_df, label_col):
    rows = scores_df.join(
        queries.read_corpus_table(spark, stored_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )
    return [
        row.predicted == row[label_col]
        for row in rows
        if row.held_out and row[label_col] is not None
    ]


def test_quality_is_accurate_on_held_out_labels(spark, stored_dir):
    assert (
        np.mean(
            evaluate_held_out_predictions(
                spark, stored_dir, queries.quality_scores(spark, stored_dir), "quality"
            )
        )
        >= 0.97
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, stored_dir):
    assert (
        np.mean(
            evaluate_held_out_predictions(
                spark, stored_dir, queries.toxicity_scores(spark, stored_dir), "toxic"
            )
        )
        >= 0.94
    )


def test_training_labels_exclude_held_out_documents(spark, stored_dir):
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 5
        for row in queries.training_labels(spark, stored_dir).collect()
    )


def test_quality_filter_handles_edge_cases(spark):
    # Every third text is deliberately corrupted for the test.
    text_builders = [
        " ".join,
        "### ".join,
        " ".join,
        " ".join,
        lambda words: " ".join(words[:2] * 40),
        " ".join,
    ]
    rows = [
        (n, text_builders[n % 6](generate_words(n, 40 + 13 * (n % 23))))
        for n in range(300)
    ]
    labels = [(n, int(n % 3 != 1), 0) for n in range(200)]
    docs_df = table(
        spark, [*rows, *EDGE_CASE_DOCS, (903, "### ".join(generate_words(0, 50_000)))]
    )
    filtered_df = drop_low_quality(
        docs_df,
        fit_quality_model(
            docs_df, table(spark, [*labels, *labels, *EDGE_CASE_LABELS], LABELS)
        ),
        0.3,
    )
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} - {None} == {
        n for n in range(300) if n % 3 != 1
    } | {902}


def test_document_statistics_match_hand_computed_values():
    stats = document_statistics(pa.array(["Go go go.\nGo go go.\n#1", "", " \n"]))
    actual = dict(zip(STATISTICS, stats[0], strict=True))
    expected = {
        "share_upper_case": 2 / 22,
        "share_symbols": 1 / 22,
        "share_repeated_words": 3 / 7,
    }
    expected |= {
        "share_repeated_lines": 1 / 3,
        "share_open_lines": 1 / 3,
        "log_words": np.log(8),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected
    ) and not stats[1:].any()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, 0)(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    knots, rates = isotonic_fit(
        np.arange(4.0), np.array([4, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    assert knots.tolist() == [0, 1.75, 3] and rates.tolist() == [0, 0.5, 1]


def test_minimize_solves_a_linear_system():
    matrix = np.array([[30.0, 1], [1, 0.2]])
    target = np.array([1.0, 2])
    solution = minimize(
        lambda x: (x @ matrix @ x / 2 - target @ x, matrix @ x - target),
        np.zeros(2),
        50,
        1e-12,
    )
    assert solution == pytest.approx(np.linalg.solve(matrix, target))


def test_locates_toxic_sentences_from_document_labels(spark):
    # The insults are made up for the test.
    def generate_document(doc_id, n_sentences):
        sentences = [
            generate_text(f"{doc_id} {k}", 7) + "." for k in range(n_sentences)
        ]
        toxic_sentence = None
        if doc_id % 4 == 0:
            toxic_sentence = f"{generate_text(doc_id, 3)} {('Grubnik', 'snarfle')[doc_id % 8 // 4]}, {generate_text(-doc_id - 1, 3)}!"
            sentences.insert(
                random.Random(doc_id).randint(0, n_sentences), toxic_sentence
            )
        return " ".join(sentences), toxic_sentence

    docs_by_id = {
        n: generate_document(n, 5000 if n >= 298 else 1 + n % 9) for n in range(300)
    }
    docs_df = table(
        spark, [*((n, text) for n, (text, _) in docs_by_id.items()), *EDGE_CASE_DOCS]
    )
    labels_df = table(
        spark,
        [
            *((n, 1, int(n % 4 == 0)) for n in range(200)),
            (299, 1, 0),
            *EDGE_CASE_LABELS,
        ],
        LABELS,
    )
    model = fit_toxicity_model(docs_df, labels_df)
    for doc_id, prediction in docs_df.select("doc_id", model.assess("text")).collect():
        text, toxic_sentence = docs_by_id.get(doc_id, ("", None))
        assert (prediction.score >= 0.5) == bool(
            toxic_sentence
        ) and 0 <= prediction.score <= 1
        assert [text[start:end] for start, end, _ in prediction.sentences] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_models_without_labels_or_documents(spark):
    empty_docs_df = table(spark, [])
    empty_labels_df = table(spark, [], LABELS)
    score_cols = fit_quality_model(empty_docs_df, empty_labels_df).score(
        "text"
    ), fit_toxicity_model(empty_docs_df, empty_labels_df).assess("text")
    assert empty_docs_df.select(*score_cols).collect() == []
    for quality, toxicity in table(spark, EDGE_CASE_DOCS).select(*score_cols).collect():
        assert quality == 0.5 and toxicity.score < 0.1 and not toxicity.sentences
