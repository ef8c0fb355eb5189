"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat

from karyoflow.llm.crf import LinearChainCrf
from karyoflow.llm.identifiers import find_identifiers
from karyoflow.llm.pii import SPANS_SCHEMA, find_personal_data, fit_pii_tagger, redact
from tests.llm.support import generate_words, table, generate_text

EXAMPLES_SCHEMA = f"text string, spans {SPANS_SCHEMA}"


def find_expected_identifiers(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def example(seed):
    rng = random.Random(seed)
    first, last = (word.capitalize() for word in generate_words(f"name {seed}", 2))
    ssn = f"{rng.randint(100, 999)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
    kind, title, value = rng.choice(
        [("name", "Dr. ", f"{first} {last}"), ("ssn", "", ssn), (None, "", first)]
    )
    prefix = f"{generate_text(f'head {seed}', rng.randint(0, 6))} {title}"
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return (
        f"{prefix}{value}{rng.choice(['', ','])} {generate_text(f'tail {seed}', rng.randint(0, 6))}",
        spans,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("word", [(None, 0, 4), None, ("name", 90, 99)]),
    ]
    return fit_pii_tagger(
        table(spark, [*map(example, range(400)), *edge_cases], EXAMPLES_SCHEMA)
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é01",
                "255",
                "256",
                "1.2.",
                "b.c",
                "4111111111111111",
                "555 0100",
            ]
        )
    )
)
def test_identifiers_match_reference_regexes(parts):
    assert find_identifiers("".join(parts)) == find_expected_identifiers("".join(parts))


def test_identifier_search_handles_long_repetitive_input():
    assert (
        find_identifiers(
            "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1 " + "@a.b " * 50_000
        )
        == []
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 9, 10, 15])
    crf = LinearChainCrf(rng.normal(size=(9, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, 15))
    expected = []
    for scores in np.split(crf.scores(features), offsets[1:-1]):
        path_scores = {
            path: sum(
                scores[pos, curr] + crf.transitions[prev, curr]
                for pos, (prev, curr) in enumerate(pairwise((0, *path)))
            )
            for path in product(range(3), repeat=len(scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert crf.decode(features, offsets).tolist() == expected


def test_tagger_finds_exact_spans_in_held_out_data(tagger):
    texts, expected = zip(*map(example, range(1000, 1500)), strict=True)
    assert (
        np.mean(
            [a == b for a, b in zip(tagger.tag(pa.array(texts)), expected, strict=True)]
        )
        >= 0.98
    )


def test_redacts_long_texts_and_edge_case_rows(spark, tagger):
    long_text = generate_text(1, 50_000)
    cases = {
        None: "",
        "": "",
        "😀 é see Dr. Abc Défg, at a.b@example.org or 10.0.0.1": "😀 é see Dr. [NAME], at [EMAIL] or [IP]",
        "call +1 123-45-6789 now": "call [PHONE] now",
        f"{long_text} 123-45-6789": f"{long_text} [SSN]",
    }
    docs_df = table(spark, [(None, text) for text in [*cases, *cases]])
    pii_df = docs_df.select("text", find_personal_data("text", tagger).alias("found"))
    assert (
        dict(
            pii_df.select(
                "text", redact("text", concat("found.matched", "found.tagged"))
            ).collect()
        )
        == cases
    )


def test_empty_tables(spark):
    untrained = fit_pii_tagger(table(spark, [], EXAMPLES_SCHEMA))
    assert untrained.tag(pa.array(["Dr. Abc Defg", ""])) == [[], []] and untrained.tag(
        pa.array([""])
    ) == [[]]
    assert (
        table(spark, []).select(find_personal_data("text", untrained)).collect() == []
    )
