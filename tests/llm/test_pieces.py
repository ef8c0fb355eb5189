import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from karyoflow.llm import pieces
from karyoflow.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from karyoflow.llm.vocabularies import vocabulary_path
from tests.llm.support import table, generate_text

TEXTS = [
    "",
    " ",
    "  two  spaces\n\ttab ",
    "日本語 😀\0",
    "<s> <0x41>",
    "ab" * 700,
    " " * 200,
    generate_text(1, 3000),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(None, DEFAULT_MODEL))


def encode(model, texts, dropout, key=0):
    return model.encode(texts, np.full(len(texts), key), dropout)


def test_ids_match_sentencepiece_without_dropout(model, library):
    assert encode(model, TEXTS, 0).to_pylist() == library.encode(TEXTS)


@settings(deadline=None)
@given(
    texts=st.lists(st.text() | st.text("the ▁\n"), max_size=4),
    dropout=st.sampled_from([0, 0.1, 0.6, 1]),
)
def test_encode_decode_round_trip(model, texts, dropout):
    assert model.decode(encode(model, texts, dropout)).to_pylist() == texts


def test_dropout_varies_by_key_and_position_at_configured_rate(model, library):
    text = " ".join(["a"] * 20_000)
    first, second = (encode(model, [text], 0.25, key)[0].as_py() for key in (1, 2))
    assert first != second and library.decode(first) == text
    assert len(first) / 20_000 - 1 == pytest.approx(0.25, abs=0.01)
    assert len(encode(model, ["letters"], 1)[0]) == len(" letters")


def test_heap_and_batched_encoding_drop_same_merges(model, monkeypatch):
    batched_ids = encode(model, TEXTS, 0.3).to_pylist()
    monkeypatch.setattr(pieces, "LONGEST_SHARED_RUN", 1)
    assert [encode(model, [text], 0.3)[0].as_py() for text in TEXTS] == batched_ids


def test_dataframe_round_trip_with_edge_case_rows(spark, model):
    rows = [
        *enumerate(TEXTS),
        (20, None),
        (None, "no id"),
        *[(21, "said twice")] * 2,
        (22, generate_text(2, 80_000)),
    ]
    encoded_df = encode_pieces(table(spark, rows), model, dropout=0.2)
    actual = encoded_df.withColumn("text", decode_pieces("ids", model)).collect()
    assert (
        len(actual) == len(rows)
        and len({(row.doc_id, *row.ids) for row in actual}) == len(rows) - 1
    )
    for row in actual:
        assert (
            row.lossless
            and row.n_pieces == len(row.ids)
            and row.text == (dict(rows)[row.doc_id] or "")
        )
    assert encode_pieces(table(spark, []), model).collect() == []


def test_decode_ignores_null_invalid_and_control_ids(spark, model, library):
    rows = [
        (None,),
        ([1, None, -5, 10**6, *library.encode("ok"), 2],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = table(spark, rows, "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert sorted(text for (text,) in decoded_df.collect()) == ["", "ok", "�"]
