from collections import Counter

import pytest

import corpus_pipeline
from karyoflow.operators.sizing import create_local_dataframe
from karyoflow.storage.scratch import materialize
from tests.llm.support import generate_words, table, generate_text, split_words


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [
        (n, generate_text(n, 100 + n), ("web", "books", None)[n % 3]) for n in range(90)
    ]
    # Deliberately corrupted for the test.
    low_quality = [
        (n, "### ".join(generate_words(n, n)), "web") for n in range(100, 140)
    ] + [(140, None, None), (141, "", "web")]
    duplicates = [
        (200, clean[0][1], "web"),
        clean[1],
        (201, clean[2][1] + " more", "books"),
    ]
    docs_df = table(
        spark,
        clean + low_quality + duplicates,
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _, _ in clean[:60] + low_quality[10:]
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    filtered, exact_deduped, fuzzy_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*range(90), 200, 1, 201])
    assert exact_deduped == Counter([*range(90), 201]) and fuzzy_deduped == Counter(
        range(90)
    )

    word_counts = {doc_id: len(split_words(text)) for doc_id, text, _ in clean}
    assert sum(word_counts[doc_id] for doc_id in mixed.elements()) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.03
    )
    assert Counter(row.doc_id for row in encoded) == mixed and all(
        row.lossless for row in encoded
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2], ids=["empty", "all null"]
)
def test_empty_or_all_null_input_produces_no_tokens(spark, tmp_path, rows):
    table(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
