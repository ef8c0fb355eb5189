import hashlib
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from karyoflow.llm import exact_dedup, queries
from karyoflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    to_multiset,
    runs_python,
    table,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, " a\t\nb "),
    (3, "a\v\fb\r "),
    (4, "a\u00a0b"),
    (5, "A b"),
    (6, None),
    (7, ""),
    (8, "  "),
    (9, "twice"),
    (9, "twice"),
    (None, "twice"),
    (None, "alone"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " "),
    (12, LONG_TEXT + "x"),
    (13, "😀 😀"),
    (13, "same id, other text"),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


def test_edge_cases_match_reference_grouping(spark):
    actual_df = find_exact_duplicates(table(spark, EDGE_CASE_ROWS)).drop("row_key")
    assert to_multiset(actual_df.collect()) == to_multiset(
        expected_groups(EDGE_CASE_ROWS)
    )


def test_hot_key_is_salted_but_forms_one_group(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    rows = [
        (
            n,
            (
                "hot" + " " * (n % 7) + "text"
                if n % 3
                else f"{'same start ' * 9}{n % 500}"
            ),
        )
        for n in range(3000)
    ]
    assert to_multiset(
        find_exact_duplicates(table(spark, rows)).drop("row_key").collect()
    ) == to_multiset(expected_groups(rows))
    assert materialized_dfs[-1].agg(F.max("group_size")).first()[0] < 400
    assert not any(map(runs_python, materialized_dfs))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    rows = [(n, "x" * 100 + str(n % 5)) for n in range(400)]
    assert to_multiset(
        find_exact_duplicates(table(spark, rows)).drop("row_key").collect()
    ) == to_multiset(expected_groups(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[index] for index in (1, 3, 4, 7, 8, 11, 13, 14, 15, 16)]
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, stored_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{stored_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert to_multiset(queries.exact_dedup(spark, stored_dir).collect()) == to_multiset(
        expected
    )
