import random
from itertools import combinations

import pytest

from karyoflow.llm import near_dedup
from karyoflow.llm.graph import connected_components
from karyoflow.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from karyoflow.operators.sizing import BROADCAST_BYTES_KEY, create_local_dataframe
from tests.llm.support import (
    to_multiset,
    find_connected_components,
    generate_words,
    table,
    generate_text,
)


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_dedup(rows, config):
    shingle_sets = {
        doc_id: get_shingles(text, config.shingle_words) for doc_id, text in rows
    }
    threshold_pct = round(100 * config.threshold)
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    roots = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if 100 * len(x & y) >= threshold_pct * len(x | y)
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(words, n_edits, rng):
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def test_threshold_pairs_and_edge_cases_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    for seed in range(40):
        words = generate_words(seed, 102)
        texts += [" ".join(words), " ".join(words[: 87 - seed % 2])]
    texts += [
        generate_text("long", 30_000),
        generate_text("long", 30_000) + " end",
        generate_text("long", 20_000),
    ]
    rows = list(enumerate(texts))
    config = ChosenPathConfig(shingle_words=3, threshold=0.85)
    actual = find_near_duplicates(table(spark, rows), config).drop("row_key").collect()
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, config))


def test_large_cluster_matches_brute_force_with_bounded_block_size(spark, monkeypatch):
    rng = random.Random(2)
    words = generate_words("crowd", 150)
    max_block_sizes = []
    original_compare = near_dedup._compare

    def compare_spy(blocks_df, *args):
        max_block_sizes.append(
            blocks_df.groupBy("family", "block")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_compare(blocks_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    # Copies with three edits meet the similarity threshold only with the original, which is the last row.
    texts = [
        apply_random_edits(words, rng.choice([1, 1, 2, 3, 5]), rng) for _ in range(200)
    ]
    rows = list(enumerate([*texts, *[texts[0]] * 100, " ".join(words)]))
    config = ChosenPathConfig(block_size=16)
    actual = find_near_duplicates(table(spark, rows), config).drop("row_key").collect()
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, config))
    assert len(max_block_sizes) == 2 and max(max_block_sizes) < 64


def test_templated_documents_are_compared_with_template_but_not_each_other(
    spark, monkeypatch
):
    template = generate_text("template", 104)
    row_counts = []
    original_compare = near_dedup._compare

    def compare_spy(blocks_df, *args):
        row_counts.append(blocks_df.count())
        return original_compare(blocks_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    # Appending 25 words gives a Jaccard similarity of exactly 0.8 with the template; 26 falls below the threshold.
    rows = list(
        enumerate(
            [
                *(f"{template} {generate_text(n, 25 + n % 2)}" for n in range(300)),
                template,
            ]
        )
    )
    config = ChosenPathConfig(block_size=8)
    actual = find_near_duplicates(table(spark, rows), config).drop("row_key").collect()
    assert (
        to_multiset(actual) == to_multiset(brute_force_dedup(rows, config))
        and row_counts[1] < row_counts[0]
    )


def test_long_near_duplicates_are_compared_in_small_blocks(spark, monkeypatch):
    long_text = generate_text("long", 45_000)
    max_block_sizes = []
    original_compare = near_dedup._compare

    def compare_spy(blocks_df, *args):
        max_block_sizes.append(
            blocks_df.groupBy("family", "block")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_compare(blocks_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = [(n, f"{long_text} end{n}") for n in range(30)]
    actual = find_near_duplicates(
        table(spark, rows), ChosenPathConfig(block_size=32)
    ).collect()
    assert [row.component_id for row in actual] == [0] * 30 and max(
        max_block_sizes
    ) < 15


def test_large_cluster_matches_brute_force_with_broadcast_disabled(spark, configure):
    configure({BROADCAST_BYTES_KEY: "0"})
    rng = random.Random(4)
    words = generate_words("crowd", 150)
    texts = [
        apply_random_edits(words, rng.choice([0, 1, 2, 3]), rng) for _ in range(90)
    ]
    rows = list(enumerate(texts))
    config = ChosenPathConfig(block_size=16)
    actual = find_near_duplicates(table(spark, rows), config).drop("row_key").collect()
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, config))


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 200)
    docs_df = table(
        spark,
        [(1, text), (1, text), (2, text + " more"), (None, text), (3, None), (4, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        [(1,), (None,), (3,), (4,)]
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(threshold=1).n_trees
        == 1
        < ChosenPathConfig(recall=0.9).n_trees
        < ChosenPathConfig(recall=0.999).n_trees
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_connected_components_on_chain_and_star_graphs(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_KEY: broadcast_bytes})
    chain_nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (-1, 700),
        (700, -1),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, other long"), links_per_task=60
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
