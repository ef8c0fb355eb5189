import math
import random
from collections import Counter

import pytest

from karyoflow.llm.mixing import mix_sources, plan_mix
from tests.llm.support import to_multiset, runs_python, table, split_words

SCHEMA = "doc_id long, text string, source string"
OPTIONS = {"budget": 1.5, "max_repeats": 2}


def make_corpus():
    rng = random.Random(1)
    sources = (
        ["big"] * 300
        + ["B"] * 40
        + ["é"] * 90
        + [""] * 150
        + [None] * 60
        + ["small"] * 5
    )
    rows = [
        (n, "w " * rng.choice([7, 7, 7, rng.randint(0, 80)]), name)
        for n, name in enumerate(sources)
    ]
    return [
        *rows,
        (900, None, "big"),
        (901, "", "silent"),
        (902, "long " * 3000, "big"),
    ]


def compute_redistributed_targets(sizes, weights):
    targets, budget, uncapped_sources = (
        {},
        OPTIONS["budget"] * sum(sizes.values()),
        {s for s in sizes if weights[s]},
    )
    while uncapped_sources:
        total_weight = sum(weights[name] for name in uncapped_sources)
        targets |= {
            name: min(budget * weights[name] / total_weight, 2 * sizes[name])
            for name in uncapped_sources
        }
        capped_sources = {
            name for name in uncapped_sources if targets[name] == 2 * sizes[name]
        }
        if not capped_sources:
            break
        budget, uncapped_sources = (
            budget - sum(targets[name] for name in capped_sources),
            uncapped_sources - capped_sources,
        )
    return targets


@pytest.mark.parametrize("weights", [(3, 1, 2), {"big": 1, None: 5, "é": 0.1}])
def test_source_sizes_are_within_one_document_of_targets(spark, weights):
    rows, sizes = make_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = {
        s: weights.get(s, 0) if isinstance(weights, dict) else weights[n % 3]
        for n, s in enumerate(sorted_sources)
    }
    targets = compute_redistributed_targets(sizes, source_weights)

    plan = {
        row.doc_id: row
        for row in plan_mix(table(spark, rows, SCHEMA), weights, **OPTIONS).collect()
    }
    assert len(plan) == len(rows)
    for name, size in sizes.items():
        source_rows, target = [
            plan[doc_id] for doc_id, _, source in rows if source == name
        ], targets.get(name, 0)
        sampling_rate = target / size if size else 0
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for max_size in {row.size for row in source_rows}:
            copy_counts = [row.copies for row in source_rows if row.size <= max_size]
            assert abs(sum(copy_counts) - sampling_rate * len(copy_counts)) < 1.000001


def test_mix_matches_plan_regardless_of_partitioning(spark, configure):
    rows = [
        *make_corpus(),
        *[(903, "again", "small")] * 2,
        (None, "no id", "small"),
        (None, "none", "B"),
    ]
    docs_df = table(spark, rows, SCHEMA)
    plan_df = plan_mix(docs_df, (3, 1, 2), **OPTIONS)
    planned_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    mixed_df = mix_sources(docs_df.repartition(5), (3, 1, 2), **OPTIONS)
    actual = mixed_df.collect()
    assert (
        mixed_df.columns == docs_df.columns
        and not runs_python(mixed_df)
        and not runs_python(plan_df)
    )
    assert (
        Counter(row.doc_id for row in actual) == planned_counts
        and planned_counts[903] == 4
    )
    assert to_multiset(row[:3] for row in actual).keys() <= set(rows)


def test_empty_table_and_invalid_weights(spark):
    docs_df = table(spark, [], SCHEMA)
    assert mix_sources(docs_df, [1]).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs_df, {"a": -1})
