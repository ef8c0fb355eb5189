"""Synthetic text generators and reference implementations for the corpus operator tests."""

import random
import re
from collections import Counter

from karyoflow.operators.sizing import create_local_dataframe

# Column names that the operators use internally and that may also appear in their inputs.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "row_key",
    "copies",
    "size",
    "content",
    "node",
    "score",
    "kept",
    "label",
    "key",
)


def generate_words(seed, n_words):
    """Return a list of random words, punctuated into sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    return [
        word + "." if index % 11 == 10 else word for index, word in enumerate(words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows):
    """Convert rows to a multiset for order-independent, null-safe comparison."""
    return Counter(map(tuple, rows))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def runs_python(frame):
    return bool(
        re.search(
            "Python|Arrow|Pandas", frame._jdf.queryExecution().executedPlan().toString()
        )
    )
