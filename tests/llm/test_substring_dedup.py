import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter, GroupedData

from karyoflow.llm import passages, seeds, substring_dedup
from karyoflow.llm.chaining import Match, align, find_collinear_chains, edit_distance
from karyoflow.llm.passages import SeedOccurrences, PassageSearch
from karyoflow.llm.seeds import find_shared_runs
from karyoflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import generate_words, table, generate_text, split_words

PASSAGE = generate_words("passage", 50)
OTHER = generate_words("other", 160)
FUZZY_COPY = [
    *OTHER[:30],
    "changed",
    *OTHER[31:70],
    "two",
    "more",
    *OTHER[70:110],
    *OTHER[113:],
]


def around(seed, *parts):
    return " ".join(
        [
            *generate_words(f"before {seed}", 30 + seed),
            *sum(parts, []),
            *generate_words(f"after {seed}", 25),
        ]
    )


ROWS = [
    (0, " ".join(PASSAGE[:20] + generate_words("owner of a part", 60) + ["echo"] * 30)),
    (1, around(1, PASSAGE, generate_words("between", 40), OTHER)),
    (2, around(2, [word.replace("a", "A") for word in PASSAGE]).replace(" ", "\n\t")),
    (3, around(3, PASSAGE[:49])),
    (4, around(4, FUZZY_COPY)),
    (5, around(5, OTHER[:70], generate_words("own", 30), OTHER[70:])),
    (6, around(6, PASSAGE, generate_words("apart", 60), PASSAGE)),
    (7, around(7, ["echo"] * 90)),
    (8, around(8, ["echo"] * 70)),
    (9, None),
    (10, ""),
    (11, generate_text("long", 40_000)),
    (12, generate_text("long", 40_000)),
    (13, around(13, generate_words("own repeat", 60) * 2)),
    *[(14, generate_text("repeated row", 80))] * 2,
    (None, " ".join(PASSAGE)),
    *((n, f"a{n} {' '.join(PASSAGE)} z{n}") for n in range(100, 700)),
]


@pytest.fixture(scope="module")
def results(spark):
    rows = remove_repeated_passages(table(spark, ROWS)).collect()
    assert len(rows) == len(ROWS)
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize("doc_id", [0, 1, 3, 7, 9, 10, 11, 13, 14, None])
def test_preserves_first_occurrences_short_duplicates_and_edge_case_rows(
    results, doc_id
):
    assert results[doc_id][1:] == (0, 0, [], dict(ROWS)[doc_id] or "")


def test_removes_exact_duplicate_at_word_boundaries(results):
    (passage,) = results[2].passages
    assert split_words(dict(ROWS)[2][passage.start : passage.end].lower()) == PASSAGE
    assert (passage.source_id, passage.source_word, passage.identity) == (1, 31, 1.0)
    assert split_words(results[2].text) == split_words(around(2))


def test_near_duplicate_is_reported_as_single_passage(results):
    (passage,) = results[4].passages
    assert passage.identity == pytest.approx(1 - 6 / 160) and results[4].text == around(
        4
    )


def test_preserves_unique_text_between_duplicates(results):
    assert results[5].text == around(5, generate_words("own", 30))
    assert results[6].text == around(6, generate_words("apart", 60))


def test_removes_periodic_full_document_and_frequent_duplicates(results):
    assert results[8].text == around(8)
    assert (results[12].text, results[12].removed_words) == ("", 40_000)
    assert all(results[n].text == f"a{n} z{n}" for n in range(100, 700))


def test_removes_duplicate_when_all_seeds_first_occur_elsewhere(spark):
    fragments = [(pos, around(pos, PASSAGE[pos : pos + 20])) for pos in range(31)]
    rows = [
        *fragments,
        (40, around(40, PASSAGE)),
        (41, around(41, PASSAGE)),
        (41, around(42, OTHER)),
    ]
    modified = (
        remove_repeated_passages(table(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert [(row.doc_id, row.passages[0].source_id, row.text) for row in modified] == [
        (41, 40, around(41))
    ]


def test_removes_all_words_of_exact_duplicates(spark):
    rng = random.Random(0)
    sources = [
        OTHER,
        generate_words("more", 120),
        ["echo"] * 120,
        *((generate_words(period, period) * 60)[:120] for period in (2, 7, 14)),
    ]

    def sample_fragment():
        pos = rng.randrange(60)
        return rng.choice(sources)[pos : pos + rng.randint(5, 75)] + generate_words(
            rng.random(), rng.choice([0, 1, 30])
        )

    rows = [
        (
            n,
            " ".join(
                word for _ in range(rng.randint(1, 5)) for word in sample_fragment()
            ),
        )
        for n in range(150)
    ]
    passages_by_doc = {
        row.doc_id: row.passages
        for row in remove_repeated_passages(table(spark, rows)).collect()
    }
    seen = set()
    for doc_id, text in rows:
        words, starts = split_words(text), [
            word.start() for word in re.finditer("[^ ]+", text)
        ]
        ngrams = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        duplicate_offsets = {
            start
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for start in starts[pos : pos + 50]
        }
        assert duplicate_offsets <= {
            offset
            for passage in passages_by_doc[doc_id]
            for offset in range(passage.start, passage.end)
        }
        seen.update(ngrams)


def apply_random_edits(passage, percent, rng):
    """Return a copy with random word substitutions, insertions and deletions, keeping both ends and at least 50 words."""
    edited = list(passage)
    deletions_left = len(passage) - 50
    for pos in sorted(
        rng.sample(range(1, len(passage) - 1), len(passage) * percent // 100),
        reverse=True,
    ):
        replacement = rng.choice(
            [
                ["edit"],
                ["edit"],
                ["edit", edited[pos]],
                [] if deletions_left else ["edit"],
            ]
        )
        edited[pos : pos + 1], deletions_left = replacement, deletions_left - (
            not replacement
        )
    return edited


def generate_near_duplicates(n_per_case):
    """Yield synthetic (passage, near-duplicate) pairs, edited at random or at every fifth or eighth word."""
    rng = random.Random(1)
    for length in (50, 60, 100):
        for percent in (5, 10, 15, 20) * n_per_case:
            passage = generate_words(rng.random(), length)
            yield passage, apply_random_edits(passage, percent, rng)
        for step in (5, 8):
            passage = generate_words(rng.random(), length)
            yield passage, [
                "edit" if pos % step == 2 else word for pos, word in enumerate(passage)
            ]


def assert_only_duplicates_removed(spark, rows, expected_sources):
    modified = {
        row.doc_id: row
        for row in remove_repeated_passages(table(spark, rows))
        .filter("n_passages > 0")
        .collect()
    }
    assert len(modified) == len(expected_sources)
    for doc_id, source_id in expected_sources.items():
        assert modified[doc_id].removed_words >= 50
        assert modified[doc_id].text.startswith(f"a{doc_id} ") and modified[
            doc_id
        ].text.endswith(f" z{doc_id}")
        assert all(
            passage.source_id == source_id and passage.identity >= 0.8
            for passage in modified[doc_id].passages
        )


def test_removes_near_duplicates_with_up_to_20_percent_edits(spark):
    rows, expected_sources = [], {}
    for n, (passage, duplicate) in enumerate(generate_near_duplicates(25)):
        dissimilar = [
            f"other{n}" if pos % 4 == 2 else word for pos, word in enumerate(passage)
        ]
        rows += [
            (n, around(n, passage)),
            (n + 1000, f"a{n + 1000} {' '.join(duplicate)} z{n + 1000}"),
        ]
        rows.append((n + 2000, " ".join(dissimilar)))
        expected_sources[n + 1000] = n
    assert_only_duplicates_removed(spark, rows, expected_sources)


def test_removes_near_duplicates_when_all_seeds_first_occur_elsewhere(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "karyoflow.llm.substring_dedup._HOLDERS_PER_BLOCK", 100, raising=False
    )
    rows, expected_sources = [], {}
    for n, (passage, duplicate) in enumerate(
        [
            (PASSAGE, [*PASSAGE[:25], "edit", *PASSAGE[26:]]),
            *generate_near_duplicates(8),
        ]
    ):
        fragments = [passage[pos : pos + 20] for pos in range(0, len(passage) - 10, 10)]
        rows += [
            (-20 * n - i - 1, f"{generate_text(f'{n} {i}', 30)} {' '.join(fragment)}")
            for i, fragment in enumerate(fragments)
        ]
        rows += [
            (n, around(n, passage)),
            (n + 1000, f"a{n + 1000} {' '.join(duplicate)} z{n + 1000}"),
        ]
        expected_sources[n + 1000] = n
    # Quote the first passage in enough documents that its seed occurrences span several blocks.
    rows += [(-5000 - n, around(n + 200, PASSAGE[n % 31 :][:20])) for n in range(310)]
    assert_only_duplicates_removed(spark, rows, expected_sources)


def test_matches_occurrences_in_batches_and_cleans_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_HOLDERS_PER_BLOCK", 20)
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_BYTES", 50_000, raising=False)
    local_dirs = [
        Path(folder.getPath())
        for folder in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]
    files_per_batch = []
    original_write = DataFrameWriter.parquet

    def list_shuffle_files():
        return {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }

    def spy_write(writer, path, **options):
        before = list_shuffle_files()
        original_write(writer, path, **options)
        if "/found-" in path:
            files_per_batch.append(list_shuffle_files() - before)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    rows = [(n, around(n, PASSAGE[n % 4 * 10 :][:20])) for n in range(80)]
    rows += [(100, around(100, PASSAGE)), (101, f"a101 {' '.join(PASSAGE)} z101")]
    assert_only_duplicates_removed(spark, rows, {101: 100})
    assert (
        len(files_per_batch) > 1
        and not set.union(*files_per_batch) & list_shuffle_files()
    )


def test_task_streams_occurrences_one_cell_at_a_time():
    context = np.arange(2, 206, dtype="<u2").tobytes()
    row = dict(
        source_id=0,
        source_at=0,
        at=100,
        n_seeds=1,
        is_doubt=True,
        low=0,
        high=0,
        stretch=context,
    )
    cells = (
        pa.RecordBatch.from_pylist([{**row, "tile": tile, "id": n} for n in (0, 1)])
        for tile in range(10)
    )
    assert next(substring_dedup._match_within_cells(cells, PassageSearch()))[
        "id"
    ].to_pylist() == [1]
    assert len(list(cells)) == 8


@pytest.mark.parametrize("repeats", [1, 25])
@pytest.mark.parametrize("seed", range(8))
def test_source_lookup_matches_all_pairs_search(seed, repeats):
    rng, search = random.Random(seed), PassageSearch()

    def generate_codes(count):
        runs = (
            [3 + int(rng.paretovariate(0.25)) % 5000] * rng.randint(1, repeats)
            for _ in range(count)
        )
        return sum(runs, [])[:count]

    def generate_flank(template):
        edited = (
            rng.choice(
                [[], generate_codes(1), [code, *generate_codes(1)], *[[code]] * 7]
            )
            for code in template
        )
        return [
            *sum(edited, [])[: rng.randrange(40)],
            *generate_codes(rng.choice([0, 100])),
            *[0] * 100,
        ][:100]

    left = generate_codes(50)
    right = generate_codes(50)
    line = generate_codes(rng.randint(4, 44))
    rows = []
    texts = []
    for n in range(20 if repeats == 1 else 4):
        core = line if repeats == 1 else [2] * rng.randint(4, 14)
        texts.append(generate_flank(left)[::-1] + core + generate_flank(right))
        for pos, n_seeds in (
            [(0, len(core) - 3)]
            if repeats == 1
            else [(pos, 1) for pos in range(len(core) - 3)]
        ):
            context = np.array(texts[n][pos : pos + n_seeds + 203], "<u2").tobytes()
            rows.append(
                dict(
                    id=n,
                    at=100 + pos,
                    source_at=0,
                    n_seeds=n_seeds,
                    is_doubt=True,
                    stretch=context,
                )
            )

    def find_alignment(row, other):
        length = row["n_seeds"] + 3
        match = Match(row["at"], row["at"] + length, other["at"], other["at"] + length)
        return search.around(
            texts[row["id"]], [code or 1 for code in texts[other["id"]]], match
        )

    runs = [
        (result["id"], *result["run"])
        for result in SeedOccurrences(rows, search).sources()
    ]
    matched_seeds = {
        (doc_id, pos + offset)
        for doc_id, pos, _, _, n_seeds in runs
        for offset in range(n_seeds)
    }
    for row in rows:
        has_source = any(
            find_alignment(row, other) for other in rows if other["id"] < row["id"]
        )
        assert ((row["id"], row["at"]) in matched_seeds) == has_source


def test_repeated_word_is_not_shuffled_once_per_occurrence(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_LEAST_WAVE_BYTES", 100_000)
    paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # Synthetic texts with runs of one repeated word. One ID has a second row with a shorter run.
    rows = [(n, around(n, ["écho"] * (30 + n % 15))) for n in range(40)]
    rows += [
        (100, around(100, ["écho"] * 70)),
        (101, f"a101 {'écho ' * 60}z101"),
        (101, "a101" + " écho" * 20),
    ]
    assert_only_duplicates_removed(spark, rows, {101: 100})
    assert sum("/found-" in path for path in paths) == 1


def test_shared_seed_bucket_count_is_bounded_by_parallelism(
    spark, configure, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    stage_dfs = []
    original_apply = GroupedData.applyInArrow
    configure({"spark.sql.shuffle.partitions": str(2 * n_cores)})
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: stage_dfs.append(original_apply(*args)) or stage_dfs[-1],
    )
    docs_df = spark.createDataFrame(
        [(n, " ".join(PASSAGE)) for n in range(300)], "id long, text string"
    )
    assert dict(find_shared_runs(docs_df, 4, 40).collect()) == {
        n: [[0, 0, 0, 47]] for n in range(300)
    }
    assert stage_dfs[0].select("bucket").distinct().count() <= n_cores


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**32 - 1),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(-1, 1),
        )
    )
)
def test_radix_argsort_matches_lexsort(rows):
    records = np.array(rows, "<u4,<i8,<i4")
    keys = [records[name] for name in records.dtype.names]
    for sort_keys in (keys, keys[:1]):
        assert (
            seeds._radix_argsort(*sort_keys).tolist() == np.lexsort(sort_keys).tolist()
        )


def make_repeated_seed_rows(texts, seeds_per_row):
    """Yield rows for the seed 2 2 2 2, each covering up to ``seeds_per_row`` consecutive occurrences."""
    for n, text in enumerate(texts):
        codes = np.array([0] * 100 + text + [0] * 100, "<u2")
        for run in re.finditer(
            "x{4,}", "".join("x" if code == 2 else "." for code in text)
        ):
            for pos in range(run.start(), run.end() - 3, seeds_per_row):
                context = codes[
                    pos : min(pos + seeds_per_row + 3, run.end()) + 200
                ].tobytes()
                yield dict(
                    id=n,
                    at=pos,
                    source_at=0,
                    n_seeds=1,
                    is_doubt=n % 5 > 0,
                    stretch=context,
                )


@pytest.mark.parametrize("seed", range(12))
def test_grouped_and_individual_seeds_find_same_sources(seed):
    rng, search = random.Random(seed), PassageSearch()

    def generate_run():
        return [rng.choice([2, 2, 3, 4, rng.randrange(5, 50)])] * rng.randint(
            1, rng.choice([4, 30, 60])
        )

    texts = [
        sum((generate_run() for _ in range(rng.randint(1, 6))), []) for _ in range(25)
    ]
    individual, *grouped = (
        list(SeedOccurrences(list(make_repeated_seed_rows(texts, n)), search).sources())
        for n in (1, 7, 1000)
    )
    assert individual and grouped == [individual, individual]


def test_short_repeated_word_runs_skip_per_seed_lookup(monkeypatch):
    calls = []
    original_candidates = SeedOccurrences._candidates
    monkeypatch.setattr(
        SeedOccurrences,
        "_candidates",
        lambda *args: calls.append(args) or original_candidates(*args),
    )
    texts = [[100 + n] * 30 + [2] * 45 + [200 + n] * 30 for n in range(50)]
    assert not list(
        SeedOccurrences(
            list(make_repeated_seed_rows(texts, 1000)), PassageSearch()
        ).sources()
    )
    assert len(calls) <= len(texts)


def test_repeated_word_runs_in_same_document_do_not_trigger_lookup(monkeypatch):
    calls = []
    original_candidates = SeedOccurrences._candidates
    monkeypatch.setattr(
        SeedOccurrences,
        "_candidates",
        lambda *args: calls.append(args) or original_candidates(*args),
    )
    texts = [
        *([100 + n] * 30 + [2] * 20 for n in range(11)),
        [2] * 200 + [3] * 30 + [2] * 200,
    ]
    assert not list(
        SeedOccurrences(
            list(make_repeated_seed_rows(texts, 1000)), PassageSearch()
        ).sources()
    )
    assert not calls


def make_shared_line_rows(texts):
    """Build occurrence rows for a shared 13-word line with 100 words of context on each side."""
    row = dict(at=100, source_at=0, n_seeds=10, is_doubt=True)
    return [
        {**row, "id": n, "stretch": np.array(text, "<u2").tobytes()}
        for n, text in enumerate(texts)
    ]


def test_common_line_lookups_are_batched(monkeypatch):
    calls = []
    original_word_pairs = passages._word_pairs
    monkeypatch.setattr(
        passages,
        "_word_pairs",
        lambda codes: calls.append(codes) or original_word_pairs(codes),
    )
    texts = np.random.default_rng(0).integers(2, 2**16, (1000, 213))
    texts[:, 100:113] = texts[0, 100:113]
    texts[999, 70:130] = texts[500, 70:130]
    texts[999, 90] = 2
    assert list(
        SeedOccurrences(make_shared_line_rows(texts), PassageSearch()).sources()
    ) == [{"id": 999, "run": [100, 500, 100, 26]}]
    assert len(calls) < 20


def test_prefilter_rejects_small_groups_only_below_min_shared_bigrams():
    search = PassageSearch()
    texts = np.arange(2, 428).reshape(2, 213)
    texts[:, :60] = 0
    for n_pairs in (search.least_pairs - 1, search.least_pairs):
        texts[1, 100 : 101 + n_pairs] = texts[0, 100 : 101 + n_pairs]
        assert passages.may_share_passage(make_shared_line_rows(texts), search) == (
            n_pairs == search.least_pairs
        )


@pytest.mark.parametrize(
    ("length", "runs", "n_aligned"), [(49, [], 1), (50, [[100, 0, 100, 16]], 0)]
)
def test_exact_duplicate_of_min_passage_length_skips_alignment(
    monkeypatch, length, runs, n_aligned
):
    calls, original_can_widen = [], passages.can_widen
    monkeypatch.setattr(
        passages,
        "can_widen",
        lambda *args: calls.append(args) or original_can_widen(*args),
    )
    texts = np.arange(2, 428).reshape(2, 213)
    texts[1, 70 : 70 + length] = texts[0, 70 : 70 + length]
    assert [
        result["run"]
        for result in SeedOccurrences(
            make_shared_line_rows(texts), PassageSearch()
        ).sources()
    ] == runs
    assert len(calls) == n_aligned


@given(*[st.lists(st.integers(0, 2), max_size=12)] * 4)
def test_is_in_passage_agrees_with_best_passage_search(
    left, right, source_left, source_right
):
    search = PassageSearch(8, 0.7, 2)
    match = Match(len(left), len(left) + 1, len(source_left), len(source_left) + 1)
    texts = [*left, 0, *right], [*source_left, 0, *source_right]
    assert search.is_in_passage(*texts, match) == (
        search.around(*texts, match) is not None
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 80), st.integers(1, 12)),
        min_size=1,
        max_size=14,
    )
)
def test_best_chain_matches_quadratic_recurrence(triples):
    matches = sorted(
        Match(pos, pos + n, source_pos, source_pos + n)
        for pos, source_pos, n in triples
    )
    scores = []
    for match in matches:
        candidate_scores = [
            score
            - 0.25 * (match.start - other.end + match.source_start - other.source_end)
            for other, score in zip(matches, scores, strict=False)
            if other.end <= match.start and other.source_end <= match.source_start
        ]
        scores.append(match.end - match.start + max([0, *candidate_scores]))
    chains = find_collinear_chains(matches, 0.25)
    assert chains[0][0] == pytest.approx(max(scores))
    assert sorted(match for _, chain in chains for match in chain) == matches


def test_alignment_reports_edit_distance():
    (passage,) = align(FUZZY_COPY, OTHER, [Match(40, 46, 40, 46)], max_gap=12)
    assert passage == Match(
        0, len(FUZZY_COPY), 0, len(OTHER), edit_distance(FUZZY_COPY, OTHER)
    )
    assert edit_distance("kitten", "sitting") == 3
