"""Criteria for duplicate passages, and the search for them among documents that share a seed n-gram."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import gcd
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from karyoflow.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from karyoflow.llm.chaining import Match, can_widen, extension_costs, widen
from karyoflow.llm.echoes import SeedRepeats, CandidateFilter

_PAIRS_PER_BATCH = 2048
_CANDIDATES_PER_LOOKUP = 128
# Below this many candidate pairs, aligning each one is faster than vectorized pruning.
_FEW_PAIRS = 6
# Up to this many candidate pairs are aligned before ranking, which usually leaves none to rank.
_PAIRS_TO_TRY = 12
# Maximum number of distinct words to encode as an integer bitmask.
_FEW_WORDS = 32
# Up to this many occurrences are prefiltered by set overlap, which usually avoids building an index.
_MAX_RARE_OCCURRENCES = 16
_PLACE = itemgetter("id", "at", "source_at", "n_seeds", "is_doubt")


@dataclass(frozen=True)
class PassageSearch:
    """Thresholds and search parameters for duplicate passages. All lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    # Maximum length of an unmatched span within a passage.
    max_gap: int = 12
    gap_cost: float = 0.1

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "min_words must be positive, and min_identity above 0 and at most 1"
            )

    def holds(self, passage: Match) -> bool:
        """Return whether an aligned span is long and similar enough to be removed as a duplicate."""
        length = passage.end - passage.start
        source_length = passage.source_end - passage.source_start
        return length >= self.min_words and passage.edits <= self.most_edits(
            max(length, source_length)
        )

    def most_edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of this length."""
        return int(length * (1 - self.min_identity) + 1e-9)

    @cached_property
    def reach(self) -> int:
        """Search radius. A passage this long can be halved, and one half is at least as similar as the whole."""
        return 2 * self.min_words

    def least_shared(self, n: int, min_length: int = 0) -> int:
        """Return the minimum number of word n-grams that a passage shares with its source within `reach`.

        Each edit invalidates up to n of them.
        """
        lengths = range(max(min_length, self.min_words), self.reach)
        return min(length - n + 1 - n * self.most_edits(length) for length in lengths)

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact match that every passage is guaranteed to contain."""
        return max(n for n in range(1, self.min_words + 1) if self.least_shared(n) > 0)

    @cached_property
    def least_pairs(self) -> int:
        """Minimum number of word bigrams that a passage shares with its source."""
        return self.least_shared(2)

    @cached_property
    def least_seeds(self) -> list[int]:
        """For each length below `reach`, the minimum number of shared seeds in a passage at least that long."""
        return [
            self.least_shared(self.seed_words, length) for length in range(self.reach)
        ]

    def around(self, words: Sequence, source: Sequence, match: Match) -> Match | None:
        """Return the best passage within `reach` of a match, or None if there is none or the match is not exact."""
        offset = max(match.start - self.reach, 0)
        source_offset = max(match.source_start - self.reach, 0)
        passage = self._within_reach(widen, words, source, match)
        return passage and passage.moved(offset, source_offset)

    def is_in_passage(self, words: Sequence, source: Sequence, match: Match) -> bool:
        """Return whether `around` would find a passage. This is much cheaper than finding the best one."""
        return bool(self._within_reach(can_widen, words, source, match))

    def _within_reach(
        self, extend: Callable, words: Sequence, source: Sequence, match: Match
    ) -> Match | bool | None:
        start, end, source_start, source_end, _ = match
        if words[start:end] != source[source_start:source_end]:
            return None
        offset = max(start - self.reach, 0)
        source_offset = max(source_start - self.reach, 0)
        words = words[offset : end + self.reach]
        source = source[source_offset : source_end + self.reach]
        anchor = match.moved(-offset, -source_offset)
        return extend(
            words, source, anchor, self.max_gap, self.most_edits(self.reach), self.holds
        )


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 16-bit codes. 0 and 1 are reserved as padding for the two texts being compared."""
    return np.maximum(hashes.astype("<u2"), 2)


def may_share_passage(rows: list[dict], search: PassageSearch) -> bool:
    """Return whether these rows may share enough bigrams for `SeedOccurrences` to find a source."""
    if len(rows) > _MAX_RARE_OCCURRENCES:
        return True
    rows, seen, start = sorted(rows, key=itemgetter("id")), set(), 0
    bigrams = _word_pairs(
        np.frombuffer(b"".join(row["stretch"] for row in rows), "<u2")
    ).tolist()
    for row in rows:
        row_bigrams = bigrams[start : start + len(row["stretch"]) // 2 - 1]
        if (
            row["is_doubt"]
            and sum(map(seen.__contains__, row_bigrams)) >= search.least_pairs
        ):
            return True
        seen.update(row_bigrams)
        seen.discard(0)
        start += len(row_bigrams) + 1
    return False


class SeedOccurrences:
    """An index of similar seed runs that first occur in the same segment of one text, at ``source_at``.

    Each of the ``rows`` has an ``id``, a position ``at``, ``n_seeds``, an ``is_doubt`` flag and a ``stretch``.
    Flagged rows are the queries: occurrences that still need a source. ``stretch`` is the context window: the
    `word_codes` of the run plus ``search.reach`` words on either side, zero-padded.
    Consecutive repeats of a run need only one row, whose window grows by ``n_seeds`` for each repeat.
    """

    def __init__(self, rows: list[dict], search: PassageSearch):
        rows, margins = (
            sorted(rows, key=itemgetter("id")),
            search.seed_words - 1 + 2 * search.reach,
        )
        metadata = [(*_PLACE(row), len(row["stretch"]) // 2) for row in rows]
        ids, at, starts, n_seeds, is_query, lengths = np.array(metadata, np.int64).T
        n_repeats = (lengths - margins) // n_seeds
        width = int(n_seeds.max()) + margins
        self._search = search
        self._rows = rows
        self._n_repeats = n_repeats.tolist()

        # Explode to one row per repeat. `origins` maps each one back to its input row.
        origins = segment_ids(counts_to_offsets(n_repeats))
        ids, starts, n_seeds = ids[origins], starts[origins], n_seeds[origins]
        shifts = concat_ranges(np.zeros_like(n_repeats), n_repeats) * n_seeds
        flat_codes = np.frombuffer(
            b"".join([*(row["stretch"] for row in rows), bytes(2 * width)]), "<u2"
        )
        at, codes = (
            at[origins] + shifts,
            sliding_window_view(flat_codes, width)[
                counts_to_offsets(lengths)[origins] + shifts
            ],
        )
        codes[:, margins:] *= np.arange(width - margins) < n_seeds[:, None]
        window_order = np.argsort(codes.view(f"V{2 * width}").ravel(), kind="stable")
        window_ids = np.zeros(len(codes), np.int64)
        sorted_codes = codes[window_order]
        window_ids[window_order[1:]] = np.cumsum(
            (sorted_codes[1:] != sorted_codes[:-1]).any(axis=1)
        )
        order = np.lexsort([n_seeds, window_ids, starts, at, ids])
        (
            self._ids,
            self._at,
            self._starts,
            self._ends,
            self._codes,
            self._origins,
            self._skipped,
        ) = (
            values[order]
            for values in (ids, at, starts, starts + n_seeds, codes, origins, shifts)
        )
        self._doubts = np.flatnonzero(is_query[self._origins])
        self._first_doubts = self._doubts[self._skipped[self._doubts] == 0]
        self._n_earlier = np.searchsorted(self._ids, self._ids).tolist()

        # Deduplicate identical windows, indexing only the first occurrence.
        distinct = np.lexsort(keys := [window_ids[order], self._starts, self._ends])
        distinct = distinct[np.any([run_starts(key[distinct]) for key in keys], axis=0)]
        self._index = _build_inverted_index(
            _word_pairs(self._codes[distinct]), distinct
        )
        self._last_sources = []
        self._settled = defaultdict(set)
        self._echoes = {}
        self._partners = (None, None)
        self._lookups = {}
        self._sharing = (None, None)
        self._columns = {}

    def sources(self) -> Iterator[dict]:
        """Yield a shared ``run`` covering each query seed that lies in a passage from an earlier document."""
        ids = self._ids[self._doubts]
        starts = self._at[self._doubts]
        ends = starts + (self._ends - self._starts)[self._doubts]
        # Queries in the same tile are adjacent where a text repeats a short phrase many times.
        adjacency = [
            False,
            *((ids[1:] == ids[:-1]) & (starts[1:] == ends[:-1])).tolist(),
        ]
        queries = (
            self._doubts.tolist(),
            ids.tolist(),
            map(range, starts.tolist(), ends.tolist()),
        )
        batch, n_pairs, pruned = [], 0, []
        for query, doc_id, seeds, is_adjacent in zip(*queries, adjacency, strict=False):
            if is_adjacent:
                pruned.clear()
            if n_pairs and (is_adjacent or n_pairs >= _PAIRS_PER_BATCH):
                yield from self._settle(batch, n_pairs)
                batch, n_pairs = [], 0
            if self._settled[doc_id].issuperset(seeds):
                continue
            only_new = is_adjacent and seeds.start - 1 not in self._settled[doc_id]
            if not batch and self._is_hopeless(query, only_new):
                pruned.append((query, only_new))
                continue
            # Copies of a heavily duplicated passage reuse one source, which avoids comparing them pairwise.
            if not is_adjacent and (
                run := self._first_whole(query, self._last_sources)
            ):
                yield run
                continue
            candidates, has_few_words = self._narrowed_candidates(query, only_new)
            if has_few_words and (
                run := self._first_whole(
                    query, self._longest_matching(query, candidates)
                )
            ):
                yield run
                continue
            # Pruned queries still count toward the batch size, which determines whether the batch is ranked.
            for pruned_args in pruned:
                n_pairs += len(self._narrowed_candidates(*pruned_args)[0])
                if n_pairs >= _PAIRS_PER_BATCH:
                    n_pairs = 0
            n_pairs, pruned = n_pairs + len(candidates), []
            if len(viable := self._among_partners(query, candidates)):
                batch.append((query, viable))
        yield from self._settle(batch, n_pairs)

    def _narrowed_candidates(
        self, query: int, only_new: bool
    ) -> tuple[np.ndarray, bool]:
        """Return a query's candidates, and whether the word-overlap filter for small vocabularies was applied."""
        candidates = self._candidates(query)
        if only_new:
            candidates = self._newly_matching(query, candidates)
        if (
            len(candidates) >= _FEW_PAIRS
            and len(words := _distinct(self._codes[query])) <= _FEW_WORDS
        ):
            return self._with_enough_words(query, candidates, words), True
        return candidates, False

    def _is_hopeless(self, query: int, only_new: bool) -> bool:
        """Return whether a query lies in a seed repeat with no viable candidate, or none that is `_newly_matching`."""
        if (prefilter := self._partners_of(query)) is None:
            return False
        shift = self._skipped.item(query)
        return (
            not prefilter
            or only_new
            and shift > 0
            and not prefilter.could_open(self._search.reach + shift)
        )

    def _among_partners(self, query: int, rows: np.ndarray) -> np.ndarray:
        """Drop the rows rejected by the query's `CandidateFilter`, if it has one."""
        if not len(rows) or (prefilter := self._partners_of(query)) is None:
            return rows
        reach = self._search.reach
        rows = rows[prefilter.is_partner[self._origins[rows]]]
        if not len(rows):
            return rows
        positions = (
            reach + self._skipped[rows] + self._starts[query] - self._starts[rows]
        )
        return rows[
            prefilter.could_hold(
                reach + self._skipped[query], self._origins[rows], positions
            )
        ]

    def _partners_of(self, query: int) -> CandidateFilter | None:
        """Return the filter for a query in a seed repeat with few distinct words, where bigrams are not selective."""
        if (origin := self._origins.item(query)) != self._partners[0]:
            search = self._search
            row = self._rows[origin]
            prefilter = None
            is_seed_repeat = row["n_seeds"] == 1 and self._n_repeats[origin] > 1
            if (
                is_seed_repeat
                and len(set(memoryview(row["stretch"]).cast("H"))) <= _FEW_WORDS
            ):
                repeats = self._echoes_of(row["source_at"])
                if not repeats.is_mixed[origin]:
                    n_earlier = bisect_left(self._rows, row["id"], key=itemgetter("id"))
                    prefilter = CandidateFilter(
                        repeats,
                        origin,
                        n_earlier,
                        search.min_words,
                        search.min_identity,
                    )
            self._partners = origin, prefilter
        return self._partners[1]

    def _echoes_of(self, seed: int) -> SeedRepeats:
        if seed not in self._echoes:
            search, spans = self._search, []
            for origin, (row, n_repeats) in enumerate(
                zip(self._rows, self._n_repeats, strict=True)
            ):
                if 0 <= seed - row["source_at"] < row["n_seeds"]:
                    start = search.reach + seed - row["source_at"]
                    spans.append(
                        (
                            origin,
                            start,
                            start
                            + (n_repeats - 1) * row["n_seeds"]
                            + search.seed_words,
                        )
                    )
            texts = [np.frombuffer(row["stretch"], "<u2") for row in self._rows]
            self._echoes[seed] = SeedRepeats(texts, spans, search.reach, search.max_gap)
        return self._echoes[seed]

    @cached_property
    def _word_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row's word set id, and an inverted index of the sets. Adjacent rows with equal sets share an id."""
        codes = self._codes
        last = 2 * self._search.reach + self._search.seed_words - 1
        # Each repeat slides the window by one word, so the set is unchanged while both ends stay in their runs.
        is_new = run_starts(self._origins) | (self._ends - self._starts > 1)
        is_new |= run_starts(codes[:, 0]) | run_starts(codes[:, last])
        return np.cumsum(is_new) - 1, _build_inverted_index(
            codes[is_new], np.arange(is_new.sum())
        )

    def _first_whole(self, query: int, sources: list[int]) -> dict | None:
        """Resolve a query with the first of a few likely sources that covers all its seeds."""
        return next(
            filter(
                None,
                (self._shared_run(query, source, whole=True) for source in sources),
            ),
            None,
        )

    def _newly_matching(self, query: int, rows: np.ndarray) -> np.ndarray:
        """Drop the rows that also share the seed before the query, since they were already tried for that seed."""
        prev_pos = self._search.reach - 1
        return rows[
            self._facing(query, prev_pos).take(rows) != self._codes[query, prev_pos]
        ]

    def _facing(self, query: int, at: int) -> np.ndarray:
        """Return each row's code aligned with ``at`` in the query window, or 1 if it lacks the query's first seed."""
        seed = self._starts.item(query)
        if (seed, at) not in self._columns:
            seed_rows = np.flatnonzero((self._starts <= seed) & (self._ends > seed))
            column = self._columns[seed, at] = np.ones(len(self._codes), np.uint16)
            column[seed_rows] = self._codes[
                seed_rows, at + seed - self._starts[seed_rows]
            ]
        return self._columns[seed, at]

    def _with_enough_words(
        self, query: int, rows: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Keep the rows that could share a passage with a query, assuming all of its ``words`` they contain align."""
        search, codes = self._search, self._codes[query]
        run_start, run_end = _matching_run_around(
            codes != codes[search.reach], search.reach
        )
        if (
            run_end - run_start >= search.min_words
            and (self._facing(query, search.reach).take(rows) == codes[run_start]).all()
        ):
            return rows
        (set_ids, index), keys = self._word_sets, words.astype(np.uint64) << np.uint64(
            32
        )
        set_ids, n_sets = set_ids.take(rows), set_ids.item(rows[-1]) + 1
        starts = index.searchsorted(keys)
        counts = index.searchsorted(keys | np.uint64(n_sets)) - starts
        bits = 1 << np.arange(len(words))
        bitmasks = np.bincount(
            index[concat_ranges(starts, counts)].astype(np.uint32),
            bits.repeat(counts),
            n_sets,
        )
        bitmasks = bitmasks[distinct_ids := set_ids[run_starts(set_ids)]].astype(
            np.int64
        )
        distinct_masks = _distinct(bitmasks)
        is_viable = np.zeros(n_sets, bool)
        is_match = (distinct_masks[:, None] & bits > 0).take(
            words.searchsorted(codes), axis=1
        )
        is_viable[distinct_ids] = self._could_hold(query, is_match)[
            distinct_masks.searchsorted(bitmasks)
        ]
        return rows[is_viable.take(set_ids)]

    def _could_hold(self, query: int, is_match: np.ndarray) -> np.ndarray:
        """Return whether each mask over the query window marks enough matching words for a passage."""
        search = self._search
        is_viable = is_match.sum(axis=1) > search.min_words * search.min_identity - 1e-6
        if len(is_match := is_match[is_viable]):
            gains = is_match - search.min_identity
            totals = gains.cumsum(axis=1)
            start_scores = np.where(is_match, totals - gains, np.inf)
            end_scores = np.where(is_match, totals, -np.inf)
            start_scores[
                :, search.reach + self._ends[query] - self._starts[query] :
            ] = np.inf
            start_scores = np.minimum.accumulate(
                start_scores[:, : is_match.shape[1] - search.min_words + 1], axis=1
            )
            margins = (
                end_scores[:, search.reach :]
                - start_scores[:, search.reach - search.min_words + 1 :]
            )
            is_viable[is_viable] = margins.max(axis=1) > -1e-6
        return is_viable

    def _longest_matching(self, query: int, rows: np.ndarray) -> list[int]:
        """Return up to two sampled rows to try first, ranked by the length of their exact match with the query."""
        rows = rows[:: len(rows) // 64 + 1]
        if not len(self._among_partners(query, rows)):
            return []
        is_match = (self._codes[rows] == self._codes[query]) & (self._codes[query] > 0)
        sides = (
            is_match[:, self._search.reach - 1 :: -1],
            is_match[:, self._search.reach :],
        )
        n_before, n_after = (
            np.where(side.all(axis=1), side.shape[1], side.argmin(axis=1))
            for side in sides
        )
        return rows[
            np.lexsort(
                [-n_after, -np.minimum(n_before + n_after, self._search.min_words)]
            )[:2]
        ].tolist()

    def _candidates(self, query: int) -> np.ndarray:
        """Return the earlier rows that share a seed with a query and may share enough bigrams for a passage."""
        # Later repeats of a run rarely get here, so only first occurrences are prefetched.
        if query not in self._lookups and not self._skipped[query]:
            upcoming = self._first_doubts[self._first_doubts.searchsorted(query) :]
            self._lookups = self._look_up(upcoming[:_CANDIDATES_PER_LOOKUP])
        n_found, n_required, postings = self._lookups.get(
            query
        ) or self._look_up_repeat(query)
        if n_found < self._search.least_pairs:
            return self._doubts[:0]
        start, end = seeds = self._starts.item(query), self._ends.item(query)
        if n_required <= 0:
            if seeds != self._sharing[0]:
                self._sharing = seeds, np.flatnonzero(
                    (self._starts < end) & (self._ends > start)
                )
            return self._sharing[1][
                : self._sharing[1].searchsorted(self._n_earlier[query])
            ]
        starts, counts, weights = postings
        hit_rows = self._index[concat_ranges(starts, counts)].astype(np.uint32)
        rows = (np.bincount(hit_rows, weights.repeat(counts)) >= n_required).nonzero()[
            0
        ]
        return (
            rows[(self._starts[rows] < end) & (self._ends[rows] > start)]
            if len(rows)
            else rows
        )

    def _look_up_repeat(self, query: int) -> tuple[int, int, np.ndarray | None]:
        """Run `_look_up` for one query, short-circuiting if its first bigram is common and suffices for a passage."""
        bigrams = _word_pairs(self._codes[query])
        n_earlier = self._n_earlier[query]
        n_required = self._search.least_pairs
        bigram = bigrams.item(self._search.reach)
        start, end = self._index.searchsorted(
            np.array([bigram << 32, bigram << 32 | n_earlier], np.uint64)
        )
        if (
            not _is_rare(end - start, n_earlier)
            and np.count_nonzero(bigrams == bigram) >= n_required
        ):
            return n_required, 0, None
        return self._look_up(np.array([query]))[query]

    def _look_up(self, queries: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
        """Look up the bigrams of a batch of queries in the inverted index.

        Each query maps to the number of its bigrams found in earlier rows, the number of rare bigrams a candidate
        must share, and an array with one column per distinct bigram: its offset in the index, the number of earlier
        rows containing it (0 unless it is rare), and its frequency in the query.
        """
        bigrams = np.sort(_word_pairs(self._codes[queries]))
        is_first = run_starts(bigrams.ravel())
        width = bigrams.shape[1]
        is_first[::width] = True
        first_indices = is_first.nonzero()[0]
        keys = bigrams.take(first_indices).astype(np.uint64) << np.uint64(32)
        weights = np.append(first_indices[1:], bigrams.size) - first_indices
        offsets = first_indices.searchsorted(np.arange(0, bigrams.size + 1, width))
        order = keys.argsort()
        n_earlier = self._ids.searchsorted(self._ids[queries])[first_indices // width]
        starts, counts, _ = postings = np.array([weights] * 3)
        # Probe in sorted key order for locality, since the index does not fit in the CPU cache.
        starts[order] = self._index.searchsorted(keys[order])
        counts[order] = self._index.searchsorted(
            (keys | n_earlier.astype(np.uint64))[order]
        )
        counts -= starts
        is_rare = _is_rare(counts, n_earlier)
        n_found, n_common = (
            np.add.reduceat(weights * mask, offsets[:-1])
            for mask in (counts > 0, ~is_rare)
        )
        counts *= is_rare
        n_required = self._search.least_pairs - n_common
        query_postings = (
            postings[:, start:end] for start, end in pairwise(offsets.tolist())
        )
        return dict(
            zip(
                queries.tolist(),
                zip(n_found.tolist(), n_required.tolist(), query_postings, strict=True),
                strict=True,
            )
        )

    def _settle(
        self, batch: list[tuple[int, np.ndarray]], n_pairs: int
    ) -> Iterator[dict]:
        """Align each query with its candidates, best first, as long as they can cover unresolved seeds.

        ``n_pairs`` also counts the candidates rejected by `CandidateFilter`.
        """
        if not batch:
            return
        queries = np.concatenate(
            [np.full(len(candidates), query) for query, candidates in batch]
        )
        sources = np.concatenate([candidates for _, candidates in batch])
        if n_pairs >= _FEW_PAIRS and 1 < len(queries) <= _PAIRS_TO_TRY:
            has_passage = [
                bool(self._n_shared(*pair))
                for pair in zip(queries.tolist(), sources.tolist(), strict=True)
            ]
            queries, sources = queries[has_passage], sources[has_passage]
        if n_pairs >= _FEW_PAIRS and len(queries) > 1:
            chunks = [
                slice(i, i + 2 * _PAIRS_PER_BATCH)
                for i in range(0, len(queries), 2 * _PAIRS_PER_BATCH)
            ]
            slack = np.concatenate(
                [self._slack(queries[chunk], sources[chunk]) for chunk in chunks]
            )
            order = np.argsort(-slack, kind="stable")[: np.count_nonzero(slack >= 0)]
            queries, sources = queries[order], sources[order]
        pending = {query: self._positions(query, query) for query, _ in batch}
        for query, source in zip(queries.tolist(), sources.tolist(), strict=True):
            if query in pending:
                resolved = self._settled[self._ids[query]]
                if not resolved.issuperset(self._positions(query, source)) and (
                    run := self._shared_run(query, source)
                ):
                    yield run
                if resolved.issuperset(pending[query]):
                    del pending[query]

    def _positions(self, row: int, other: int) -> range:
        """Return the positions in a row's document of the seeds it shares with another row."""
        return range(
            *(
                self._at[row] + seed - self._starts[row]
                for seed in self._common_seeds(row, other)
            )
        )

    def _common_seeds(self, rows: np.ndarray | int, others: np.ndarray | int) -> tuple:
        start = np.maximum(self._starts[rows], self._starts[others])
        return start, np.minimum(self._ends[rows], self._ends[others])

    def _slack(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return an upper bound on the unused edit budget of a passage around each pair's shared seeds."""
        search, reach = self._search, self._search.reach
        start, end = self._common_seeds(queries, sources)
        length = end - start + search.seed_words - 1
        windows = sliding_window_view(self._codes, reach, axis=1)

        def get_flanks(rows: np.ndarray) -> np.ndarray:
            offsets = start - self._starts[rows]
            return np.vstack(
                [
                    windows[rows, offsets][:, ::-1],
                    windows[rows, offsets + reach + length],
                ]
            ).T

        # Each word adds a fraction of an edit to the budget, including words found only in the source.
        edit_pct = 100 - int(100 * search.min_identity)
        credit = edit_pct // gcd(edit_pct, 100)
        edit_cost = 100 // gcd(edit_pct, 100)
        max_edits = search.most_edits(reach)
        costs = extension_costs(
            get_flanks(queries),
            np.maximum(get_flanks(sources), 1),
            max_edits,
            edit_cost,
            edit_cost - credit,
        )
        n_extended = np.arange(len(costs), dtype=np.int32)[:, None]
        left, right = np.hsplit(
            np.where(
                costs <= edit_cost * max_edits, credit * n_extended - costs, -(2**29)
            ),
            2,
        )
        for row in range(len(right) - 1, 0, -1):
            np.maximum(right[row - 1], right[row], out=right[row - 1])
        n_missing = np.clip(search.min_words - length - n_extended, 0, len(right) - 1)
        return credit * length + (
            left + np.take_along_axis(right, n_missing, axis=0)
        ).max(axis=0)

    def _shared_run(self, query: int, source: int, whole: bool = False) -> dict | None:
        """Resolve the seeds a query shares with a source, and matching seeds after them, if they lie in a passage."""
        start, end = map(int, self._common_seeds(query, source))
        if (
            source >= self._n_earlier[query]
            or whole
            and (start, end) != (self._starts[query], self._ends[query])
        ):
            return None
        if not (n_seeds := self._n_shared(query, source)):
            return None
        at, source_at = (
            int(self._at[row] + start - self._starts[row]) for row in (query, source)
        )
        self._settled[doc_id := int(self._ids[query])].update(range(at, at + n_seeds))
        self._last_sources = [source]
        return {"id": doc_id, "run": [at, int(self._ids[source]), source_at, n_seeds]}

    def _n_shared(self, query: int, source: int) -> int:
        """Count consecutive matching seeds from the first shared one, or return 0 if no passage contains them."""
        search, reach = self._search, self._search.reach
        start, end = map(int, self._common_seeds(query, source))
        query_codes, source_codes = windows = [
            self._codes[row, start - self._starts[row] :] for row in (query, source)
        ]
        length = end - start + search.seed_words - 1
        width = min(len(query_codes), len(source_codes))
        run_start, run_end = _matching_run_around(
            query_codes[:width] != np.maximum(source_codes[:width], 1), reach
        )
        if run_end < reach + length:
            return 0
        # A long enough exact match needs no alignment.
        if run_end - run_start < search.min_words:
            query_codes, source_codes = _word_pairs(
                self._codes.take((query, source), axis=0)
            )
            source_codes.sort()
            is_shared = (
                source_codes.take(source_codes.searchsorted(query_codes), mode="clip")
                == query_codes
            )
            if np.count_nonzero(query_codes[is_shared]) < search.least_pairs:
                return 0
            at, source_at = (int(np.count_nonzero(codes[:reach])) for codes in windows)
            texts = (codes[codes > 0].tolist() for codes in windows)
            if not search.is_in_passage(
                *texts, Match(at, at + length, source_at, source_at + length)
            ):
                return 0
        # Exclude the last matching code, since it could be a hash collision.
        return end - start + max(run_end - reach - length - 1, 0)


def _matching_run_around(is_mismatch: np.ndarray, at: int) -> tuple[int, int]:
    """Return the start and exclusive end of the mismatch-free run around position ``at``."""
    mask_bytes = is_mismatch.tobytes() + b"\1"
    return mask_bytes.rfind(1, 0, at) + 1, mask_bytes.find(1, at)


def _is_rare(n_postings: np.ndarray, n_rows: np.ndarray | int) -> np.ndarray:
    """Return whether each bigram is rare. Common ones are assumed to be in every row to skip long posting lists."""
    return n_postings <= n_rows // 4 + 16


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on small arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _word_pairs(codes: np.ndarray) -> np.ndarray:
    """Pack each bigram of codes into one integer, which is 0 if either code is zero padding."""
    bigrams = codes[..., :-1].astype(np.uint32)
    is_word = codes > 0
    bigrams <<= 16
    bigrams |= codes[..., 1:]
    bigrams *= is_word[..., :-1] & is_word[..., 1:]
    return bigrams


def _build_inverted_index(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return sorted, distinct keys with a nonzero value in the high 32 bits and its row in the low 32 bits."""
    is_new = values > 0
    is_new[:, 1:] &= values[:, 1:] != values[:, :-1]
    keys = values[is_new].astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= rows.astype(np.uint32).repeat(is_new.sum(axis=1))
    keys.sort()
    return keys[run_starts(keys)]
