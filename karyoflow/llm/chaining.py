"""Chain seed matches between two texts and align the texts along a chain. Positions are word offsets."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

# Each edit costs EDIT_PENALTY words. Extension stops once the score falls more than X_DROP below the best.
EDIT_PENALTY = 4
X_DROP = 16


class Match(NamedTuple):
    """A document span and the source span it aligns to, both half-open."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        """The fraction of the longer span that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def moved(self, offset: int, source_offset: int) -> "Match":
        """Return a copy with the document and source positions shifted by the given offsets."""
        start, end, source_start, source_end, edits = self
        return Match(
            start + offset,
            end + offset,
            source_start + source_offset,
            source_end + source_offset,
            edits,
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix maxima, where values only increase. Updates and queries take O(log n) time."""

    def __init__(self, size: int, min_value):
        self._floor = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        """Update the value at a 0-based index if the new value is greater."""
        index += 1
        while index < len(self._tree) and value > self._tree[index]:
            self._tree[index] = value
            index += index & -index

    def best_of_first(self, count: int):
        """Return the maximum value over the indices below ``count``."""
        best = self._floor
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def merge_diagonal_runs(
    seeds: Iterable[tuple[int, int, int]], max_gap: int
) -> list[Match]:
    """Merge (position, source position, length) seeds on the same diagonal that are at most ``max_gap`` apart."""
    runs: list[list[int]] = []
    for diagonal, start, end in sorted(
        (source_pos - pos, pos, pos + length) for pos, source_pos, length in seeds
    ):
        if runs and runs[-1][0] == diagonal and start - runs[-1][2] <= max_gap:
            runs[-1][2] = max(runs[-1][2], end)
        else:
            runs.append([diagonal, start, end])
    return [
        Match(start, end, start + diagonal, end + diagonal)
        for diagonal, start, end in runs
    ]


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[tuple[float, list[Match]]]:
    """Partition matches into collinear chains and return (score, chain) pairs, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The gap
    cost separates into a term for each of the two matches, so the best predecessor is a prefix maximum
    over source positions among the matches that end at or before a sweep line over the document.
    """
    matches = sorted(matches)
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    source_ends = sorted(match.source_end for match in matches)
    score_tree = MaxFenwickTree(len(matches), (0.0, -1))
    scores: list[float] = []
    predecessors: list[int] = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            candidate = matches[index := pending.pop()]
            adjusted_score = scores[index] + gap_cost * (
                candidate.end + candidate.source_end
            )
            score_tree.offer(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = score_tree.best_of_first(
            bisect_right(source_ends, match.source_start)
        )
        prefix_score = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        last, members = index, []
        while index not in visited:
            visited.add(index)
            members.append(index)
            index = predecessors[index]
        if members:
            chain = [matches[member] for member in reversed(members)]
            chains.append(
                (
                    scores[last] - scores[members[-1]] + chain[0].end - chain[0].start,
                    chain,
                )
            )
    return sorted(chains, reverse=True)


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match], max_gap: int
) -> Iterator[Match]:
    """Yield the aligned passages along a chain, each with its word-level edit count from source to document.

    Each match is extended toward its neighbors to maximize its score. The remaining gap between two matches
    is aligned by edit distance, unless it exceeds ``max_gap`` in either text, which ends the passage.
    """
    limits = [(match.start, match.source_start) for match in chain[1:]] + [
        (len(words), len(source))
    ]
    passage = None
    for match, (limit, source_limit) in zip(chain, limits, strict=True):
        prev_end, prev_source_end = (
            (passage.end, passage.source_end) if passage else (0, 0)
        )
        left = _extend(
            words[prev_end : match.start][::-1],
            source[prev_source_end : match.source_start][::-1],
        )
        right = _extend(
            words[match.end : limit], source[match.source_end : source_limit]
        )
        span, source_span = (
            words[match.start : match.end],
            source[match.source_start : match.source_end],
        )
        mismatches = (
            0
            if span == source_span
            else len(span)
            - sum(a == b for a, b in zip(span, source_span, strict=False))
        )
        extended = Match(
            match.start - left[0],
            match.end + right[0],
            match.source_start - left[1],
            match.source_end + right[1],
            left[2] + mismatches + right[2],
        )
        gap = words[prev_end : extended.start]
        source_gap = source[prev_source_end : extended.source_start]
        if passage and max(len(gap), len(source_gap)) <= max_gap:
            edits = passage.edits + edit_distance(gap, source_gap) + extended.edits
            passage = passage._replace(
                end=extended.end, source_end=extended.source_end, edits=edits
            )
        else:
            if passage:
                yield passage
            passage = extended
    yield passage


def widen(
    words: Sequence,
    source: Sequence,
    core: Match,
    max_gap: int,
    max_edits: int,
    holds: Callable[[Match], bool],
) -> Match | None:
    """Return the best extension of an exact match that satisfies ``holds``, with up to ``max_edits`` per side.

    Unlike `align`, this also accepts edits that lower the score, so it finds passages that are only long enough
    with their edited ends included. Candidates are ranked by matching words minus edits.
    """
    left_extensions, right_extensions = map(
        list, _sides(words, source, core, max_gap, max_edits)
    )
    best, best_score = None, -np.inf
    for left in left_extensions:
        for right in right_extensions:
            score = left[0] + right[0] - 2 * (left[2] + right[2])
            if score > best_score and holds(
                passage := _extend_match(core, left, right)
            ):
                best, best_score = passage, score
    return best


def can_widen(
    words: Sequence,
    source: Sequence,
    core: Match,
    max_gap: int,
    max_edits: int,
    holds: Callable[[Match], bool],
) -> bool:
    """Return whether `widen` would find a passage, extending alternate sides only until ``holds`` is satisfied."""
    left_extensions, right_extensions = [], []
    for left, right in zip_longest(*_sides(words, source, core, max_gap, max_edits)):
        if left:
            left_extensions.append(left)
            if any(
                holds(_extend_match(core, left, other)) for other in right_extensions
            ):
                return True
        if right:
            right_extensions.append(right)
            if any(
                holds(_extend_match(core, other, right)) for other in left_extensions
            ):
                return True
    return False


def _sides(
    words: Sequence, source: Sequence, core: Match, max_gap: int, max_edits: int
) -> tuple[Iterator, Iterator]:
    return (
        _iter_prefix_alignments(
            words[: core.start][::-1],
            source[: core.source_start][::-1],
            max_gap,
            max_edits,
        ),
        _iter_prefix_alignments(
            words[core.end :], source[core.source_end :], max_gap, max_edits
        ),
    )


def _extend_match(
    core: Match, left: tuple[int, int, int], right: tuple[int, int, int]
) -> Match:
    start, end, source_start, source_end, _ = core
    return Match(
        start - left[0],
        end + right[0],
        source_start - left[1],
        source_end + right[1],
        left[2] + right[2],
    )


def _iter_prefix_alignments(
    words: Sequence, source: Sequence, max_gap: int, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, source length, edits) for prefix alignments that end where a run of matching words ends.

    Alignments with the fewest edits come first, and each extends further into one text than earlier ones.
    """
    n_words = len(words)
    n_source = len(source)
    pos = 0
    while pos < n_words and pos < n_source and words[pos] == source[pos]:
        pos += 1
    yield pos, pos, 0

    word_positions = defaultdict(list)
    run_starts = defaultdict(list)
    for index, word in enumerate(source[pos:], pos):
        word_positions[word].append(index)
        if word != source[index - 1]:
            run_starts[word].append(index)
    visited_ends = set()
    best_costs = {}
    queue = [(0, pos, pos)]
    furthest = (pos, pos)
    while queue:
        edits, pos, source_pos = heappop(queue)
        while (
            pos < n_words and source_pos < n_source and words[pos] == source[source_pos]
        ):
            pos, source_pos = pos + 1, source_pos + 1
        if (pos, source_pos) in visited_ends:
            continue
        visited_ends.add((pos, source_pos))
        if pos > furthest[0] or source_pos > furthest[1]:
            yield pos, source_pos, edits
            furthest = max(furthest, (pos, source_pos))
        gap = min(max_gap, max_edits - edits)
        prev_word = None
        lookahead = source[source_pos : source_pos + gap + 1]
        for skipped, word in enumerate(words[pos : pos + gap + 1]):
            if word in word_positions and word in lookahead:
                # When both texts repeat a word, a matching run can only start at its first occurrence in either.
                candidates = (
                    run_starts[word] if word == prev_word else word_positions[word]
                )
                in_window = candidates[
                    bisect_right(candidates, source_pos) : bisect_right(
                        candidates, source_pos + gap
                    )
                ]
                for index in (
                    [source_pos, *in_window] if word == lookahead[0] else in_window
                ):
                    cost = edits + max(skipped, index - source_pos)
                    start = (pos + skipped, index)
                    is_within_run = (
                        index > source_pos and prev_word == source[index - 1]
                    )
                    if not is_within_run and cost < best_costs.get(
                        start, max_edits + 1
                    ):
                        best_costs[start] = cost
                        heappush(queue, (cost, *start))
            prev_word = word


def extension_costs(
    words: np.ndarray,
    source: np.ndarray,
    max_edits: int,
    edit_cost: int,
    skip_cost: int,
) -> np.ndarray:
    """Return the minimum cost of prefix alignments ending in a match, per word count (row) and text pair (column).

    A source-only word costs ``skip_cost`` and any other edit costs ``edit_cost``. Costs are capped just above that
    of ``max_edits`` edits. The last row is at the cap for all pairs and represents all subsequent rows.
    """
    (length, n_pairs), cost_cap = words.shape, edit_cost * max_edits + 1
    dtype = np.min_scalar_type(2 * cost_cap + edit_cost).type
    words, source = (np.vstack([text[:1], text]) for text in (words, source))
    words, reversed_source = np.ascontiguousarray(words), np.ascontiguousarray(
        source[::-1]
    )
    # Fill the DP table by antidiagonal, since cells on the same antidiagonal are independent.
    prev2, prev, current = np.full((3, length + 3, n_pairs), cost_cap, dtype)
    min_costs = np.full((length + 2, n_pairs), cost_cap, dtype)
    cap_matrix = min_costs.copy()
    min_costs[0] = prev[1] = 0
    edit_penalty, skip_penalty, cap_penalty = (
        np.array(cost, dtype) for cost in (edit_cost, skip_cost, cost_cap)
    )
    for antidiag in range(1, 2 * length + 1):
        start = max(0, antidiag - length, (antidiag - max_edits + 1) // 2)
        end = min(antidiag, length, (antidiag + max_edits) // 2) + 1
        mismatch = (
            words[start:end]
            != reversed_source[length - antidiag + start : length - antidiag + end]
        ).view(np.uint8)
        diagonal = prev2[start:end]
        best = min_costs[start:end]
        np.minimum(best, diagonal + mismatch * cap_penalty, out=best)
        costs = np.minimum(
            prev[start:end] + edit_penalty, prev[start + 1 : end + 1] + skip_penalty
        )
        np.minimum(costs, diagonal + mismatch * edit_penalty, out=costs)
        np.minimum(costs, cap_matrix[start:end], out=current[start + 1 : end + 1])
        current[start] = current[end + 1] = cost_cap
        if (
            antidiag % 8 == 0
            and min(current[start : end + 1].min(), prev[start : end + 1].min())
            == cost_cap
        ):
            break
        prev2, prev, current = prev, current, prev2
    return min_costs[: np.flatnonzero(min_costs.min(axis=1) < cost_cap)[-1] + 2]


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(second) + 1))
    for item in first:
        prev_row, row = row, [row[0] + 1]
        for column, other in enumerate(second):
            row.append(
                min(
                    prev_row[column] + (item != other),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _extend(words: Sequence, source: Sequence) -> tuple[int, int, int]:
    """Return (length, source length, edits) for the best prefix alignment found by X-drop extension.

    For each edit count, ``wavefront`` maps each diagonal to the furthest position reached on it.
    """
    best_score, best = 0.0, (0, 0, 0)
    wavefront = {0: 0} if len(words) and len(source) else {}
    edits = 0
    while wavefront:
        prev_wavefront, wavefront = wavefront, {}
        for diagonal, pos in prev_wavefront.items():
            end = min(len(words), len(source) - diagonal)
            while pos < end and words[pos] == source[pos + diagonal]:
                pos += 1
            score = pos + diagonal / 2 - EDIT_PENALTY * edits
            if pos > end or score < best_score - X_DROP:
                continue
            if score > best_score:
                best_score = score
                best = (pos, pos + diagonal, edits)
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if next_pos > wavefront.get(next_diagonal, -1):
                    wavefront[next_diagonal] = next_pos
        edits += 1
    return best
