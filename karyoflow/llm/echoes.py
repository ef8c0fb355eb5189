"""Compare runs of a single repeated word as a whole instead of seed by seed.

All seeds in a run are identical, so two runs of the same word match across their entire overlap at every
shift. A matching passage longer than that overlap must also match on a word just outside it.
"""

import numpy as np

from karyoflow.llm.arrays import concat_ranges, run_starts

_SHIFTS_PER_BATCH = 64


class SeedRepeats:
    """Runs of one repeated seed in ``texts`` of word codes, with ``flank_size`` context words on each side.

    Each entry in ``spans`` is a (text index, start, end) tuple locating the seed's occurrences in that text.
    """

    def __init__(
        self,
        texts: list[np.ndarray],
        spans: list[tuple[int, int, int]],
        flank_size: int,
        max_gap: int,
    ):
        self.starts, self.lengths = np.zeros((2, len(texts)), np.int64)
        # Seeds are identified by hash, so a collision can put other words in a span. Such texts cannot be pruned.
        self.is_mixed = np.zeros(len(texts), bool)
        self.max_gap = max_gap
        self.beyond = np.zeros((len(texts), 2, flank_size), np.uint16)
        run_words = np.ones(len(texts), np.uint16)
        for text, start, end in spans:
            words = texts[text]
            is_mismatch = (words != words[start]).tobytes() + b"\1"
            run_start = is_mismatch.rfind(1, 0, start) + 1
            run_end = is_mismatch.find(1, start)
            self.starts[text], self.lengths[text], self.is_mixed[text] = (
                run_start,
                run_end - run_start,
                run_end < end,
            )
            run_words[text] = words[start]
            for side, flank in enumerate(
                (
                    words[:run_start][::-1][:flank_size],
                    words[run_end : run_end + flank_size],
                )
            ):
                self.beyond[text, side, : len(flank)] = flank

        is_run_word = self.beyond == run_words[:, None, None]
        self.n_echoed = is_run_word.sum(axis=2)
        self.resumes = is_run_word[..., : max_gap + 1].any(axis=2)
        self.beyond[is_run_word] = 0
        self._flanks, self._neighbors = _WordCounts(self.beyond), _WordCounts(
            self.beyond[..., : max_gap + 1]
        )

    def n_common(self, text: int) -> np.ndarray:
        """Count the context words shared with each earlier text on each side, excluding the repeated word."""
        return self._flanks.n_common(text)

    def touching(self, text: int) -> np.ndarray:
        """Check each earlier text and side for a shared word, other than the repeated one, within the allowed gap."""
        return self._neighbors.n_common(text) > 0


class _WordCounts:
    """An inverted index of nonzero word code counts per text and side, with entries for each code stored together."""

    def __init__(self, flanks: np.ndarray):
        words = np.sort(flanks).ravel()
        width = flanks.shape[2]
        is_first = run_starts(words)
        is_first[::width] = True
        starts = np.flatnonzero(is_first)
        is_word = words[starts] > 0
        counts = np.diff(starts, append=len(words))[is_word]
        starts = starts[is_word]
        flank_ids = starts // width
        keys = 2 * words[starts].astype(np.int64) + flank_ids % 2
        order = np.argsort(keys, kind="stable")
        self._sides = flank_ids[order]
        self._counts = counts[order]
        self._places = np.argsort(order)
        self._starts = keys[order].searchsorted(keys)
        self._offsets = flank_ids.searchsorted(2 * np.arange(len(flanks) + 1)).tolist()

    def n_common(self, text: int) -> np.ndarray:
        """Count the word codes that ``text`` shares with each earlier text on each side, including duplicates."""
        entries = slice(*self._offsets[text : text + 2])
        positions = self._places[entries]
        starts = self._starts[entries]
        earlier = concat_ranges(starts, n_earlier := positions - starts)
        counts = np.minimum(
            self._counts[earlier], self._counts[positions].repeat(n_earlier)
        )
        return (
            np.bincount(self._sides[earlier], counts, 2 * text)
            .astype(np.int64)
            .reshape(text, 2)
        )


class CandidateFilter:
    """Select which of the first ``n_earlier`` runs could match a passage around a seed of the later run in ``text``.

    The filter has no false negatives.
    """

    def __init__(
        self,
        repeats: SeedRepeats,
        text: int,
        n_earlier: int,
        min_words: int,
        min_identity: float,
    ):
        self._echoes = repeats
        self._text = text
        self._min_words = min_words
        self._least_agreeing = min_words * min_identity - 1e-6
        self._touches = repeats.touching(text)[:n_earlier]
        can_extend = self._touches | repeats.resumes[:n_earlier] | repeats.resumes[text]
        self._is_near = can_extend[:, 0] | can_extend[:, 1]
        self._n_common = repeats.n_common(text)[:n_earlier]
        overlaps = np.minimum(repeats.lengths[:n_earlier], repeats.lengths[text])
        gains = (
            self._n_common + repeats.n_echoed[:n_earlier] + repeats.n_echoed[text]
        ) * can_extend
        self.is_partner = (overlaps >= min_words) | repeats.is_mixed[:n_earlier]
        self.is_partner |= self._is_near & (
            overlaps + gains[:, 0] + gains[:, 1] >= self._least_agreeing
        )
        self._partners = self.is_partner.nonzero()[0]
        self._openings = {}

    def __len__(self) -> int:
        return len(self._partners)

    def could_hold(
        self, position: int, candidates: np.ndarray, candidate_positions: np.ndarray
    ) -> np.ndarray:
        """Check whether the seed at ``position`` could be part of a passage match with each given candidate seed."""
        starts = self._echoes.starts
        return self._fit(
            candidates,
            position - starts[self._text] - candidate_positions + starts[candidates],
        )

    def could_open(self, position: int) -> bool:
        """Check whether the seed at ``position`` could be part of a passage match with any candidate's first seed."""
        if position not in self._openings:
            positions = np.arange(position, position + _SHIFTS_PER_BATCH)
            shifts = np.tile(positions - self._echoes.starts[self._text], len(self))
            can_match = self._fit(
                self._partners.repeat(_SHIFTS_PER_BATCH), shifts
            ).reshape(-1, _SHIFTS_PER_BATCH)
            self._openings = dict(
                zip(positions.tolist(), can_match.any(axis=0).tolist(), strict=True)
            )
        return self._openings[position]

    def _fit(self, candidates: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Check whether enough words could match if the candidate runs start ``shifts`` words after this run."""
        repeats, text = self._echoes, self._text
        length = repeats.lengths[text]
        lengths = repeats.lengths[candidates]
        overlaps = np.minimum(length, shifts + lengths) - np.maximum(shifts, 0)
        can_match = overlaps >= self._min_words
        if len(to_extend := (self._is_near[candidates] & ~can_match).nonzero()[0]):
            text_ids = candidates[to_extend]
            shifts = shifts[to_extend]
            gains = 0
            for side, overhangs in enumerate(
                (shifts, length - lengths[to_extend] - shifts)
            ):
                run_resumes = np.where(
                    overhangs > 0,
                    repeats.resumes[:, side][text_ids],
                    repeats.resumes[text, side],
                )
                can_extend = run_resumes | self._touches[:, side][text_ids] & (
                    abs(overhangs) <= repeats.max_gap
                )
                n_repeats = np.maximum(overhangs, 0) + repeats.n_echoed[text, side]
                n_other_repeats = (
                    np.maximum(-overhangs, 0) + repeats.n_echoed[:, side][text_ids]
                )
                gains = gains + can_extend * (
                    self._n_common[:, side][text_ids]
                    + np.minimum(n_repeats, n_other_repeats)
                )
            can_match[to_extend] = (gains > 0) & (
                overlaps[to_extend] + gains >= self._least_agreeing
            )
        return can_match | repeats.is_mixed[candidates]
