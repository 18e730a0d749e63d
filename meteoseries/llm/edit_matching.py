"""Approximate multi-pattern matching with a maximum edit distance (budget) per pattern.

A pattern with a budget of k edits is split into k + 1 seeds. By the pigeonhole principle, any match
contains at least one seed unchanged, and an Aho-Corasick automaton finds these. Likewise, a match contains
some run of g adjacent seeds with fewer than g edits. Runs fit in 64 bits, so a vectorized version of Myers'
bit-parallel algorithm (1999) prefilters hits by their enclosing run. The few remaining candidates are
verified against the full pattern.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import numpy as np
from ahocorasick import STORE_INTS, Automaton

from meteoseries.llm.batches import slices_by_size
from meteoseries.llm.words import concat_ranges

_RUN_BITS = 64
# The prefilter hashes characters into this many classes. Collisions can only cause false positives.
_CLASSES = 128
_HITS_AT_ONCE = 1 << 14


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(masks[char], v_pos, v_neg)
        v_pos = v_pos & full_mask
        v_neg = v_neg & full_mask
        distance += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        min_distance = min(min_distance, distance)
        if not min_distance:
            break
    return min_distance


def _myers_step(match_mask, v_pos, v_neg):
    """Advance Myers' recurrence by one character, returning the vertical and horizontal +1/-1 delta bit vectors."""
    diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diagonal | v_pos)
    h_neg = v_pos & diagonal
    return (
        (h_neg << 1) | ~(diagonal | (h_pos << 1)),
        diagonal & (h_pos << 1),
        h_pos,
        h_neg,
    )


class PatternIndex:
    """Search index over the seeds and runs of `patterns`. Each budget must be less than its pattern's length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self._patterns, self._budgets = patterns, budgets
        runs, postings = [], defaultdict(list)
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, budgets)):
            seed_bounds = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            seeds_per_run = max(1, _RUN_BITS // -(-len(pattern) // (budget + 1)))
            for first_seed in range(0, budget + 1, seeds_per_run):
                run_bounds = seed_bounds[first_seed : first_seed + seeds_per_run + 1]
                for start, end in pairwise(run_bounds):
                    postings[pattern[start:end]].append(
                        (len(runs), end - 1 - run_bounds[0])
                    )
                runs.append(
                    (
                        pattern[run_bounds[0] : run_bounds[-1]][:_RUN_BITS],
                        pattern_id,
                        run_bounds[0],
                        len(run_bounds) - 2,
                    )
                )

        self._masks = np.zeros((len(runs), _CLASSES), np.uint64)
        texts, *columns = zip(*runs)
        self._run_pattern, self._run_start, self._run_budget = map(np.array, columns)
        self._run_length = lengths = np.array([len(text) for text in texts])
        mask_indices = np.repeat(np.arange(len(runs)), lengths), _encode_char_classes(
            "".join(texts)
        )
        np.bitwise_or.at(
            self._masks,
            mask_indices,
            np.uint64(1) << concat_ranges(lengths).view(np.uint64),
        )

        self._automaton = Automaton(STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._use_count = np.array(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._first_use = np.cumsum(self._use_count) - self._use_count
        self._use_run, self._use_end = np.transpose(
            list(chain.from_iterable(postings.values()))
        )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, minimum edit distance) for each pair within the edit budget."""
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        candidates = defaultdict(set)
        for hits, runs, run_starts in self._matching_runs("\n".join(texts)):
            text_ids = np.searchsorted(text_offsets, hits, side="right") - 1
            pattern_starts = run_starts - self._run_start[runs] - text_offsets[text_ids]
            for text_id, pattern, start in zip(
                text_ids.tolist(),
                self._run_pattern[runs].tolist(),
                pattern_starts.tolist(),
            ):
                candidates[text_id, pattern].add(start)
        for (text_id, pattern_id), starts in candidates.items():
            pattern, budget = self._patterns[pattern_id], self._budgets[pattern_id]
            regions = _merge_search_regions(
                sorted(starts), budget, len(pattern) + budget
            )
            distance = min(
                substring_edit_distance(pattern, texts[text_id][start:end])
                for start, end in regions
            )
            if distance <= budget:
                yield text_id, pattern_id, distance

    def _matching_runs(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (seed end offsets, run indices, implied run starts) for hits that pass the prefilter."""
        classes = _encode_char_classes(text)
        hit_iter = self._automaton.iter(text)
        while len(
            flat_hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, _HITS_AT_ONCE)), int
            )
        ):
            ends, seed_ids = flat_hits.reshape(-1, 2).T
            for chunk in slices_by_size(self._use_count[seed_ids], _HITS_AT_ONCE):
                counts = self._use_count[seed_ids[chunk]]
                posting_ids = np.repeat(
                    self._first_use[seed_ids[chunk]], counts
                ) + concat_ranges(counts)
                hits = np.repeat(ends[chunk], counts)
                runs = self._use_run[posting_ids]
                run_starts = hits - self._use_end[posting_ids]
                within_budget = (
                    self._run_distances(classes, runs, run_starts)
                    <= self._run_budget[runs]
                )
                yield hits[within_budget], runs[within_budget], run_starts[
                    within_budget
                ]

    def _run_distances(
        self, classes: np.ndarray, runs: np.ndarray, run_starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._run_length[runs]
        budgets = self._run_budget[runs]
        masks = self._masks.ravel()
        high_bit = (lengths - 1).view(np.uint64)
        row_offsets = runs * _CLASSES
        starts = run_starts - budgets
        v_neg = np.zeros(len(runs), np.uint64)
        v_pos = ~v_neg
        distances = lengths.astype(np.uint64)
        min_distances = distances.copy()
        for step in range((lengths + 2 * budgets).max()):
            v_pos, v_neg, h_pos, h_neg = _myers_step(
                masks[row_offsets + classes.take(starts + step, mode="clip")],
                v_pos,
                v_neg,
            )
            distances += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances.view(np.int64)


def _encode_char_classes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _CLASSES


def _merge_search_regions(
    starts: Sequence[int], before: int, after: int
) -> list[list[int]]:
    """Build the interval [start - before, start + after) for each of the sorted `starts`, merging overlaps."""
    regions = []
    for start in starts:
        if not regions or start - before > regions[-1][1]:
            regions.append([max(0, start - before), 0])
        regions[-1][1] = start + after
    return regions
