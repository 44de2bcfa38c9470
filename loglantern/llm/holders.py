"""Find earlier occurrences of a seed run that also match the surrounding passage.

Each query run ("seeker") is matched against the earlier source runs ("holders") that share a seed
with it. A query with few sources is extended against all of them. Otherwise, rare words and
bigrams are selected on both sides of the query, each costing one edit in a source that lacks it.
If a source lacking all of them cannot match, only sources containing at least one are candidates,
which prunes most occurrences of a common phrase. Candidates are extended in batches.

A single-word repetition ("stutter") has no rare words. Within one, a source can only extend the
match if its repetition is longer than all earlier ones, so those few sources are candidates too.
"""

import heapq
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from loglantern.llm.chaining import EDIT_COST, END_EDITS, WORDS_PER_EDIT, extend_anchors
from loglantern.llm.seeds import GOLDEN_RATIO, WORD_BYTES
from loglantern.llm.tasks import slice_by_size

HOLDERS_AT_ONCE = 1 << 15
QUERY_BATCH_SIZE = 1 << 11
PAIR_BATCH_SIZE = 1 << 18
# Once this many queries are buffered, search them before reading the next group.
HELD_SEEKERS = 1 << 16

# Up to this many sources, extending all of them is faster than an index lookup.
FEW_HOLDERS = 24
# Initial frequency threshold for rare words, and the factor it grows by when needed.
RARITY_STEP = 4
UNREACHABLE = -(1 << 20)

# Role bit flags. A GUEST run is reported as a source by another group, so not by this one.
SEEKS, GUEST = 1, 2


class SeedRuns:
    """A columnar batch of seed runs, with their context words concatenated into one array.

    Runs in a ``group`` have the same seed at the same ``offset``. A run's core spans its seed
    words, plus the whole single-word repetition if its last seed falls within one.
    """

    def __init__(self, rows: list[tuple], seed_words: int):
        *numeric_columns, contexts = zip(*rows)
        self.group, self.number, self.position, self.role = np.array(
            numeric_columns[:4]
        )
        self.offset, self.length, context_offset = np.array(numeric_columns[4:])
        self.words = np.frombuffer(b"".join(contexts), "<u4")
        self.end = np.cumsum([len(context) // WORD_BYTES for context in contexts])
        self.start = np.append(0, self.end[:-1])
        self.seed = self.start + context_offset
        self._last = self.seed + self.length - 1
        self._back, self._on = self._repeated(-1, gap=0), self._repeated(1, gap=0)
        self.stutters = self._on + 1 >= seed_words
        self.core = np.minimum(self.seed, self._last - self._back * self.stutters)
        self.core_end = self._last + np.maximum(self._on + 1, seed_words)

    def longest_stutters(self) -> np.ndarray:
        """Return runs whose repetition extends further left or right than all earlier ones."""
        rows = np.flatnonzero(self.stutters)
        seed_keys = self.group[rows] << 32 | (self.offset + self.length)[rows]
        order = np.argsort(seed_keys, kind="stable")
        rows, seed_keys, is_longest = (
            rows[order],
            seed_keys[order],
            np.zeros(len(rows), bool),
        )
        for step, contiguous_extents in (-1, self._back), (1, self._on):
            extents = self._repeated(step, gap=END_EDITS)
            is_longest |= _exceeds_running_max(
                seed_keys, extents[rows], contiguous_extents[rows]
            )
        return np.sort(rows[is_longest])

    def _repeated(self, step: int, gap: int) -> np.ndarray:
        """Measure how far the last seed's first word repeats, with gaps of up to ``gap`` words."""
        extents = np.zeros(len(self.seed), int)
        rows = np.arange(len(self.seed))
        for distance in count(1):
            positions = self._last[rows] + step * distance
            active = (self.start[rows] <= positions) & (positions < self.end[rows])
            active &= distance - extents[rows] <= gap + 1
            rows, positions = rows[active], positions[active]
            if not len(rows):
                return extents
            extents[rows[self.words[positions] == self.words[self._last[rows]]]] = (
                distance
            )


class WordOffsetIndex:
    """An inverted index from a word or bigram at an approximate offset to its runs."""

    def __init__(self, runs: SeedRuns, rows: np.ndarray, reach: int, drift: int):
        starts = np.maximum(runs.start, runs.core - reach - drift)
        sizes = np.minimum(runs.end, runs.core_end + reach + drift) - starts
        self._drift = drift
        self._origin = int((runs.seed - starts).max())
        self._last = int((runs.offset + sizes).max()) + self._origin
        self._row_bits = len(runs.group).bit_length()
        self._low_bits = self._row_bits + self._last.bit_length()
        self._keys = np.empty(2 * sizes[rows].sum(), np.uint64)
        cursor = 0
        for batch in slice_by_size(rows, pa.array(sizes[rows]), PAIR_BATCH_SIZE):
            positions = _concat_ranges(starts[batch], sizes[batch])
            row = np.repeat(batch, sizes[batch])
            word = runs.words[positions]
            group = runs.group[row]
            low_bits = self._slot(
                positions + (runs.offset - runs.seed)[row]
            ) | row.astype(np.uint64)
            for prev_word in 0, runs.words[positions - 1]:
                self._keys[cursor : cursor + len(row)] = (
                    self._token(group, prev_word, word) | low_bits
                )
                cursor += len(row)
        self._keys.sort()

    def find(
        self,
        group: np.ndarray,
        before: np.ndarray | int,
        word: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Return the start and count of each word's index entries.

        ``before`` is the preceding word, or 0 to match any.
        """
        token = self._token(group, before, word)
        lower_bounds = (token | self._slot(offset - self._drift)).ravel()
        upper_bounds = (token | self._slot(offset + self._drift + 1)).ravel()
        order = np.argsort(lower_bounds)
        ranges = np.empty((2, token.size), int)
        starts = np.searchsorted(self._keys, lower_bounds[order])
        ranges[0, order] = starts
        ranges[1, order] = np.searchsorted(self._keys, upper_bounds[order]) - starts
        return ranges.reshape(2, *token.shape)

    def rows(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the run indices stored in the given ranges of index entries."""
        return (
            self._keys[_concat_ranges(starts, sizes)] & (1 << self._row_bits) - 1
        ).astype(int)

    def _token(
        self, group: np.ndarray, before: np.ndarray | int, word: np.ndarray
    ) -> np.ndarray:
        mixed = (group.astype(np.uint64) * GOLDEN_RATIO + before) * GOLDEN_RATIO + word
        return mixed * GOLDEN_RATIO >> self._low_bits << self._low_bits

    def _slot(self, offset: np.ndarray) -> np.ndarray:
        return (
            np.clip(offset + self._origin, 0, self._last).astype(np.uint64)
            << self._row_bits
        )


class CandidateSearch:
    """Matches query runs (those not yet cut) against earlier runs that share a seed with them."""

    def __init__(self, seed_words: int, min_words: int, margin: int):
        self._seed_words = seed_words
        self._min_words = min_words
        self._margin = margin
        self._edits = min_words // WORDS_PER_EDIT
        # This window beside a core fits more bigrams than the shortest passage's edit budget.
        self._reach = 2 * (self._edits + 2)

    def matches(self, stream: Iterator[tuple]) -> Iterator[tuple]:
        """Yield a single-seed run for each source that extends the passages around that seed.

        Input rows contain the three group keys, the role, the restart flag (``fresh``),
        ``number``, ``position``, ``offset``, ``length``, the seed's offset in the context, and the
        context. Queries come first in each group, and both queries and sources are in corpus
        order. Only the queries are fully buffered in memory.

        Each output run ends with its passage's left and right extent from the seed, in words.
        """
        queries, sources, max_extents = [], [], {}
        get_run_fields = itemgetter(5, 6, 3, 7, 8, 9, 10)
        for group, (_, rows) in enumerate(groupby(stream, itemgetter(0, 1, 2))):
            if len(queries) >= HELD_SEEKERS:
                yield from self._search(queries, sources, max_extents)
                queries, sources, max_extents = [], [], {}
            group_queries, queries_as_sources, other_sources, seen = [], [], (), set()
            for row in rows:
                if not row[3] & SEEKS:
                    other_sources = (
                        (group, *get_run_fields(r)) for r in chain([row], rows)
                    )
                    break
                group_queries.append(((group, *get_run_fields(row)), row[4]))
                if not row[3] & GUEST:
                    queries_as_sources.append(group_queries[-1][0])
            queries += group_queries
            for source in heapq.merge(queries_as_sources, other_sources):
                # Deduplicate sources: a repeated context cannot extend the match any further.
                if source[4:] in seen:
                    continue
                seen.add(source[4:])
                sources.append(source)
                if len(sources) == HOLDERS_AT_ONCE:
                    yield from self._search(queries, sources, max_extents)
                    queries = [q for q in group_queries if q[0] > source]
                    sources = []
                    seen = set()
                    max_extents = {
                        key: span
                        for key, span in max_extents.items()
                        if key[0] == group
                    }
        yield from self._search(queries, sources, max_extents)

    def _search(
        self, seekers: list[tuple], holders: list[tuple], max_extents: dict
    ) -> Iterator[tuple]:
        if not seekers or not holders:
            return
        rows, is_restart = zip(*seekers)
        queries = SeedRuns(rows, self._seed_words)
        sources = SeedRuns(holders, self._seed_words)
        is_restart = np.array(is_restart)
        for query_idx, source_idx in self._candidates(queries, sources):
            shift = sources.offset[source_idx] - queries.offset[query_idx]
            overlaps = (shift < queries.length[query_idx]) & (
                -shift < sources.length[source_idx]
            )
            query_idx = query_idx[overlaps]
            source_idx = source_idx[overlaps]
            shift = shift[overlaps]
            query_pos = queries.seed[query_idx] + shift.clip(0)
            source_pos = sources.seed[source_idx] + (-shift).clip(0)
            # A source sharing the previous word was already tried there, unless the run restarts.
            untried = queries.words[query_pos - 1] != sources.words[source_pos - 1]
            untried |= (source_pos == sources.start[source_idx]) | is_restart[
                query_idx
            ] & (shift <= 0)
            pairs = np.array([query_idx, query_pos, source_idx, source_pos])[:, untried]
            yield from self._aligned(queries, sources, pairs, max_extents)

    def _aligned(
        self, queries: SeedRuns, sources: SeedRuns, pairs: np.ndarray, max_extents: dict
    ) -> Iterator[tuple]:
        query_idx, query_pos, source_idx, source_pos = pairs
        query_spans = self._around(queries, query_idx, query_pos)
        source_spans = self._around(sources, source_idx, source_pos)
        _, extents = extend_anchors(
            queries.words, query_spans, sources.words, source_spans, self._min_words
        )
        matched = np.flatnonzero(extents.any(axis=0))
        matched = matched[np.argsort(query_pos[matched], kind="stable")]
        extends_left, extends_right = (
            _exceeds_running_max(query_pos[matched], side, side)
            for side in extents[:, matched]
        )
        matched = matched[extends_left | extends_right]
        query_idx, query_pos, source_idx, source_pos = pairs[:, matched]
        query_keys = (
            queries.group[query_idx],
            queries.number[query_idx],
            queries.position[query_idx] + query_pos - queries.seed[query_idx],
        )
        source_keys = (
            sources.number[source_idx],
            sources.position[source_idx] + source_pos - sources.seed[source_idx],
        )
        columns = (
            np.transpose(arrays).tolist()
            for arrays in (query_keys, source_keys, extents[:, matched])
        )
        for query_key, source_key, extent, role in zip(
            *columns, sources.role[source_idx].tolist()
        ):
            prev_extent = max_extents.get(tuple(query_key), (0, 0))
            if (new_extent := tuple(map(max, prev_extent, extent))) != prev_extent:
                max_extents[tuple(query_key)] = new_extent
                if not role & GUEST:
                    yield *query_key[1:], *source_key, 1, 1, *extent

    def _around(
        self, runs: SeedRuns, rows: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        start = np.maximum(runs.start[rows], seeds - self._margin)
        end = np.minimum(runs.end[rows], seeds + self._seed_words + self._margin)
        return np.array([start, seeds, end])

    def _candidates(
        self, queries: SeedRuns, sources: SeedRuns
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, source) index pairs where the source is in an earlier document.

        All pairs for a query are in the same batch, in order.
        """
        doc_numbers, rank = np.unique(
            np.append(queries.number, sources.number), return_inverse=True
        )
        sort_keys = np.append(queries.group, sources.group) * len(doc_numbers) + rank
        first = np.searchsorted(sources.group, queries.group)
        end = np.searchsorted(sort_keys[len(first) :], sort_keys[: len(first)])
        source_counts = end - first
        full_scan = source_counts <= FEW_HOLDERS
        lookup_rows = np.flatnonzero(~full_scan)
        indexed_rows = np.flatnonzero(
            np.isin(sources.group, queries.group[lookup_rows])
        )
        index = WordOffsetIndex(sources, indexed_rows, self._reach, self._edits)
        longest_repeats = sources.longest_stutters()
        repeat_starts = np.searchsorted(longest_repeats, first)
        repeat_counts = (
            np.searchsorted(longest_repeats, end) - repeat_starts
        ) * queries.stutters
        for offset in range(0, len(lookup_rows), QUERY_BATCH_SIZE):
            rows = lookup_rows[offset : offset + QUERY_BATCH_SIZE]
            starts, sizes, unprunable = self._rare_entries(queries, rows, index)
            totals = sizes.sum(axis=1)
            full_scan[rows] = unprunable | (totals > FEW_HOLDERS * source_counts[rows])
            prunable_idx = np.flatnonzero(~full_scan[rows])
            for batch in slice_by_size(
                prunable_idx, pa.array(totals[prunable_idx]), PAIR_BATCH_SIZE
            ):
                batch_rows = rows[batch]
                query_idx = np.append(
                    np.repeat(batch_rows, totals[batch]),
                    np.repeat(batch_rows, repeat_counts[batch_rows]),
                )
                source_idx = index.rows(starts[batch].ravel(), sizes[batch].ravel())
                source_idx = np.append(
                    source_idx,
                    longest_repeats[
                        _concat_ranges(
                            repeat_starts[batch_rows], repeat_counts[batch_rows]
                        )
                    ],
                )
                pairs = np.sort(
                    (query_idx << 32 | source_idx)[
                        (first[query_idx] <= source_idx) & (source_idx < end[query_idx])
                    ]
                )
                yield np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
        rows = np.flatnonzero(full_scan)
        for batch in slice_by_size(
            rows, pa.array(source_counts[rows]), PAIR_BATCH_SIZE
        ):
            yield np.repeat(batch, source_counts[batch]), _concat_ranges(
                first[batch], source_counts[batch]
            )

    def _rare_entries(
        self, runs: SeedRuns, rows: np.ndarray, index: WordOffsetIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's candidate index ranges and whether pruning is impossible for it.

        If a run can be pruned, a matching source must appear in at least one of its ranges.
        """
        seed, group = runs.seed[rows], runs.group[rows]
        core = runs.core[rows]
        core_end = runs.core_end[rows]
        core_length = core_end - core
        # Passages entirely within a single-word repetition are covered by the longest repetitions.
        min_extension = np.maximum(
            self._min_words - core_length, (runs.stutters & (runs.length == 1))[rows]
        )
        # Array axes are (distance from the core, side, run).
        distances = np.arange(self._reach)[:, None]
        positions = np.stack([core - 1 - distances, core_end + distances], axis=1)
        in_bounds = (runs.start[rows] <= positions) & (positions < runs.end[rows])
        shift = runs.offset[rows] - seed
        bigram_ends = positions + [[1], [0]]
        word, *bigram = (
            runs.words.take(pos, mode="clip")
            for pos in (positions, bigram_ends - 1, bigram_ends)
        )
        word_ranges = index.find(group, 0, word, positions + shift)
        starts, counts = np.stack(
            [word_ranges, index.find(group, *bigram, bigram_ends + shift)], axis=1
        )

        sizes = np.zeros_like(counts)
        unprunable = np.ones(len(rows), bool)
        for step in count(1):
            pending = np.flatnonzero(unprunable)
            pending_counts = counts.take(pending, axis=-1)
            is_rare = pending_counts <= RARITY_STEP**step
            selected, unprunable[pending] = self._picked(
                is_rare,
                in_bounds.take(pending, axis=-1),
                core_length[pending],
                min_extension[pending],
            )
            sizes[..., pending] = pending_counts * selected
            if is_rare.all() or not unprunable.any():
                return (
                    starts.reshape(-1, len(rows)).T,
                    sizes.reshape(-1, len(rows)).T,
                    unprunable,
                )

    def _picked(
        self,
        is_rare: np.ndarray,
        in_bounds: np.ndarray,
        core_length: np.ndarray,
        min_extension: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select non-overlapping rare words and bigrams, and flag runs that can match without them."""
        selected = np.zeros_like(is_rare)
        shape = in_bounds.shape[1:]
        # For each extension length, the number of words beyond the minimum its edits require.
        slack = np.zeros((len(in_bounds) + 2, *shape), np.int32)
        slack[-1] = UNREACHABLE
        edits, consecutive_edits, best_score = np.zeros((3, *shape), np.int32)
        active = np.ones(shape, bool)
        unselected = np.zeros(shape, bool)
        for distance, (word, bigram) in enumerate(zip(*is_rare)):
            active &= in_bounds[distance] & (consecutive_edits <= END_EDITS)
            word, bigram = selected[:, distance] = (
                active & word,
                active & unselected & bigram & ~word,
            )
            unselected = ~(word | bigram)
            edits = edits + ~unselected
            consecutive_edits = (consecutive_edits + 1) * word
            # An extension can only end where it scores at least as well as before each of its edits.
            score = distance + 1 - EDIT_COST * edits
            best_score = np.where(
                unselected, best_score, np.maximum(best_score, score + word)
            )
            can_end = active & (score >= best_score)
            slack[distance + 1] = np.where(
                can_end, distance + 1 - WORDS_PER_EDIT * edits, UNREACHABLE
            )
        max_right_slack = np.maximum.accumulate(slack[::-1, 1])[::-1]
        min_right_length = (min_extension - np.arange(len(slack))[:, None]).clip(
            0, len(slack) - 1
        )
        total_slack = (
            slack[:, 0]
            + core_length
            + np.take_along_axis(max_right_slack, min_right_length, axis=0)
        )
        return selected, (total_slack >= 0).any(axis=0) | (
            active & (edits <= self._edits)
        ).any(axis=0)


def _exceeds_running_max(
    keys: np.ndarray, values: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Check whether each value exceeds all earlier ``thresholds`` for its key. Keys must ascend."""
    # Offset each key's values above those of earlier keys, so one running maximum covers all keys.
    key_offsets = np.unique(keys, return_inverse=True)[1] << 32
    return (
        key_offsets + values
        > np.maximum.accumulate(np.append(-1, key_offsets + thresholds))[:-1]
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
