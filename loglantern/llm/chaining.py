"""Collinear chaining of seed matches between two word sequences, and alignment along a chain."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise, product
from math import inf

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The start positions of a seed match: (text position, source position).
Anchor = tuple[int, int]

# A passage may have at most one edit per this many words, i.e. a minimum similarity of 0.8.
WORDS_PER_EDIT = 5

# Edit limits that end a passage when exceeded: edits in the gap between two anchors, and
# consecutive edits when extending past the outermost anchors.
GAP_EDITS = 16
END_EDITS = 4

# An extension scores one per word minus this penalty per edit, so it needs a match for every edit.
EDIT_COST = 2

ANCHOR_BATCH_SIZE = 1 << 13
WORD_BATCH_SIZE = 16
UNREACHED = -(1 << 20)


class PrefixMaxima:
    """A Fenwick tree for prefix-maximum queries over ``(value, index)`` entries."""

    def __init__(self, slots: int):
        self._nodes = [(-inf, -1)] * (slots + 1)

    def put(self, slot: int, entry: tuple[float, int]) -> None:
        """Record an entry at a zero-based slot."""
        node = slot + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def before(self, slot: int) -> tuple[float, int]:
        """Return the maximum entry strictly before ``slot``."""
        best = self._nodes[0]
        while slot:
            best = max(best, self._nodes[slot])
            slot &= slot - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], reward: int
) -> Iterator[list[Anchor]]:
    """Split anchors sorted by text position into collinear chains, highest score first.

    A chain scores ``reward`` per anchor, minus one per word spanned in either sequence. This
    penalty is separable by anchor, so the best predecessor is a prefix maximum, found in O(log n).
    """
    if anchors and all(
        0 < d - b < reward - (c - a) for (a, b), (c, d) in pairwise(anchors)
    ):
        yield list(anchors)
        return
    slots = {
        pos: slot
        for slot, pos in enumerate(sorted({source_pos for _, source_pos in anchors}))
    }
    if len(slots) == 1:
        yield from ([anchor] for anchor in anchors)
        return
    tree = PrefixMaxima(len(slots))
    scores = []
    parents = []
    for index, (text_pos, source_pos) in enumerate(anchors):
        best, parent = tree.before(slots[source_pos])
        prefix_score = best - text_pos - source_pos
        scores.append(reward + max(prefix_score, 0))
        parents.append(parent if prefix_score > 0 else -1)
        tree.put(slots[source_pos], (scores[-1] + text_pos + source_pos, index))
    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = parents[index]
        if chain:
            yield chain[::-1]


@dataclass
class Passage:
    """An aligned word range ``[start, end)`` of a text, with its edit count against the source."""

    start: int
    end: int
    edits: int


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    seed_words: int,
    min_words: int,
) -> Iterator[Passage]:
    """Align the gaps between anchors, split at gaps over the edit limit, and extend both ends."""
    first = last = None
    edits = 0
    for text_pos, source_pos in chain:
        if (
            words[text_pos : text_pos + seed_words]
            != source[source_pos : source_pos + seed_words]
        ):
            continue
        if first:
            max_edits = min(
                GAP_EDITS, (text_pos + seed_words - first[0]) // WORDS_PER_EDIT - edits
            )
            gap_edits = edit_distance(
                words[last[0] : text_pos], source[last[1] : source_pos], max_edits
            )
            if gap_edits is not None:
                last = (text_pos, source_pos)
                edits = edits + gap_edits
                continue
            yield _extend_passage(words, source, first, last, edits, min_words)
        first = (text_pos, source_pos)
        last = (text_pos, source_pos)
        edits = 0
    if first:
        yield _extend_passage(words, source, first, last, edits, min_words)


def _extend_passage(
    words: list[int],
    source: list[int],
    first: Anchor,
    last: Anchor,
    edits: int,
    min_words: int,
) -> Passage:
    """Return the best extension meeting the similarity threshold and, if possible, ``min_words``."""

    def sort_key(passage: Passage) -> tuple:
        length = passage.end - passage.start
        is_similar = WORDS_PER_EDIT * passage.edits <= length
        return (
            is_similar,
            length >= min_words,
            length - EDIT_COST * passage.edits,
            -passage.edits,
        )

    # An extension is bounded by the remaining source length plus its insertions.
    min_start = max(0, first[0] - 2 * first[1])
    max_end = last[0] + 2 * (len(source) - last[1])
    backward = _iter_extensions(
        words[min_start : first[0]][::-1], source[: first[1]][::-1]
    )
    forward = _iter_extensions(words[last[0] : max_end], source[last[1] :])
    passages = (
        Passage(
            first[0] - backward_len,
            last[0] + forward_len,
            edits + backward_edits + forward_edits,
        )
        for (backward_len, backward_edits), (forward_len, forward_edits) in product(
            backward, forward
        )
    )
    return max(passages, key=sort_key)


def _iter_extensions(words: list[int], source: list[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(length, edits)`` for each aligned prefix that ties or beats the best score so far."""
    best_length = best_edits = 0
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        max_offset = max(wavefront)
        if max_offset - EDIT_COST * edits >= best_length - EDIT_COST * best_edits:
            best_length, best_edits = max_offset, edits
            yield best_length, best_edits
        if edits - best_edits >= END_EDITS or max_offset == len(words):
            break


def edit_distance(words: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``max_edits``."""
    if words == source:
        return 0
    diagonal = len(source) - len(words)
    if abs(diagonal) <= max_edits:
        for edits, wavefront in enumerate(
            islice(_iter_wavefronts(words, source), max_edits + 1)
        ):
            if abs(diagonal) <= edits and wavefront[edits + diagonal] == len(words):
                return edits
    return None


def _iter_wavefronts(words: list[int], source: list[int]) -> Iterator[list[int]]:
    """Yield the furthest-reaching word offsets on diagonals -e to e, for e = 0, 1, 2... edits."""
    size = len(words)
    source_size = len(source)
    padded = [0, UNREACHED, UNREACHED]
    for edits in count():
        wavefront = []
        for diagonal, offset, same_offset, upper_offset in zip(
            count(-edits), padded, padded[1:], padded[2:]
        ):
            if same_offset >= offset:
                offset = same_offset + 1
            if upper_offset >= offset:
                offset = upper_offset + 1
            end = size if size + diagonal < source_size else source_size - diagonal
            while offset < end and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront.append(offset if offset < end else end)
        yield wavefront
        padded = [UNREACHED, UNREACHED, *wavefront, UNREACHED, UNREACHED]


def extend_anchors(
    words: np.ndarray,
    bounds: np.ndarray,
    source: np.ndarray,
    source_bounds: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Compute the maximum and selected extension lengths, backward and forward, for many anchors.

    The selected lengths match ``align_chain`` on a single-anchor chain, and are zero if the
    passage is shorter than ``min_words``. Each bounds array has three rows: segment start, anchor
    position and segment end.
    """
    max_lengths, selected = extents = np.zeros((2, 2, bounds.shape[1]), np.int32)
    for offset in range(0, bounds.shape[1], ANCHOR_BATCH_SIZE):
        batch = slice(offset, offset + ANCHOR_BATCH_SIZE)
        (start, text_pos, end), (source_start, source_pos, source_end) = (
            bounds[:, batch],
            source_bounds[:, batch],
        )
        backward = _compute_extension_lengths(
            (words[::-1], len(words) - text_pos, text_pos - start),
            (source[::-1], len(source) - source_pos, source_pos - source_start),
        )
        forward = _compute_extension_lengths(
            (words, text_pos, end - text_pos),
            (source, source_pos, source_end - source_pos),
        )
        max_lengths[:, batch] = backward.max(axis=0), forward.max(axis=0)
        eligible = np.flatnonzero(max_lengths[:, batch].sum(axis=0) >= min_words)
        selected[:, offset + eligible] = _select_best_extensions(
            backward[:, eligible], forward[:, eligible], min_words
        )
    return extents


def _select_best_extensions(
    backward: np.ndarray, forward: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the lengths ``_extend_passage`` would select per anchor, or zeros if too short."""
    anchors = np.arange(backward.shape[1])
    selected = np.zeros((2, len(anchors)), np.int32)
    best_scores = np.zeros(len(anchors), np.int32)
    for backward_edits, backward_len in enumerate(backward):
        edits = backward_edits + np.arange(len(forward), dtype=np.int32)[:, None]
        length = backward_len + forward
        scores = (length - EDIT_COST * edits) * (len(backward) + len(forward)) - edits
        scores *= length >= np.maximum(min_words, WORDS_PER_EDIT * edits)
        forward_edits = scores.argmax(axis=0)
        improved = np.flatnonzero(scores[forward_edits, anchors] > best_scores)
        best_scores[improved] = scores[forward_edits[improved], improved]
        selected[:, improved] = (
            backward_len[improved],
            forward[forward_edits[improved], improved],
        )
    return selected


def _compute_extension_lengths(
    text_segments: tuple[np.ndarray, ...], source_segments: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute all ``_iter_extensions`` lengths, indexed by edit count and segment.

    Each argument is a ``(words, starts, sizes)`` tuple.
    """
    (words, starts, sizes), (source, source_starts, source_sizes) = (
        text_segments,
        source_segments,
    )
    sizes = sizes.astype(np.int32)
    source_sizes = source_sizes.astype(np.int32)
    lengths, (best_scores, best_edits) = [], np.zeros((2, len(starts)), np.int32)
    active = np.arange(len(starts))
    wavefront = np.zeros((1, len(starts)), np.int32)
    for edits in count():
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
        limits = np.minimum(sizes[active], source_sizes[active] - diagonals)
        wavefront = np.minimum(wavefront, limits)
        text_pos = wavefront + starts[active]
        source_pos = wavefront + diagonals + source_starts[active]
        match_lengths = _common_prefix_lengths(
            words,
            text_pos.ravel(),
            source,
            source_pos.ravel(),
            (limits - wavefront).ravel(),
        )
        wavefront += match_lengths.reshape(wavefront.shape)
        max_offsets = wavefront.max(axis=0)
        is_best = max_offsets - EDIT_COST * edits >= best_scores[active]
        best_scores[active[is_best]], best_edits[active[is_best]] = (
            max_offsets[is_best] - EDIT_COST * edits,
            edits,
        )
        lengths.append(np.full(len(starts), UNREACHED, np.int32))
        lengths[-1][active[is_best]] = max_offsets[is_best]
        can_extend = (edits - best_edits[active] < END_EDITS) & (
            max_offsets < sizes[active]
        )
        if not can_extend.any():
            return np.array(lengths)
        active = active[can_extend]
        prev_wavefront = wavefront.compress(can_extend, axis=1)
        wavefront = np.full((len(prev_wavefront) + 2, len(active)), UNREACHED, np.int32)
        wavefront[2:] = prev_wavefront
        for target in wavefront[1:-1], wavefront[:-2]:
            np.maximum(target, prev_wavefront + 1, out=target)


def _common_prefix_lengths(
    words: np.ndarray,
    text_pos: np.ndarray,
    source: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    text_pos = text_pos[active]
    source_pos = source_pos[active]
    while len(active):
        matched = np.flatnonzero(words[text_pos] == source[source_pos])
        active = active[matched]
        text_pos = text_pos[matched]
        source_pos = source_pos[matched]
        remaining = max_lengths[active] - lengths[active]
        step = np.ones(len(active), np.int32)
        if len(batchable := np.flatnonzero(remaining >= WORD_BATCH_SIZE)):
            windows = sliding_window_view(words, WORD_BATCH_SIZE)[text_pos[batchable]]
            is_match = (
                windows
                == sliding_window_view(source, WORD_BATCH_SIZE)[source_pos[batchable]]
            )
            is_match[:, -1] = False
            step[batchable] = is_match.argmin(axis=1)
        lengths[active] += step
        can_extend = step < remaining
        active = active[can_extend]
        text_pos = (text_pos + step)[can_extend]
        source_pos = (source_pos + step)[can_extend]
    return lengths
