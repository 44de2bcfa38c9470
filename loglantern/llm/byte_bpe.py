"""Byte-level BPE encoding and decoding, using a hierarchical bitmap as the merge priority queue.

Symbols are stored in a linked list. Candidate pairs are bucketed by rank, and find-first-set on
a 64-ary bitmap locates the lowest non-empty bucket. Entries invalidated by an earlier merge are
skipped when dequeued. The input is never rescanned, so a multi-megabyte pre-token costs about as
much per byte as a short word.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import count, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.llm.tasks import map_text_slices, ship_library, slice_by_size

# Pre-tokenization regex of the public 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its pre-token cache once it holds more than this many token IDs.
MAX_CACHED_IDS = 2_000_000

# Bytes of text per batch. A batch's uncached pre-tokens are merged in one pass over the ranks.
MERGE_BATCH_BYTES = 6 << 20

# Sentinel. As a symbol: a pre-token boundary or a slot consumed by a merge. As a rank: no merge.
NONE = -1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    fields = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: it lacks a token for some byte")
    return ranks


def encode(
    text: Column | str, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode text as token IDs, with no special tokens. Null or empty text gives an empty array."""
    merger = Merger(ranks)
    return map_text_slices(
        text, lambda: _Encoder(merger, pattern), "array<int>", MERGE_BATCH_BYTES
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode token IDs to bytes. Return null if the array is null or has a null or unknown ID."""
    ship_library()
    tokens = _tokens_by_rank(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(id_lists, pc.list_value_length(id_lists)):
                yield _decode_token_ids(chunk, tokens)

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(
    text: Column | str, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode and then decode text in one Python process, returning a struct ``(ids, decoded)``."""
    merger = Merger(ranks)
    tokens = _tokens_by_rank(ranks)

    def make_round_trip_fn() -> Callable[[list[bytes]], pa.StructArray]:
        encoder = _Encoder(merger, pattern)

        def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_token_ids(ids, tokens)], ["ids", "decoded"]
            )

        return encode_and_decode

    return map_text_slices(
        text,
        make_round_trip_fn,
        "struct<ids: array<int>, decoded: binary>",
        MERGE_BATCH_BYTES,
    )


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids = id_lists.values[
        id_lists.offsets[0].as_py() : id_lists.offsets[-1].as_py()
    ]
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    token_lists = pa.ListArray.from_arrays(
        pc.subtract(id_lists.offsets, id_lists.offsets[0]),
        tokens.take(pc.if_else(in_range, flat_ids, None)),
        mask=id_lists.is_null(),
    )
    return pc.binary_join(token_lists, b"")


class RankBitmap:
    """A hierarchical bitmap of ranks. Each upper-level bit marks a nonzero 64-bit word below it."""

    def __init__(self, size: int):
        self._levels = []
        while size > 1 or not self._levels:
            size = (size + 63) >> 6
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def add(self, rank: int) -> None:
        """Add a rank to the set."""
        for words in self._levels:
            old_word = words[rank >> 6]
            words[rank >> 6] = old_word | 1 << (rank & 63)
            if old_word:
                return
            rank >>= 6

    def remove(self, rank: int) -> None:
        """Remove a rank from the set."""
        for words in self._levels:
            words[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if words[rank]:
                return

    def lowest(self) -> int:
        """Return the lowest rank, using one find-first-set per level. The set must be non-empty."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank


class RankQueue:
    """A bucket queue of pair positions, keyed by rank. Only a position's latest entry is valid."""

    def __init__(self, num_ranks: int, num_positions: int):
        self._in_use = RankBitmap(num_ranks)
        self._buckets = defaultdict(list)
        self._current = np.full(num_positions, NONE, np.int32)

    def __bool__(self) -> bool:
        return bool(self._in_use)

    def offer(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the rank of the pair starting at each position, and enqueue it unless ``NONE``."""
        self._current[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._in_use.add(rank)
            self._buckets[rank].append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        """Invalidate the entries for pairs starting at these positions."""
        self._current[positions] = NONE

    def take_lowest(self) -> tuple[int, np.ndarray]:
        """Pop the lowest bucket and return its rank and sorted positions, skipping stale ones."""
        rank = self._in_use.lowest()
        self._in_use.remove(rank)
        entries = np.concatenate(self._buckets.pop(rank))
        return rank, np.sort(entries[self._current[entries] == rank])


class Merger:
    """Applies BPE merges to a batch of pre-tokens via one queue, ordered by rank, then position."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._size = max(ranks.values()) + 1
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._pair_ranks = np.array([*pairs, (2**62, NONE)]).T.copy()

    def __call__(self, pre_tokens: list[bytes]) -> pa.ListArray:
        """Return each pre-token's IDs. A pre-token in the vocabulary maps directly to its ID."""
        vocab_ids = np.fromiter(
            map(self._ranks.get, pre_tokens, repeat(NONE)), np.int32
        )
        merge_inputs = [b" " if token in self._ranks else token for token in pre_tokens]
        boundaries = np.cumsum([0, *(len(token) + 1 for token in merge_inputs)])
        symbols = self._byte_ranks[
            np.frombuffer(b" ".join([b"", *merge_inputs, b""]), np.uint8)
        ]
        symbols[boundaries] = NONE
        symbols[boundaries[:-1][vocab_ids != NONE] + 1] = vocab_ids[vocab_ids != NONE]
        self._merge(symbols)
        token_positions = np.flatnonzero(symbols != NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, boundaries), symbols[token_positions]
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._pair_ranks[indices], NONE)

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge symbols in place, one bucket at a time. Consumed symbols are set to ``NONE``."""
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        queue = RankQueue(self._size, len(symbols))
        queue.offer(positions[:-1], self._rank_of(symbols[:-1], symbols[1:]))
        while queue:
            rank, candidates = queue.take_lowest()
            if not len(candidates):
                continue
            left = candidates[
                _select_non_overlapping_pairs(
                    next_pos[candidates[:-1]] == candidates[1:]
                )
            ]
            end = next_pos[next_pos[left]]
            # Rank the new pairs each merge would create if the bucket were processed left to right.
            neighbours = symbols[prev_pos[left]]
            neighbours[1:][end[:-1] == left[1:]] = rank
            prev_ranks = self._rank_of(neighbours, rank)
            next_ranks = self._rank_of(rank, symbols[end])
            # A new pair with a lower rank must merge first, so requeue the rest of the bucket.
            # This never happens with a trained vocabulary.
            has_lower_rank = (prev_ranks != NONE) & (prev_ranks < rank) | (
                next_ranks != NONE
            ) & (next_ranks < rank)
            if has_lower_rank.any():
                cutoff = has_lower_rank.argmax() + 1
                left = left[:cutoff]
                end = end[:cutoff]
                prev_ranks = prev_ranks[:cutoff]
                next_ranks = next_ranks[:cutoff]
                queue.offer(candidates, np.full(len(candidates), rank))
            right = next_pos[left]
            symbols[left], symbols[right] = rank, NONE
            next_pos[left], prev_pos[end] = end, left
            queue.withdraw(right)
            queue.offer(left, next_ranks)
            queue.offer(prev_pos[left], prev_ranks)


def _select_non_overlapping_pairs(overlaps_previous: np.ndarray) -> np.ndarray | slice:
    """Select every other pair in each run of overlapping pairs (as in "aaaa"), leftmost first."""
    if not overlaps_previous.any():
        return slice(None)
    indices = np.arange(len(overlaps_previous) + 1)
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps_previous), 0, indices)
    )
    return (indices - run_starts) % 2 == 0


class _Encoder:
    """Encodes batches of texts, merging only the pre-tokens missing from the per-task cache."""

    def __init__(self, merger: Merger, pattern: str):
        self._merge = merger
        self._split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._ids = defaultdict(count().__next__), self._merge([])

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._ids.values) > MAX_CACHED_IDS:
            self._forget()
        pre_tokenized = (self._split(text.decode(errors="replace")) for text in texts)
        cache_indices = [
            np.fromiter(map(self._numbers.__getitem__, tokens), np.int32)
            for tokens in pre_tokenized
        ]
        uncached = [
            token.encode() for token in islice(self._numbers, len(self._ids), None)
        ]
        self._ids = pa.concat_arrays([self._ids, self._merge(uncached)])
        encoded = self._ids.take(np.concatenate(cache_indices))
        text_offsets = np.cumsum([0, *map(len, cache_indices)])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )
