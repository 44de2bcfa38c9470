"""Match each seed (word n-gram) to its first occurrence in the corpus and merge matches into runs.

There is one seed per word, so seeds and matches are shuffled as packed records to avoid the
per-row overhead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    map_batches,
    map_buckets,
    pack_records,
    slice_by_size,
)
from loglantern.plans.skew import MIN_HOT_KEY_SAMPLES
from loglantern.plans.staging import StagedTable, scratch_folder, stage_as_table

WORD_BYTES = 4
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Per-task memory targets: the number of seeds held and the bytes of words hashed at a time.
SEEDS_PER_BUCKET = 1 << 18
HASH_BATCH_BYTES = 1 << 22

SEED_DTYPE = np.dtype([("seed", "<i8"), ("number", "<i8"), ("position", "<i4")])
MATCH_DTYPE = np.dtype(
    [
        ("number", "<i8"),
        ("position", "<i4"),
        ("source", "<i8"),
        ("source_position", "<i4"),
    ]
)
SEEDS_SCHEMA = "seed bigint, number bigint, position int"
RUNS_SCHEMA = "number bigint, position int, source bigint, source_position int, length int, repeats int"

SeedSelector = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SeedPartitioning:
    """Settings for partitioning seeds into rounds (``turns``) and buckets.

    ``hot`` holds the first occurrence of each seed frequent enough to fill a bucket.
    """

    seed_words: int
    turns: int
    buckets: int
    hot: np.ndarray


def find_shared_runs(
    words: DataFrame, at_most: int, seed_words: int, num_rounds: int
) -> StagedTable:
    """Find runs of ``length`` seeds whose first occurrences are consecutive in one ``source``.

    ``words`` has one row per document: its ``number`` in corpus order and its packed ``words``.
    ``at_most`` is an upper bound on the total word count. Only seeds that occur in at least two
    documents are matched. A single word repeated consecutively produces a one-seed run with
    multiple ``repeats``.
    """
    spark, words = words.sparkSession, words.select("number", "words")
    num_buckets = max(
        spark.sparkContext.defaultParallelism, at_most // num_rounds // SEEDS_PER_BUCKET
    )
    # Every task sends a packed row to every bucket, so coalesce small partitions.
    words = words.coalesce(num_buckets)
    hot_seeds = _find_hot_seeds(words, seed_words, at_most // num_rounds // num_buckets)
    partitioning = SeedPartitioning(seed_words, num_rounds, num_buckets, hot_seeds)
    with scratch_folder(spark) as folder:

        def run_round(turn: int) -> DataFrame:
            seeds = map_batches(
                words,
                partial(_partition_seeds, deal=partitioning, turn=turn),
                PACKED_RECORDS_SCHEMA,
            )
            match_fn = partial(_find_matches, deal=partitioning)
            matches = map_buckets(
                seeds, num_buckets, SEED_DTYPE, match_fn, PACKED_RECORDS_SCHEMA
            )
            return stage_as_table(matches, folder).rows

        matches = reduce(
            lambda acc, df: acc.union(df), map(run_round, range(num_rounds))
        )
        return stage_as_table(
            map_buckets(
                matches, num_buckets, MATCH_DTYPE, _group_matches_into_runs, RUNS_SCHEMA
            )
        )


def _find_hot_seeds(words: DataFrame, seed_words: int, least: int) -> np.ndarray:
    """Return the first occurrence of each seed estimated by sampling to occur ``least`` or more times.

    There are at most two such seeds per bucket and round. They only affect how work is partitioned.
    """
    stride = max(1, least // MIN_HOT_KEY_SAMPLES)

    def select_seeds(selector: SeedSelector, first_only: bool = False) -> DataFrame:
        def extract_columns(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
            chunks = _extract_seeds(batch, seed_words, selector)
            for seeds in map(_first_occurrences, chunks) if first_only else chunks:
                yield [seeds[name].copy() for name in SEED_DTYPE.names]

        return map_batches(words, extract_columns, SEEDS_SCHEMA)

    sample = select_seeds(
        lambda hashes: np.arange(len(hashes) % stride, len(hashes), stride)
    )
    counts = (
        sample.groupBy("seed").count().filter(F.col("count") >= MIN_HOT_KEY_SAMPLES)
    )
    hot_seeds = [seed for seed, _ in counts.collect()]
    if not hot_seeds:
        return np.empty(0, SEED_DTYPE)
    occurrences = select_seeds(
        lambda hashes: np.flatnonzero(np.isin(hashes, hot_seeds)), first_only=True
    )
    first_occurrences = occurrences.groupBy("seed").agg(
        F.min(F.struct("number", "position"))
    )
    return np.array(
        [(seed, *first) for seed, first in first_occurrences.collect()], SEED_DTYPE
    )


def _first_occurrences(seeds: np.ndarray) -> np.ndarray:
    """Keep each seed's earliest occurrence in ``seeds``, as no other can be first in the corpus."""
    sorted_seeds = seeds.take(np.lexsort((seeds["position"], seeds["number"])))
    return sorted_seeds.take(np.unique(sorted_seeds["seed"], return_index=True)[1])


def _extract_seeds(
    batch: pa.RecordBatch, seed_words: int, selector: SeedSelector
) -> Iterator[np.ndarray]:
    """Yield the seeds at the indices that ``selector`` returns for an array of seed hashes."""
    for chunk in slice_by_size(
        batch, pc.binary_length(batch["words"]), HASH_BATCH_BYTES
    ):
        words = np.frombuffer(b"".join(chunk["words"].to_pylist()), "<u4").astype(
            np.uint64
        )
        hashes = np.zeros(max(0, len(words) - seed_words + 1), np.uint64)
        for offset in reversed(range(seed_words)):
            hashes += words[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        word_counts = pc.binary_length(chunk["words"]).to_numpy() // WORD_BYTES
        doc_ends = np.cumsum(word_counts)
        indices = selector(hashes.view(np.int64))
        row_indices = np.repeat(
            np.arange(len(word_counts)),
            np.diff(np.searchsorted(indices, doc_ends), prepend=0),
        )
        in_bounds = indices + seed_words <= doc_ends[row_indices]
        indices = indices[in_bounds]
        row_indices = row_indices[in_bounds]
        seeds = np.empty(len(indices), SEED_DTYPE)
        seeds["seed"], seeds["number"] = (
            hashes[indices],
            chunk["number"].to_numpy()[row_indices],
        )
        seeds["position"] = indices - (doc_ends - word_counts)[row_indices]
        yield seeds


def _partition_seeds(
    batch: pa.RecordBatch, deal: SeedPartitioning, turn: int
) -> Iterator[list]:
    """Bucket the seeds that hash to round ``turn``, salting hot seeds across all buckets."""

    def select_for_round(hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_hash_to_partition(hashes, deal.turns) == turn)

    for seeds in _extract_seeds(batch, deal.seed_words, select_for_round):
        keys = seeds["seed"].copy()
        hot_indices = np.flatnonzero(np.isin(keys, deal.hot["seed"]))
        keys[hot_indices] += (
            seeds["number"][hot_indices] + seeds["position"][hot_indices]
        )
        yield pack_records(seeds, _key_to_bucket(keys, deal.buckets))


def _hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> 32) * num_partitions >> 32


def _key_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return _hash_to_partition(keys.view(np.uint64) * GOLDEN_RATIO, num_buckets)


def _find_matches(seeds: np.ndarray, deal: SeedPartitioning) -> Iterator[list]:
    """For seeds found in at least two documents, pair each later occurrence with the first."""
    if len(deal.hot):
        seeds = np.concatenate([deal.hot, seeds])
    hashes = seeds["seed"].copy()
    order = np.argsort(hashes)
    same_hash = np.pad(np.diff(hashes[order]) == 0, 1)
    is_repeated = same_hash[:-1] | same_hash[1:]
    seeds = seeds.take(order[is_repeated])
    is_group_start = ~same_hash[:-1][is_repeated]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    number = seeds["number"].copy()
    position = seeds["position"].copy()
    source = np.minimum.reduceat(number, group_starts)[group_ids]
    source_position = np.where(number == source, position, np.iinfo(np.int32).max)
    first_position = np.minimum.reduceat(source_position, group_starts)[group_ids]
    is_match = (np.maximum.reduceat(number, group_starts)[group_ids] > source) & (
        source_position != first_position
    )
    matches = np.empty(np.count_nonzero(is_match), MATCH_DTYPE)
    for name, values in zip(
        MATCH_DTYPE.names, (number, position, source, first_position), strict=True
    ):
        matches[name] = values[is_match]
    yield pack_records(matches, _key_to_bucket(number[is_match], deal.buckets))


def _group_matches_into_runs(matches: np.ndarray) -> Iterator[list[np.ndarray]]:
    doc_indices = np.unique(matches["number"], return_inverse=True)[1]
    matches = matches.take(np.argsort(doc_indices << 32 | matches["position"]))
    starts = np.flatnonzero(~_is_consecutive_match(matches, source_step=1))
    runs = matches.take(starts)
    lengths = np.diff(starts, append=len(matches)).astype(np.int32)
    is_repeat = _is_consecutive_match(runs, source_step=0) & (lengths == 1)
    starts = np.flatnonzero(~is_repeat)
    repeats = np.diff(starts, append=len(runs)).astype(np.int32)
    yield [
        *(runs[name][starts] for name in MATCH_DTYPE.names),
        lengths[starts],
        repeats,
    ]


def _is_consecutive_match(matches: np.ndarray, source_step: int) -> np.ndarray:
    """Flag matches one word past the previous match and ``source_step`` past it in the same source."""
    is_consecutive = np.arange(len(matches)) > 0
    for name, step in zip(MATCH_DTYPE.names, (0, 1, 0, source_step), strict=True):
        is_consecutive[1:] &= np.diff(matches[name]) == step
    return is_consecutive
