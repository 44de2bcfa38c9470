"""Hamming search planning using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and give each a threshold of at least -1. If the thresholds sum
to d - m + 1, two fingerprints within distance d are within the threshold on at least one partition.
This holds for any such allocation, so each fingerprint uses the one with the fewest estimated
candidates. Estimates affect only the cost of the search, never its result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.tasks import map_batches
from loglantern.plans.staging import StagedTable

BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 100

# Wider partitions are estimated from sub-partition histograms, assuming independence.
HISTOGRAM_BITS = 16

PROBE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Histogram:
    """``shares[d, key]`` is the fraction of fingerprints at distance d from ``key`` on ``bits``."""

    bits: Sequence[int]
    shares: np.ndarray


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the histograms used to estimate their candidate counts."""

    max_distance: int
    count: int
    partitions: list[list[int]]
    histograms: list[list[Histogram]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the maximum probe distance for each fingerprint and partition."""
        costs = [
            _prepend_no_probe_cost(
                self._candidates(fingerprints, histograms)
                + PROBE_COST * _hamming_ball_sizes(len(bits), self.max_distance)
            )
            for bits, histograms in zip(self.partitions, self.histograms)
        ]
        return allocate_thresholds(np.stack(costs, axis=1))[0]

    def _candidates(
        self, fingerprints: np.ndarray, histograms: list[Histogram]
    ) -> np.ndarray:
        counts_by_distance = np.zeros((len(fingerprints), self.max_distance + 1))
        counts_by_distance[:, 0] = self.count
        for histogram in histograms:
            frequencies = histogram.shares[
                :, extract_bits(fingerprints, histogram.bits)
            ].T
            for distance in reversed(range(self.max_distance + 1)):
                contributions = (
                    counts_by_distance[:, : distance + 1] * frequencies[:, distance::-1]
                )
                counts_by_distance[:, distance] = contributions.sum(axis=1)
        return counts_by_distance.cumsum(axis=1)

    def entries(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield index entries and probes as ``(bucket, fingerprint, is_probe)`` column batches."""
        thresholds = self.thresholds(fingerprints)
        for partition, bits in enumerate(self.partitions):
            buckets = extract_bits(fingerprints, bits) | partition << BITS // 2
            yield buckets, fingerprints, np.zeros(len(buckets), bool)
            for distance in range(thresholds[:, partition].max(initial=-1) + 1):
                flip_masks = list(
                    map(sum, combinations(1 << np.arange(len(bits)), distance))
                )
                probe_rows = np.flatnonzero(thresholds[:, partition] >= distance)
                num_batches = 1 + len(probe_rows) * len(flip_masks) // PROBE_BATCH_SIZE
                for rows in np.array_split(probe_rows, num_batches):
                    probes = (buckets[rows, None] ^ flip_masks).ravel()
                    yield probes, fingerprints[rows].repeat(len(flip_masks)), np.ones(
                        len(probes), bool
                    )


def plan_probes(
    distinct_table: StagedTable, max_distance: int, num_partitions: int | None = None
) -> ProbePlan:
    """Build a probe plan from ``fingerprint`` statistics, in two full passes with bounded output.

    By default, larger tables get fewer and wider partitions, which keeps their buckets small.
    """
    num_partitions = num_partitions or choose_partition_count(
        distinct_table.count, max_distance
    )
    if not 2 <= num_partitions <= BITS:
        raise ValueError(f"partitions must be from 2 to {BITS}, not {num_partitions}")
    cooccurrences = _sum_counters(
        distinct_table.rows, _count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS)
    partitions = group_bits(
        cooccurrences / max(distinct_table.count, 1), num_partitions
    )
    subpartitions = [
        np.array_split(bits, -(-len(bits) // HISTOGRAM_BITS)) for bits in partitions
    ]
    flat_subpartitions = [bits for group in subpartitions for bits in group]
    num_bins = 1 << HISTOGRAM_BITS

    def count_keys(fingerprints: np.ndarray) -> np.ndarray:
        key_arrays = (extract_bits(fingerprints, bits) for bits in flat_subpartitions)
        return np.ravel([np.bincount(keys, minlength=num_bins) for keys in key_arrays])

    counts = _sum_counters(
        distinct_table.rows, count_keys, len(flat_subpartitions) * num_bins
    ).reshape(len(flat_subpartitions), num_bins)
    frequencies = iter(counts / max(distinct_table.count, 1))
    histograms = [
        [_build_histogram(bits, next(frequencies), max_distance) for bits in group]
        for group in subpartitions
    ]
    return ProbePlan(max_distance, distinct_table.count, partitions, histograms)


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        probe_counts = _hamming_ball_sizes(width, max_distance)[None]
        costs = _prepend_no_probe_cost(
            probe_counts * (PROBE_COST + num_fingerprints / 2**width)
        )
        return (
            num_partitions * PROBE_COST
            + allocate_thresholds(np.stack([costs] * num_partitions, axis=1))[1][0]
        )

    return min(range(2, max(2, min(max_distance + 1, BITS)) + 1), key=estimate_cost)


def group_bits(cooccurrence_rates: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    This concentrates skew in a few partitions, which fingerprints in hot buckets can then skip.
    """
    means = cooccurrence_rates.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence_rates - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        width, group = len(unassigned) // remaining, []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cheapest valid thresholds and their cost, using dynamic programming.

    ``costs[row, partition, t + 1]`` is the cost of threshold t, from -1 to the maximum distance.
    """
    num_rows, num_partitions, num_options = costs.shape
    min_costs = costs[:, 0]
    choices = [np.tile(np.arange(num_options), (num_rows, 1))]
    for partition in range(1, num_partitions):
        totals = [
            min_costs[:, budget::-1] + costs[:, partition, : budget + 1]
            for budget in range(num_options)
        ]
        choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    thresholds = np.empty((num_rows, num_partitions), int)
    remaining = np.full(num_rows, num_options - 1)
    for partition in reversed(range(num_partitions)):
        allocated = choices[partition][np.arange(num_rows), remaining]
        thresholds[:, partition] = allocated - 1
        remaining -= allocated
    return thresholds, min_costs[:, -1]


def extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer key."""
    keys = np.zeros(len(fingerprints), np.int64)
    for pos, bit in enumerate(bits):
        keys |= (fingerprints >> bit & 1) << pos
    return keys


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _build_histogram(
    bits: Sequence[int], frequencies: np.ndarray, max_distance: int
) -> Histogram:
    keys = np.arange(1 << len(bits))
    frequencies_by_distance = np.zeros((max_distance + 1, len(keys)), np.float32)
    frequencies_by_distance[0] = frequencies[keys]
    for pos in range(len(bits)):
        frequencies_by_distance[1:] += frequencies_by_distance[:-1, keys ^ 1 << pos]
    return Histogram(bits, frequencies_by_distance)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [comb(width, distance) for distance in range(max_distance + 1)], dtype=float
    )


def _prepend_no_probe_cost(costs: np.ndarray) -> np.ndarray:
    return np.pad(costs, ((0, 0), (1, 0)))


def _sum_counters(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], num_counters: int
) -> np.ndarray:
    """Sum a fixed-size array of counters over all fingerprints in Spark."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        counts = count_fn(batch["fingerprint"].to_numpy())
        yield np.flatnonzero(counts), counts[counts != 0]

    partial_counts = map_batches(df, count_batch, "cell bigint, seen bigint")
    aggregated = (
        partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    totals = np.zeros(num_counters)
    totals[aggregated["cell"].to_numpy()] = aggregated["seen"].to_numpy()
    return totals
