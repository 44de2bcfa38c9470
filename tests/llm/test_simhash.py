"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loglantern.llm import pigeonhole, queries, simhash
from loglantern.plans.staging import stage
from tests.building import make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import read_column_by_doc_id


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if words],
        np.uint64,
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_similar_pairs(
    fingerprints, max_distance: int = 3
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_rows(documents: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = groups(fingerprints, brute_force_similar_pairs(fingerprints))

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = {
            doc_id
            for doc_id, doc_fingerprint in doc_fingerprints
            if doc_fingerprint in components[fingerprint]
        }
        return min(member_ids - {None}, default=None)

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def crowded():
    """Skewed fingerprints: a cluster sharing 44 bits, plus chains flipping 1 to 5 bits per step."""
    rng = random.Random(0)
    shared_prefix = rng.getrandbits(44) << 20
    fingerprints = {shared_prefix | rng.getrandbits(20) for _ in range(1800)}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    return [fingerprint - 2**63 for fingerprint in fingerprints]


def make_fingerprint_df(spark, fingerprints):
    return make_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 3), (5, 6), (0, None)]
)
def test_partitioning_and_tiling_preserve_connected_components(
    spark, crowded, distance, partitions
):
    edges = rows(
        simhash.find_spanning_edges(
            make_fingerprint_df(spark, crowded), distance, partitions, 300
        )
    )
    assert groups(crowded, edges) == groups(
        crowded, brute_force_similar_pairs(crowded, distance)
    )


def test_only_skewed_fingerprints_get_unequal_thresholds(spark, crowded):
    plan = pigeonhole.plan_probes(
        stage(make_fingerprint_df(spark, crowded)), max_distance=3
    )
    allocations = {
        tuple(sorted(row)) for row in plan.thresholds(np.array(crowded)).tolist()
    }
    assert (0, 0, 0, 0) in allocations and any(row[0] == -1 for row in allocations)
    assert {sum(row) for row in allocations} == {0}


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs)
    for cost_matrix, allocation, total_cost in zip(
        costs, thresholds, total_costs, strict=True
    ):
        valid_allocations = [
            candidate
            for candidate in product(range(5), repeat=3)
            if sum(candidate) == 4
        ]
        assert tuple(allocation + 1) in valid_allocations
        min_cost = min(
            cost_matrix[range(3), candidate].sum() for candidate in valid_allocations
        )
        assert [
            total_cost,
            cost_matrix[range(3), allocation + 1].sum(),
        ] == pytest.approx([min_cost] * 2)


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16)
    bit_groups = pigeonhole.group_bits(bits.T @ bits / 500, 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_larger_tables_get_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 8, 11)
    ] == [4, 3, 2]


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = expected_rows(list(read_column_by_doc_id(sample_dir).items()))
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_groups_and_deduplicates_edge_case_rows(odd_documents, any_size):
    input_rows = rows(odd_documents)
    assert_same_rows(
        simhash.find_near_duplicates(odd_documents),
        expected_rows([row[:2] for row in input_rows]),
    )
    expected = {row for row in input_rows if row[0] == 1 or (row[1] or "").strip()}
    assert_same_rows(simhash.deduplicate(odd_documents), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert rows(simhash.find_near_duplicates(no_documents)) == []
    assert rows(simhash.deduplicate(no_documents)) == []
