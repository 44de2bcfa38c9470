"""Tests for candidate search among documents sharing a seed, against brute force. Word IDs are synthetic."""

import random

import numpy as np
import pytest

from loglantern.llm import holders

SEED_WORDS, MIN_WORDS, MARGIN = 6, 50, 100


def make_documents_sharing_phrase(
    num_documents: int, phrase_length: int
) -> list[tuple]:
    """Build documents that share one phrase. Every fifth is an edited copy of an earlier one."""
    rng, contexts = random.Random(phrase_length), []

    def generate_words(size: int) -> list[int]:
        return [int(10 ** rng.uniform(0, 6)) for _ in range(size)]

    def mutate(context: list[int]) -> list[int]:
        prefix = context[: rng.randrange(40)]
        for _ in range(len(prefix) // 4):
            index = rng.randrange(len(prefix))
            prefix[index : index + rng.randrange(2)] = generate_words(rng.randrange(2))
        return prefix + generate_words(30)

    for doc_id in range(num_documents):
        is_copy = doc_id % 5 == 4
        contexts.append(
            [*map(mutate, rng.choice(contexts))]
            if is_copy
            else [generate_words(60), generate_words(60)]
        )
    phrase = generate_words(phrase_length)
    num_seeds = phrase_length - SEED_WORDS + 1
    texts = [
        (len(left), np.array(left[::-1] + phrase + right, "<u4"))
        for left, right in contexts
    ]
    return [
        (0, 0, 0, True, True, doc_id, offset, 0, num_seeds, offset, text.tobytes())
        for doc_id, (offset, text) in enumerate(texts)
    ]


def matches(rows: list[tuple]) -> list[tuple]:
    return sorted(
        holders.CandidateSearch(SEED_WORDS, MIN_WORDS, MARGIN).matches(iter(rows))
    )


@pytest.mark.parametrize("length", [6, 24, 35, 45, 49])
def test_rare_word_search_matches_brute_force(monkeypatch, length):
    rows = make_documents_sharing_phrase(300, length)
    baseline = matches(rows)
    monkeypatch.setattr(holders, "HOLDERS_AT_ONCE", 70)
    assert matches(rows) == baseline
    monkeypatch.setattr(holders, "FEW_HOLDERS", len(rows))
    assert baseline and matches(rows) == baseline


def test_batched_and_per_group_search_return_same_matches(monkeypatch):
    rows = [
        (length, *row[1:])
        for length in (24, 45)
        for row in make_documents_sharing_phrase(100, length)
    ]
    baseline = matches(rows)
    monkeypatch.setattr(holders, "HELD_SEEKERS", 1)
    assert baseline and matches(rows) == baseline


def test_common_phrase_avoids_all_pairs_comparison(monkeypatch):
    extend_anchors = holders.extend_anchors
    candidate_counts = []

    def count_candidates(words, bounds, *source):
        candidate_counts.append(bounds.shape[1])
        return extend_anchors(words, bounds, *source)

    monkeypatch.setattr(holders, "extend_anchors", count_candidates)
    assert matches(make_documents_sharing_phrase(3000, 24))
    assert sum(candidate_counts) < 30 * 3000
