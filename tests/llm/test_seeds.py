"""Tests for matching seeds to their first occurrences, using synthetic integers as words."""

import random

import numpy as np

from loglantern.llm import seeds

SEED_WORDS = 6


def test_finds_first_occurrence_of_hot_seeds_without_a_row_per_occurrence(
    spark, monkeypatch
):
    texts = {
        doc_number: [*range(10, 10 + doc_number % 7), *[1, 2] * 200]
        for doc_number in range(3, 203)
    }
    packed_rows = [
        (doc_number, np.array(text, "<u4").tobytes())
        for doc_number, text in texts.items()
    ]
    random.Random(0).shuffle(packed_rows)
    words_df = spark.createDataFrame(
        packed_rows, "number bigint, words binary"
    ).repartition(4)
    original_map_batches = seeds.map_batches
    row_counts = []

    def map_batches_spy(*args):
        result_df = original_map_batches(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(seeds, "map_batches", map_batches_spy)
    hot_seeds = seeds._find_hot_seeds(words_df, SEED_WORDS, least=10_100)
    assert sorted(hot_seeds[["number", "position"]].tolist()) == [(3, 3), (3, 4)]
    assert row_counts[-1] == len(hot_seeds) * 4
