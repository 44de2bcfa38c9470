"""Tests for substring deduplication against naive quadratic references and synthetic duplicates."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import chaining, queries, substring_dedup
from loglantern.llm.substring_dedup import PassageRules
from loglantern.plans.staging import BROADCAST_BYTES_SETTING
from loglantern.session import session_settings
from tests.comparing import assert_same_rows, get_physical_plan, collect_records, rows
from tests.llm.texts import make_corpus_df, generate_text, read_column_by_doc_id, words

# Keep small inputs in multiple partitions while still letting AQE coalesce the smallest ones.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def get_deduplicated_words(spark, documents: list[list[str]]) -> list[list[str]]:
    report_df = substring_dedup.report(
        make_corpus_df(spark, enumerate(map(" ".join, documents)))
    )
    return [
        text.split() for _, text in sorted(rows(report_df.select("doc_id", "text")))
    ]


def hash_ngrams(text: bytes, ngram_size: int) -> set[int]:
    tokens = text.split()
    return set(
        map(hash, zip(*(tokens[start:] for start in range(ngram_size)), strict=False))
    )


def assert_no_duplicate_substrings(
    report_df, original_texts: dict[int, str], ngram_size: int
) -> None:
    seen_ngrams = set()
    for row in collect_records(report_df):
        encoded = original_texts[row["doc_id"]].encode()
        offsets = [
            0,
            *(offset for span in row["spans"] for offset in span.values()),
            len(encoded),
        ]
        retained_segments = [
            encoded[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]
        assert b"".join(retained_segments).decode() == row["text"]
        doc_ngrams = set().union(
            *(hash_ngrams(segment, ngram_size) for segment in retained_segments)
        )
        assert seen_ngrams.isdisjoint(doc_ngrams), row["doc_id"]
        seen_ngrams |= doc_ngrams


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 200), st.integers(0, 200), min_size=1))
def test_first_chain_is_optimal_and_each_anchor_is_in_one_chain(anchor_positions):
    anchors = sorted(anchor_positions.items())
    best_scores = {}
    for x, y in anchors:
        predecessor_scores = [
            score - (x - a) - (y - b) for (a, b), score in best_scores.items() if b < y
        ]
        best_scores[x, y] = 60 + max([0, *predecessor_scores])
    first_chain, *other_chains = chaining.find_collinear_chains(anchors, reward=60)
    assert 60 * len(first_chain) - (sum(first_chain[-1]) - sum(first_chain[0])) == max(
        best_scores.values()
    )
    assert sorted(sum(other_chains, first_chain)) == anchors
    assert all(
        a < c and b < d
        for chain in (first_chain, *other_chains)
        for (a, b), (c, d) in pairwise(chain)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(0, 8))
def test_bounded_edit_distance_matches_full_dp_table(left, right, max_distance):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_item != right_item),
                )
            )
    expected = row[-1] if row[-1] <= max_distance else None
    assert chaining.edit_distance(left, right, max_distance) == expected


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 30))
def test_vectorized_anchor_extension_matches_single_anchor_alignment(seed, min_words):
    rng = random.Random(seed)
    prefix, suffix, *source_context = (
        rng.choices([0, 0, 0, 0, 1], k=rng.randrange(60)) for _ in range(4)
    )
    text = prefix + [7] + suffix
    source = source_context[0] + [7] + source_context[1]
    anchor = (len(prefix), len(source_context[0]))
    (alignment,) = chaining.align_chain(text, source, [anchor], 1, min_words)
    expected = [anchor[0] - alignment.start, alignment.end - anchor[0]]
    bounds = np.array([[0, anchor[0], len(text)], [0, anchor[1], len(source)]])[
        ..., None
    ]
    _, extensions = chaining.extend_anchors(
        np.array(text), bounds[0], np.array(source), bounds[1], min_words
    )
    assert extensions.ravel().tolist() == (
        expected if sum(expected) >= min_words else [0, 0]
    )


def test_removes_50_word_duplicate_exactly_and_keeps_49_word_duplicate(spark, any_size):
    passage = words(50, 0)
    fillers = [words(30, seed) for seed in range(1, 7)]
    documents = [fillers[0] + passage + fillers[1], fillers[2] + passage + fillers[3]]
    documents.append(fillers[4] + passage[1:] + fillers[5])
    assert get_deduplicated_words(spark, documents) == [
        documents[0],
        fillers[2] + fillers[3],
        documents[2],
    ]


def test_detects_edited_passage_as_single_span(spark):
    passage = words(200, 0)
    prefix = words(40, 1)
    suffix = words(40, 2)
    edited = [
        word if position % 25 != 12 else "changed"
        for position, word in enumerate(passage)
    ]
    edited[150:152] = []
    edited[50:50] = ["three", "new", "words"]
    documents_df = make_corpus_df(
        spark, [(1, " ".join(passage)), (2, "\n".join(prefix + edited + suffix))]
    )
    passages_df = substring_dedup.find_repeated_passages(documents_df).drop(
        "start", "end"
    )
    assert rows(passages_df) == [(2, 1, 40, 241, 8 + 2 + 3)]


def test_detects_duplicate_from_one_intact_seed_at_any_position(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LEAST_SEEDS_PER_TURN", 1)
    sources = [words(51, seed) for seed in range(10)]
    copies = []
    for intact_index, source in enumerate(sources):
        edit_positions = {
            4 + 5 * step + 2 * (step >= intact_index) for step in range(9)
        }
        copies.append(
            [
                f"new{intact_index}" if position in edit_positions else word
                for position, word in enumerate(source)
            ]
        )
    assert get_deduplicated_words(spark, sources + copies) == sources + [[]] * 10


def test_detects_duplicates_with_boundary_edits_or_shorter_source(spark):
    passage, short_source = words(50, 0), words(47, 1)
    edited = [
        "changed" if position in (2, 47) else word
        for position, word in enumerate(passage)
    ]
    documents = [
        passage,
        short_source,
        edited,
        short_source[:20] + ["three", "new", "words"] + short_source[20:],
    ]
    assert get_deduplicated_words(spark, documents) == [passage, short_source, [], []]


def test_removes_reordered_passages_and_keeps_text_between_them(spark):
    first, second, third, filler = (words(70, seed) for seed in range(4))
    documents = [first + second + third, third + first + filler[:30] + second]
    assert get_deduplicated_words(spark, documents) == [documents[0], filler[:30]]


def test_detects_duplicates_despite_earlier_partial_matches(spark, any_size):
    passage = words(60, 0)
    fragments = [
        words(40, 100 + start) + passage[start : start + 25]
        for start in range(0, 60, 10)
    ]
    documents = [*fragments, passage + words(9, 1), words(9, 2) + passage]
    edited = [*passage[:30], "changed", *passage[31:]]
    assert get_deduplicated_words(spark, [*documents, edited]) == [
        *documents[:-1],
        words(9, 2),
        [],
    ]


def test_detects_edited_copy_despite_many_earlier_partial_matches(spark):
    passage = words(80, 0)
    partial_copies = [
        [f"own{copy_index}-{start}-{position}" for position in range(15)]
        + passage[start : start + 40]
        for copy_index in range(30)
        for start in (0, 40)
    ]
    edited = [*passage[:40], "changed", *passage[41:]]
    assert get_deduplicated_words(spark, [*partial_copies, passage, edited]) == [
        *partial_copies,
        passage,
        [],
    ]


def test_keeps_only_first_occurrence_of_common_passage(spark, any_size):
    passage = words(80, 0)
    prefixes = [[*words(20, seed), str(seed)] for seed in range(1, 300)]
    assert get_deduplicated_words(spark, [prefix + passage for prefix in prefixes]) == [
        prefixes[0] + passage,
        *prefixes[1:],
    ]


def test_removes_duplicates_of_periodic_texts(spark):
    documents = [["again"] * 700, words(7, 0) * 60, words(55, 1) * 3]
    assert get_deduplicated_words(spark, documents * 2) == [*documents, [], [], []]


def test_removes_repeated_word_runs_without_a_row_per_word(spark, staged_counts):
    documents = [
        words(40, run_length) + ["again"] * run_length
        for run_length in (9, 30, 60, 49, 137, 2000)
    ]
    assert get_deduplicated_words(spark, documents) == [
        *documents[:4],
        words(40, 137),
        words(40, 2000),
    ]
    assert max(staged_counts) < 200


def test_batching_and_tiling_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LEAST_BYTES_PER_TURN", 20_000)
    monkeypatch.setattr(substring_dedup, "SEEKERS_PER_TASK", 12)
    passage = words(80, 0)
    partial_copies = [
        words(15, seed) + passage[seed % 2 * 40 :][:40] for seed in range(1, 21)
    ]
    edited = [*passage[:40], "changed", *passage[41:]]
    assert get_deduplicated_words(spark, [*partial_copies, passage, *[edited] * 4]) == [
        *partial_copies,
        passage,
        *[[]] * 4,
    ]


def test_splits_skewed_groups_without_changing_results(spark, monkeypatch):
    passage = words(80, 0)
    original_map_rows = substring_dedup.map_rows
    search_calls = []
    partial_copies = [
        words(15, seed) + passage[seed % 2 * 40 :][:40] for seed in (1, 2)
    ]
    duplicates = [
        [*partial_copies[copy_index % 2], str(copy_index)] for copy_index in range(400)
    ]
    edited = [*passage[:40], "changed", *passage[41:]]
    periodic_documents = [
        words(30, size) + ["tick", "tock"] * size for size in (*range(150, 250, 9), 20)
    ]
    documents = [
        *partial_copies,
        *duplicates,
        passage,
        *[edited] * 4,
        *periodic_documents,
    ]
    documents_df = make_corpus_df(spark, enumerate(map(" ".join, documents)))

    def map_rows_spy(input_df, *args):
        result_df = original_map_rows(input_df, *args)
        if "context" in input_df.columns:
            search_calls.append(
                (input_df.groupBy(input_df.columns[:3]).count(), result_df)
            )
        return result_df

    def run_search() -> tuple[list[tuple], int, int]:
        report_rows = sorted(rows(substring_dedup.report(documents_df)))
        group_sizes_df, matches_df = search_calls.pop()
        return (
            report_rows,
            max(size for *_, size in group_sizes_df.collect()),
            matches_df.count(),
        )

    monkeypatch.setattr(substring_dedup, "map_rows", map_rows_spy)
    baseline_rows, baseline_max_group_size, baseline_match_count = run_search()
    monkeypatch.setattr(substring_dedup, "LEAST_HOLDERS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(substring_dedup, "SEEKERS_PER_TASK", 12)
    split_rows, split_max_group_size, split_match_count = run_search()
    assert [row[1] for row in split_rows[402:407]] == [
        " ".join(passage),
        "",
        "",
        "",
        "",
    ]
    assert split_rows == baseline_rows
    assert 5 * split_max_group_size < baseline_max_group_size
    assert split_match_count < 2 * baseline_match_count


@pytest.mark.parametrize("joins", [{}, {BROADCAST_BYTES_SETTING: "-1"}])
def test_neither_pass_shuffles_full_documents(spark, monkeypatch, joins):
    passage = words(80, 0)
    original_map_rows = substring_dedup.map_rows
    plans = []
    partial_copies = [
        words(15, seed) + passage[seed % 2 * 40 :][:40] for seed in range(1, 21)
    ]
    edited = [*passage[:40], "changed", *passage[41:]]

    def map_rows_spy(input_df, *args):
        plans.append(get_physical_plan(input_df))
        return original_map_rows(input_df, *args)

    monkeypatch.setattr(substring_dedup, "map_rows", map_rows_spy)
    with session_settings(spark, SMALL_PARTITION_SETTINGS | joins):
        assert get_deduplicated_words(spark, [*partial_copies, passage, edited]) == [
            *partial_copies,
            passage,
            [],
        ]
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    segment_columns = {"number", "source_rank", "words", "sizes", "anchors"}
    assert [columns for columns in shuffled_columns if "words" in columns] == [
        segment_columns,
        segment_columns,
    ]
    assert any("context" in columns for columns in shuffled_columns)


def test_edge_case_rows_match_common_and_rare_sources_across_partitions(
    spark, any_size
):
    common_text, rare_text, other_text = (generate_text(60, seed) for seed in range(3))
    unchanged_rows = [
        (-1, common_text),
        (2, rare_text),
        (2, rare_text),
        (2, other_text),
        (3, None),
        (4, ""),
        (None, None),
    ]
    duplicate_rows = [(doc_id, common_text) for doc_id in range(5, 30)]
    duplicate_rows += [
        (30, rare_text),
        (30, rare_text),
        (30, other_text),
        (None, rare_text),
        (None, common_text),
    ]
    documents_df = make_corpus_df(
        spark,
        unchanged_rows
        + [(doc_id, f"{text} {doc_id}") for doc_id, text in duplicate_rows],
    )
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        assert_same_rows(
            substring_dedup.report(documents_df).select("doc_id", "text", "source_ids"),
            [(*row, []) for row in unchanged_rows]
            + [
                (doc_id, f" {doc_id}", [-1 if text == common_text else 2])
                for doc_id, text in duplicate_rows
            ],
        )


def test_removes_all_duplicates_from_heavily_overlapping_texts(spark):
    rng, word_pool = random.Random(0), words(400, 0)
    texts = {
        doc_id: " ".join(
            word
            for start in rng.choices(range(400), k=4)
            for word in word_pool[start : start + rng.randint(3, 24)]
        )
        for doc_id in range(200)
    }
    report_df = substring_dedup.report(
        make_corpus_df(spark, texts.items()), PassageRules(14, 3)
    )
    assert_no_duplicate_substrings(report_df, texts, 14)


def test_removes_all_sample_duplicates_and_preserves_other_text(spark, sample_dir):
    report_df = queries.without_repeated_passages(spark, sample_dir)
    texts = read_column_by_doc_id(sample_dir)
    assert_no_duplicate_substrings(report_df, texts, 50)
    for row in collect_records(report_df):
        assert all(source_id < row["doc_id"] for source_id in row["source_ids"])
        source_words = {
            word
            for source_id in row["source_ids"]
            for word in texts[source_id].encode().split()
        }
        for span in row["spans"]:
            removed_words = (
                texts[row["doc_id"]].encode()[span["start"] : span["end"]].split()
            )
            assert len(removed_words) >= 50 and sum(
                word in source_words for word in removed_words
            ) >= 0.8 * len(removed_words)


def test_duplicate_rows_match_single_row_result_and_null_ids_sort_last(spark):
    passage = " ".join(words(60, 0))
    input_rows = [(None, f"mine {passage}"), (3, passage), (4, f"{passage}\n")] * 2
    assert_same_rows(
        substring_dedup.deduplicate(make_corpus_df(spark, input_rows)),
        [(None, "mine ", 5), (3, passage, len(passage))] * 2,
    )


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    assert_same_rows(substring_dedup.deduplicate(odd_documents), rows(odd_documents))
    assert rows(substring_dedup.report(no_documents)) == []
