"""Tests for base rules and n-gram ratios against pure Python references and held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from loglantern.llm import quality_rules, queries
from loglantern.llm.labels import is_held_out
from tests.comparing import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import make_corpus_df, generate_text, read_column_by_doc_id

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_hash_buckets(text: str, num_buckets: int) -> list[int]:
    unigram_hashes = [
        xxh64_intdigest(word.encode(), 42) for word in WORD_PATTERN.findall(text)
    ]
    bigram_hashes = [
        word_hash >> 20 ^ next_hash >> 40
        for word_hash, next_hash in pairwise([*unigram_hashes, 42])
    ]
    return [value % num_buckets for value in unigram_hashes + bigram_hashes]


def test_base_counts_and_thresholds_on_edge_case_rows(
    spark, odd_documents, no_documents
):
    half_repeated_text = (
        f"{generate_text(13, 1)} {generate_text(26, 2)} {generate_text(13, 1)}"
    )
    texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated_text,
        f"{generate_text(13, 1)} {generate_text(25, 2)} {generate_text(13, 1)}",
    ]
    texts += ["a a a a", "x\n \n \nx\nx \r\n<b>|#", "ab c d a bc d"]
    documents_df = odd_documents.unionByName(
        make_corpus_df(spark, enumerate(texts)), allowMissingColumns=True
    )
    quality_df = quality_rules.assess_quality(
        documents_df, quality_rules.fit(no_documents, documents_df)
    )
    expected = [
        (doc_id, *reference_base_counts(text))
        for doc_id, text, *_ in rows(documents_df)
    ]
    assert_same_rows(quality_df, [(*row, not row[-1], 0.0) for row in expected])
    assert [reference_base_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert (
        rows(
            quality_rules.assess_quality(
                no_documents, quality_rules.fit(*[no_documents] * 2)
            )
        )
        == []
    )


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    texts = [generate_text(300, 0), generate_text(200, 1), "buy now " * 40, "one"]
    num_buckets = 64
    target_counts = Counter(reference_hash_buckets(texts[0], num_buckets))
    raw_counts = Counter(
        bucket for text in texts for bucket in reference_hash_buckets(text, num_buckets)
    )
    raw_counts.update(range(num_buckets))

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        prior_weight = quality_rules.SMOOTHING * num_buckets
        return math.log(
            (target_counts[bucket] + prior_weight * raw_prob)
            / (target_counts.total() + prior_weight)
            / raw_prob
        )

    documents_df = make_corpus_df(spark, enumerate(texts))
    ratios = quality_rules.fit(
        documents_df.where("doc_id = 0"), documents_df, num_buckets
    )
    for doc_id, *_, score in rows(quality_rules.assess_quality(documents_df, ratios)):
        doc_buckets = reference_hash_buckets(texts[doc_id], num_buckets)
        assert score == pytest.approx(
            sum(map(compute_log_ratio, doc_buckets)) / len(doc_buckets), abs=1e-4
        )


def test_sample_counts_match_reference_without_python_udfs(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))
    assert_same_rows(
        quality_df.drop("kept", "log_ratio"),
        [
            (doc_id, *reference_base_counts(text))
            for doc_id, text in read_column_by_doc_id(sample_dir).items()
        ],
    )


def test_rejects_low_quality_held_out_documents_that_pass_base_rules(spark, large_dir):
    labels = read_column_by_doc_id(large_dir, "labels", "quality")
    quality_df = (
        queries.quality_verdicts(spark, large_dir)
        .where(is_held_out())
        .where("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept)
        for doc_id, is_kept in rows(quality_df.select("doc_id", "kept"))
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
