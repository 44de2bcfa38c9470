"""Tests for the byte-level classifier: numerics, training data selection and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest

from loglantern.llm import quality_classifier, queries
from loglantern.llm.labels import build_predictions, sample_training_examples
from loglantern.llm.quality_classifier import (
    CHUNK_SIZE,
    NUM_FILTERS,
    CHUNK_OVERLAP,
    PADDING_ID,
    KERNEL_SIZE,
    ByteNetwork,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import (
    make_corpus_df,
    make_labels_df,
    generate_text,
    read_column_by_doc_id,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    filters = rng.normal(0, 0.3, (KERNEL_SIZE, PADDING_ID + 1, NUM_FILTERS))
    return ByteNetwork(filters, rng.normal(0, 0.1, 2 * NUM_FILTERS + 1))


@pytest.mark.parametrize("size", [0, 1, CHUNK_SIZE, CHUNK_SIZE + 1, 5000])
def test_chunks_overlap_and_cover_every_byte(size):
    text = np.random.default_rng(0).bytes(size)
    chunks = quality_classifier.chunk_text(text)
    assert (chunks[1:, :CHUNK_OVERLAP] == chunks[:-1, -CHUNK_OVERLAP:]).all()
    byte_ids = np.concatenate([chunks[0], *chunks[1:, CHUNK_OVERLAP:]])
    assert bytes(byte_ids[byte_ids != PADDING_ID].tolist()) == text


def test_gradients_match_finite_differences(network):
    texts = [generate_text(150, 0).encode(), b"spam " * 70, b""]
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probabilities = np.array([network.probability(text) for text in texts])
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    examples = [quality_classifier.chunk_text(text) for text in texts]
    gradients = quality_classifier.compute_gradients(network, examples, labels)
    for weights, gradient in zip(
        (network.filters, network.output), gradients, strict=True
    ):
        for index in np.argsort(-np.abs(gradient), axis=None)[:30]:
            baseline_loss = compute_loss()
            weights.flat[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient.flat[index], abs=1e-4
            )
            weights.flat[index] -= 1e-6


def test_long_text_is_scored_without_truncation(network):
    text = generate_text(50_000, 0).encode()
    assert (
        abs(network.probability(text + b"#$%&*|<>" * 4) - network.probability(text))
        > 1e-4
    )


def test_training_set_excludes_held_out_null_and_conflicting_labels(spark):
    null_label_id, conflicting_id, duplicate_id, *valid_ids = (
        doc_id for doc_id in range(30) if not is_held_out(doc_id)
    )
    label_rows = [
        (null_label_id, None),
        (conflicting_id, 0),
        (conflicting_id, 1),
        (duplicate_id, 0),
        (duplicate_id, 0),
        (None, 1),
    ]
    label_rows += [
        (doc_id, 1)
        for doc_id in range(30)
        if doc_id in valid_ids or is_held_out(doc_id)
    ]
    documents_df = make_corpus_df(
        spark, [(doc_id, "text") for doc_id in [None, *range(30)]]
    )
    labels_df = make_labels_df(spark, "quality", label_rows)
    assert_same_rows(
        sample_training_examples(documents_df, labels_df, "quality", 100).drop("text"),
        [(duplicate_id, 0), *((doc_id, 1) for doc_id in valid_ids)],
    )
    assert sample_training_examples(documents_df, labels_df, "quality", 2).count() == 3


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = read_column_by_doc_id(large_dir, "labels", "quality")
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in rows(
        queries.quality_scores(spark, large_dir)
    ):
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.5)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert (
        confusion_matrix[1, 1] > 30 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )


def test_edge_case_training_and_scoring_are_independent_of_partitioning(
    spark, odd_documents
):
    labels_df = make_labels_df(
        spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(-8, 8)]
    )
    baseline_df, repartitioned_df = (
        build_predictions(
            df, quality_classifier.fit(df, labels_df, steps=5).score(), 0.5
        )
        for df in (odd_documents, odd_documents.repartition(5))
    )
    baseline_rows = rows(baseline_df)
    assert len(baseline_rows) == odd_documents.count() and all(
        0 <= row[2] <= 1 for row in baseline_rows
    )
    assert_same_rows(repartitioned_df, baseline_rows)


def test_empty_training_set_gives_neutral_probability(spark, no_documents):
    untrained_model = quality_classifier.fit(
        no_documents, make_labels_df(spark, "quality", [])
    )
    assert untrained_model.probability(b"any text") == 0.5
    assert rows(build_predictions(no_documents, untrained_model.score(), 0.5)) == []
