"""Quality classification with a small byte-level convolutional network over the full text.

The text is split into overlapping chunks, each of which is convolved with learned filters and
max-pooled. The mean and maximum of these activations across chunks are combined into one
probability, so the score reflects both the text's typical quality and its worst section.

The kernels are too narrow to detect repetition, so each byte carries a flag indicating whether
it is part of a repeat of a recent byte sequence.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.labels import sample_training_examples
from loglantern.llm.tasks import map_texts

THRESHOLD = 0.5

NUM_FILTERS = 16
KERNEL_SIZE = 4
CHUNK_SIZE = 256
CHUNK_OVERLAP = 16

# A byte is flagged if the 8-byte sequence ending at it also occurs at most this many bytes earlier.
MAX_REPEAT_DISTANCE = 32

# Symbols 0 to 255 are plain bytes, 256 to 511 are flagged bytes, and 512 is padding.
PADDING_ID = 512

CHUNK_BATCH_SIZE = 64
TRAIN_BATCH_SIZE = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights: ``filters[offset, symbol, filter]``, and ``output`` with the bias last."""

    filters: np.ndarray
    output: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability of high quality, batching chunks to bound activation memory."""
        chunks = chunk_text(text)
        activation_sum = np.zeros(NUM_FILTERS)
        activation_max = np.zeros(NUM_FILTERS)
        for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
            activations = self.responses(chunks[start : start + CHUNK_BATCH_SIZE]).max(
                axis=0, initial=0
            )
            activation_sum += activations.sum(axis=0)
            activation_max = np.maximum(activation_max, activations.max(axis=0))
        return float(
            _sigmoid(
                np.concatenate([activation_sum / len(chunks), activation_max, [1]])
                @ self.output
            )
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve the one-hot symbols into feature maps indexed ``[position, chunk, filter]``."""
        num_positions = CHUNK_SIZE - KERNEL_SIZE + 1
        symbols = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(symbols[:num_positions], axis=0)
        for offset in range(1, KERNEL_SIZE):
            feature_maps += self.filters[offset].take(
                symbols[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def score(self, text: Column | str = "text") -> Column:
        """Return the quality probability of each full text. Null is scored as empty text."""
        return map_texts(text, self.probability, "double")


def chunk_text(text: bytes) -> np.ndarray:
    """Split text into overlapping ``CHUNK_SIZE``-symbol rows. Empty text gives one padding row."""
    stride = CHUNK_SIZE - CHUNK_OVERLAP
    num_chunks = max(1, -(-(len(text) - CHUNK_OVERLAP) // stride))
    symbols = np.full(num_chunks * stride + CHUNK_OVERLAP, PADDING_ID, np.uint16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    if len(text) > 8:
        ngrams = np.ndarray(len(text) - 7, np.uint64, text, strides=1).copy()
        is_repeated = np.zeros(len(ngrams), bool)
        for lag in range(1, MAX_REPEAT_DISTANCE + 1):
            is_repeated[lag:] |= ngrams[lag:] == ngrams[:-lag]
        symbols[7 : len(text)][is_repeated] += 256
    return sliding_window_view(symbols, CHUNK_SIZE)[::stride]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 1500,
    chunks_per_example: int = 8,
    steps: int = 300,
) -> ByteNetwork:
    """Train the classifier on ``labels.quality``, excluding held-out ids.

    Training uses a bounded sample: at most ``examples_per_class`` documents per class, and up to
    ``chunks_per_example`` evenly spaced chunks per document. The result does not depend on how
    the input is partitioned. With no training examples, every text scores 0.5.
    """

    def sample_chunks(text: bytes) -> bytes:
        chunks = chunk_text(text)
        indices = np.linspace(0, len(chunks) - 1, min(len(chunks), chunks_per_example))
        return chunks[indices.round().astype(int)].tobytes()

    sample = (
        sample_training_examples(documents, labels, "quality", examples_per_class)
        .select(map_texts("text", sample_chunks, "binary").alias("chunks"), "label")
        .distinct()
        .orderBy(F.xxhash64("chunks"), "label")
        .limit(2 * examples_per_class)
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_SIZE) for row in sample
    ]
    return _train(examples, np.array([row.label for row in sample]), steps)


def _train(examples: list[np.ndarray], labels: np.ndarray, steps: int) -> ByteNetwork:
    """Minimise the cross-entropy with AdamW, using class-balanced sampling."""
    rng = np.random.default_rng(0)
    filters = rng.normal(0, 0.05, (KERNEL_SIZE, PADDING_ID + 1, NUM_FILTERS)).astype(
        np.float32
    )
    network = ByteNetwork(filters, np.zeros(2 * NUM_FILTERS + 1))
    if not examples:
        return network
    # Initialise filters as defect detectors: one defect makes a text of any length low quality.
    network.output[:-1] = -0.2
    weights = (network.filters, network.output)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    sampling_weights = 1 / np.bincount(labels)[labels]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(examples), TRAIN_BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        )
        grads = compute_gradients(
            network, [examples[index] for index in batch], labels[batch]
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    return network


def compute_gradients(
    network: ByteNetwork, examples: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to ``filters`` and ``output``."""
    chunks = np.concatenate(examples)
    chunk_counts = np.array([len(example) for example in examples])
    example_ids = np.repeat(np.arange(len(examples)), chunk_counts)
    example_starts = np.cumsum(chunk_counts) - chunk_counts
    feature_maps = network.responses(chunks)
    activations = feature_maps.max(axis=0, initial=0)
    max_positions = feature_maps.argmax(axis=0)
    max_pooled = np.maximum.reduceat(activations, example_starts)
    mean_pooled = np.add.reduceat(activations, example_starts) / chunk_counts[:, None]
    pooled = np.column_stack([mean_pooled, max_pooled, np.ones(len(examples))])
    grad_logits = (_sigmoid(pooled @ network.output) - labels) / len(examples)

    is_max = activations == max_pooled[example_ids]
    grad_via_mean = network.output[:NUM_FILTERS] / chunk_counts[example_ids, None]
    grad_via_max = network.output[NUM_FILTERS:-1] * is_max
    grad_via_max /= np.add.reduceat(is_max, example_starts)[example_ids]
    grad_activations = (
        grad_logits[example_ids, None]
        * (grad_via_mean + grad_via_max)
        * (activations > 0)
    )
    grad_filters = np.zeros_like(network.filters)
    for offset in range(KERNEL_SIZE):
        symbols = np.take_along_axis(chunks, max_positions + offset, axis=1)
        np.add.at(
            grad_filters[offset], (symbols, np.arange(NUM_FILTERS)), grad_activations
        )
    return grad_filters, grad_logits @ pooled


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
