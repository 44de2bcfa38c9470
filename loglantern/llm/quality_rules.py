"""Quality rules and a likelihood ratio of hashed n-grams, using only built-in Spark functions.

Unigrams and bigrams are hashed into buckets, as in importance resampling (Xie et al., 2023). One
multinomial over the buckets is fitted on trusted texts and another on the raw corpus. A text's
score is the mean log ratio of its n-grams, which normalises for length. Texts that reach a fixed
threshold are kept; there is no random sampling.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.columns import (
    let,
    split_lines,
    null_to_empty,
    strip_whitespace,
    total,
    split_words,
)

BUCKETS = 1 << 16

# In nats per n-gram. Texts similar to the trusted set score slightly above zero, subject to noise.
THRESHOLD = -0.1

# Average pseudocount per bucket added to the trusted counts, following the raw corpus distribution.
SMOOTHING = 6

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

# Log ratios are stored as fixed-point integers at this scale, so that sums are exact.
UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted frequency to raw corpus frequency."""

    units: tuple[int, ...]

    def mean_log_ratio(self, words: Column) -> Column:
        """Return the mean n-gram log ratio for an array of word hashes, or zero if it is empty."""
        # Parsing one JSON string is much faster than building the literal element by element.
        lookup_table = F.from_json(F.lit(json.dumps(self.units)), "array<int>")

        def score(words: Column, log_ratios: Column) -> Column:
            def score_position(word: Column, pos: Column) -> Column:
                next_word = F.coalesce(F.get(words, pos + 1), F.xxhash64(F.lit(None)))
                unigram_bucket, bigram_bucket = _buckets(
                    word, next_word, len(self.units)
                )
                return log_ratios[unigram_bucket] + log_ratios[bigram_bucket]

            num_ngrams = 2.0 * F.greatest(F.size(words), F.lit(1))
            return total(F.transform(words, score_position)) / (
                UNITS_PER_NAT * num_ngrams
            )

        return let(
            lookup_table,
            lambda log_ratios: let(
                words, lambda bound_words: score(bound_words, log_ratios)
            ),
        )


def fit(
    trusted: DataFrame, corpus: DataFrame, num_buckets: int = BUCKETS
) -> NgramRatios:
    """Fit log ratios on all n-grams in the ``text`` column of both tables.

    A text's last word forms a bigram with an end marker. Without trusted text, all scores are zero.
    """
    if num_buckets < 1 or num_buckets & (num_buckets - 1):
        raise ValueError(f"buckets must be a power of two, not {num_buckets}")
    trusted_counts = _count_by_bucket(trusted, num_buckets)
    raw_counts = [count + 1 for count in _count_by_bucket(corpus, num_buckets)]
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts)
    prior_weight = SMOOTHING * num_buckets
    ratios = (
        (t * raw_total / r + prior_weight) / (trusted_total + prior_weight)
        for t, r in zip(trusted_counts, raw_counts)
    )
    return NgramRatios(
        tuple(round(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def _count_by_bucket(documents: DataFrame, num_buckets: int) -> list[int]:
    next_word = F.get("words", F.col("pos") + 1)
    unigram_bucket, bigram_bucket = _buckets(
        F.xxhash64("col"), F.xxhash64(next_word), num_buckets
    )
    counts = dict(
        documents.select(split_words("text").alias("words"))
        .select("words", F.posexplode_outer("words"))
        .filter(F.col("pos").isNotNull())
        .select(unigram_bucket.alias("single"), bigram_bucket.alias("pair"))
        .unpivot([], ["single", "pair"], "kind", "bucket")
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _buckets(
    word_hash: Column, next_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets, given the hashes of a word and the next word."""
    bigram_hash = F.shiftright(word_hash, 20).bitwiseXOR(F.shiftright(next_hash, 40))
    return word_hash.bitwiseAND(num_buckets - 1), bigram_hash.bitwiseAND(
        num_buckets - 1
    )


def assess_quality(
    documents: DataFrame, ratios: NgramRatios, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute per-row quality metrics, ``base_failed``, ``kept`` and ``log_ratio`` with no shuffle.

    A text fails the base rules if it is too short or too repetitive. Null is treated as empty, so
    all its metrics are zero and it fails.
    """
    text, words = F.col("text"), F.col("words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": let(
            F.filter(split_lines(text), lambda line: strip_whitespace(line) != ""),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(F.col("hashes"), F.col("windows")),
    }
    metrics_df = (
        documents.select(
            "doc_id",
            null_to_empty("text").alias("text"),
            split_words("text").alias("words"),
        )
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("windows", F.sort_array(let(F.col("hashes"), _window_keys)))
        .select(
            "doc_id",
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
            ratios.mean_log_ratio(F.col("hashes")).alias("log_ratio"),
        )
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    fails_base_rules = (F.col("n_words") < MIN_WORDS) | is_repetitive
    passes_filter = ~fails_base_rules & (F.col("log_ratio") >= threshold)
    return metrics_df.select(
        "doc_id",
        *metrics,
        fails_base_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _window_keys(words: Column) -> Column:
    """Pack each window into one integer for fast sorting: hash in the high 32 bits, then start."""

    def build_key(window_hash: Column, start: Column) -> Column:
        for offset in range(1, REPEAT_WINDOW):
            window_hash = window_hash.bitwiseXOR(
                F.shiftright(words[start + offset], 8 * offset)
            )
        return F.coalesce(F.shiftleft(window_hash, 32), F.lit(0)).bitwiseOR(start)

    num_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    return F.transform(F.slice(words, 1, num_windows), build_key)


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    The few windows with matching 32-bit hashes are verified with a full hash.
    """

    def find_candidate_keys(keys: Column) -> Column:
        match_positions = F.filter(
            F.sequence(F.lit(0), F.size(keys)),
            lambda pos: F.shiftright(
                F.get(keys, pos).bitwiseXOR(F.get(keys, pos - 1)), 32
            )
            == 0,
        )
        pairs = F.transform(
            match_positions, lambda pos: F.array(keys[pos - 1], keys[pos])
        )
        return F.array_distinct(F.flatten(pairs))

    def hash_window(words: Column, key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1)
        content_hash = F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(content_hash.alias("content"), start.alias("start"))

    def find_duplicate_windows(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda window, pos: (
                window["content"] == F.get(windows, pos - 1)["content"]
            )
            | (window["content"] == F.get(windows, pos + 1)["content"]),
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, pos: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, pos - 1))

        return total(F.transform(starts, count_new_words))

    candidate_keys = let(sorted_keys, find_candidate_keys)
    windows = let(
        words,
        lambda bound_words: F.transform(
            candidate_keys, lambda key: hash_window(bound_words, key)
        ),
    )
    return let(
        F.sort_array(let(F.sort_array(windows), find_duplicate_windows)["start"]),
        count_covered_words,
    )
