"""Toxicity scoring based on fuzzy lexicon matches, weighted by context.

The lexicon combines a few seed insults with terms learned from labelled documents in any
language. Matching handles common obfuscations: leetspeak, masked, repeated or spaced letters, and
invisible characters. A hit is down-weighted for each edit, and again inside quotation marks or
after a reported-speech cue. It is up-weighted if it is directed at someone. A logistic regression
fitted to the labels converts the total weight of the text and of its highest-scoring window into a
probability.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.llm.labels import sample_training_examples
from loglantern.llm.lexicon import MASK, LexiconAutomaton
from loglantern.llm.tasks import WordCache, map_text_slices, map_texts
from loglantern.plans.staging import StagedTable, stage, stage_as_table

THRESHOLD = 0.7

# Seed lexicon of English insults, used even without labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "fucker",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "motherfucker",
    "scumbag",
    "shithead",
    "stupid",
    "wanker",
)
INSULT_WEIGHT = 4.0

# Benign English words that would otherwise fuzzy-match a seed insult.
BENIGN_NEAR_MATCHES = frozenset(
    "banker batch birch botch bucker bustard butch canker dastard ditch hanker hitch idiom maroon "
    "mormon pitch pucker sucker tanker tucker walker wander witch".split()
)

# Cues that an insult is directed at someone or only reported, in four languages.
SECOND_PERSON_CUES = frozenset(
    "you your yourself dich bist seid toi vous eres usted".split()
)
REPORTED_SPEECH_CUES = frozenset(
    "called calls calling insult quote quoted said says slur term word wrote "
    "nannte sagte wort dit mot traité dijo llamó palabra".split()
)

# The soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\xad\u200b\u200c\u200d\u2060\ufeff"

# Map leetspeak digits and symbols to letters, and strip separators.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", f" .-{INVISIBLE_CHARS}")

SHINGLE_WORDS = 5
CUE_WINDOW_WORDS = 4
WINDOW_WORDS = 32
EDIT_FACTOR = 0.4
ADDRESSED_FACTOR = 2.0
QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.3

# The automaton is fast, so only frequent words are worth caching.
MAX_CACHED_CHARS = 1_500_000

# Thresholds for a learned term: log-likelihood ratio, and mean share of its documents' evidence.
MIN_SIGNIFICANCE = 6.0
MIN_SHARE = 0.03

# Four or more spaced single letters, or a run of letters with optional embedded symbols.
_WORD = re.compile(
    rf"[^\W_](?:(?:[ .-][^\W_]\b){{3,}}|[^\W_]*(?:[*@$!{INVISIBLE_CHARS}]++[^\W_]+)*)"
)
_REPEATED_CHARS = re.compile(r"([^*])\1\1+")
_QUOTATION = re.compile(
    r'"[^"\n]{1,400}"|„[^“”\n]{1,400}[“”]|“[^”\n]{1,400}”|«[^»\n]{1,400}»'
    r"|(?<!\w)['‘][^\n]{1,400}?['’](?!\w)|^>.*",
    re.MULTILINE,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon. The defaults give a baseline model that needs no training labels."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    # Allowlist of benign words that are never treated as a misspelled term.
    ordinary: frozenset[str] = BENIGN_NEAR_MATCHES
    # Logistic regression coefficients, in the order of ``LexiconMatcher.features``.
    coefficients: tuple[float, ...] = (3.0, 1.5, 0.0, -5.5)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic. Null is scored as an empty string."""

        def make_batch_scorer() -> Callable[[list[bytes]], np.ndarray]:
            featurize = LexiconMatcher(self).features
            return lambda texts: _predict_probabilities(
                list(map(featurize, texts)), self.coefficients
            )

        return map_text_slices(text, make_batch_scorer, "double")


class LexiconMatcher:
    """Finds and weights lexicon hits in text."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._automaton = LexiconAutomaton(model.terms)
        self._weights = WordCache(self._weigh, MAX_CACHED_CHARS)

    def _weigh(self, word: str) -> float:
        if word in self._model.terms or word in self._model.ordinary:
            return self._model.terms.get(word, 0.0)
        matches = _find_matching_terms(self._automaton, word)
        if not matches and word.isalnum():
            return 0.0
        weights = [
            self._model.terms[term] * EDIT_FACTOR**edits for edits, term in matches
        ]
        if not word.isalnum():
            # An embedded symbol may replace a letter, or be punctuation with no space after it.
            weights += map(self._weigh, re.findall(r"[^\W_]+", word))
        return max(weights, default=0.0)

    def hits(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """Return the word count, and the position and context-adjusted weight of each hit."""
        text = text.lower()
        words = _WORD.findall(text)
        if not any(map(self._weights.__getitem__, words)):
            return len(words), []
        quote_bounds = [
            offset for quote in _QUOTATION.finditer(text) for offset in quote.span()
        ]
        hits = []
        for pos, match in enumerate(_WORD.finditer(text)):
            if weight := self._weights[match[0]]:
                before = words[max(0, pos - CUE_WINDOW_WORDS) : pos]
                after = words[pos + 1 : pos + 1 + CUE_WINDOW_WORDS]
                is_quoted = bisect_right(quote_bounds, match.start()) % 2 == 1
                hits.append((pos, weight * _context_factor(before, after, is_quoted)))
        return len(words), hits

    def features(self, text: bytes) -> list[float]:
        """Return log-scaled total weight, maximum window weight and length, plus a bias term.

        Length controls for chance hits in longer texts. It must not contribute if there are no hits.
        """
        word_count, hits = self.hits(text.decode(errors="replace"))
        if not hits:
            return [0.0, 0.0, 0.0, 1.0]
        positions, weights = np.transpose(hits)
        cumulative = np.append(0, weights.cumsum())
        max_window = (
            cumulative[np.searchsorted(positions, positions + WINDOW_WORDS)]
            - cumulative[:-1]
        ).max()
        return [
            math.log1p(cumulative[-1]),
            math.log1p(max_window),
            math.log1p(word_count / 100),
            1.0,
        ]


def _find_matching_terms(
    automaton: LexiconAutomaton, word: str
) -> list[tuple[int, str]]:
    """Return ``(edits, term)`` matches for a possibly obfuscated word. Masking counts as one edit."""
    if not (word.isalpha() or word.isdigit()):
        word = word.translate(LEETSPEAK_TRANSLATION)
        if MASK in word:
            return [(1, term) for edits, term in automaton.matches(word) if not edits]
    if not _REPEATED_CHARS.search(word):
        return automaton.matches(word)
    spellings = (
        word,
        _REPEATED_CHARS.sub(r"\1", word),
        _REPEATED_CHARS.sub(r"\1\1", word),
    )
    return [match for spelling in spellings for match in automaton.matches(spelling)]


def _context_factor(before: list[str], after: list[str], is_quoted: bool) -> float:
    is_reported = not REPORTED_SPEECH_CUES.isdisjoint(
        before + after if is_quoted else before
    )
    if is_quoted or is_reported:
        return (QUOTED_FACTOR if is_quoted else 1.0) * (
            REPORTED_FACTOR if is_reported else 1.0
        )
    return 1.0 if SECOND_PERSON_CUES.isdisjoint(before + after) else ADDRESSED_FACTOR


def _predict_probabilities(
    features: list[list[float]], coefficients: tuple[float, ...]
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        np.reshape(features, (-1, len(coefficients))) @ coefficients / 2
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return documents.filter(model.score() < threshold)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_terms: int = 2_000,
    max_benign_words: int = 50_000,
) -> ToxicityModel:
    """Train a model on ``labels.toxic``, excluding the held-out ids.

    Training samples up to ``examples_per_class`` full documents per class and removes
    near-duplicates. The model keeps at most ``max_terms`` learned terms and ``max_benign_words``
    learned allowlist words. If either class is missing, the default model is returned.
    """
    examples = _deduplicate_examples(
        sample_training_examples(documents, labels, "toxic", examples_per_class)
    )
    toxic_words, total_words = (
        examples.measures[name] or 0 for name in ("toxic_words", "all_words")
    )
    if not 0 < toxic_words < total_words:
        return ToxicityModel()
    occurrences = examples.rows.select(
        "sketch", "label", F.explode("words").alias("word")
    )
    word_counts = stage_as_table(
        occurrences.groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(F.col("toxic") + F.col("clean") > 1)
    ).rows
    terms = _learn_terms(occurrences, word_counts, toxic_words / total_words, max_terms)
    model = ToxicityModel(
        terms, _find_benign_near_matches(word_counts, terms, max_benign_words)
    )

    def make_batch_featurizer() -> Callable[[list[bytes]], list[list[float]]]:
        matcher = LexiconMatcher(model)
        return lambda texts: list(map(matcher.features, texts))

    features = map_text_slices("text", make_batch_featurizer, "array<double>").alias(
        "features"
    )
    featurized = examples.rows.select("sketch", "label", features)
    sample = (
        stage(featurized).rows.orderBy("sketch", "label").take(2 * examples_per_class)
    )
    coefficients = _calibrate(
        [row.features for row in sample], [row.label for row in sample], model
    )
    return replace(model, coefficients=coefficients)


def _deduplicate_examples(examples: DataFrame) -> StagedTable:
    """Keep one example per label and MinHash, so duplicates do not inflate toxic word counts."""
    parsed = map_texts(
        "text", _minhash_and_tokenize, "struct<sketch: bigint, words: array<string>>"
    )
    dedup_window = Window.partitionBy("sketch", "label").orderBy("doc_id", "text")
    return stage_as_table(
        examples.select("*", parsed.alias("read"))
        .select("doc_id", "text", "label", "read.*")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1),
        toxic_words=F.sum(F.size("words") * F.col("label")),
        all_words=F.sum(F.size("words")),
    )


def _minhash_and_tokenize(text: bytes) -> tuple[int, list[str]]:
    tokens = text.split()
    shingles = map(b" ".join, zip(*(tokens[start:] for start in range(SHINGLE_WORDS))))
    minhash = min(map(crc32, shingles), default=crc32(text))
    return minhash, list(
        dict.fromkeys(_WORD.findall(text.decode(errors="replace").lower()))
    )


def _learn_terms(
    occurrences: DataFrame, word_counts: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Learn weights for toxic terms, skipping words that merely co-occur with stronger ones."""
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    significance = toxic * F.log(precision / base_rate) + F.zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    candidates = (
        word_counts.filter(
            (precision > (1 + base_rate) / 2) & (significance >= MIN_SIGNIFICANCE)
        )
        .orderBy(F.desc("toxic"), "word")
        .limit(max_terms)
    )
    share = toxic / F.sum(toxic).over(Window.partitionBy("sketch"))
    learned_terms = (
        occurrences.filter(F.col("label") == 1)
        .join(F.broadcast(candidates), "word")
        .withColumn("share", share)
        .groupBy("word", "toxic", "clean")
        .agg(F.avg("share").alias("share"))
        .filter(F.col("share") >= MIN_SHARE)
        .drop("share")
    )
    terms = dict.fromkeys(INSULTS, INSULT_WEIGHT)
    for row in learned_terms.union(
        word_counts.filter(F.col("word").isin(*INSULTS))
    ).collect():
        pseudocount = math.exp(INSULT_WEIGHT) if row.word in INSULTS else 1
        terms[row.word] = max(
            0.0, math.log((row.toxic + pseudocount) / (row.clean + 1))
        )
    return terms


def _find_benign_near_matches(
    word_counts: DataFrame, terms: Mapping[str, float], max_words: int
) -> frozenset[str]:
    """Extend the allowlist with words that fuzzy-match a term but mostly occur in clean documents."""

    def make_batch_matcher() -> Callable[[list[bytes]], list[bool]]:
        automaton = LexiconAutomaton(terms)
        return lambda words: [
            bool(_find_matching_terms(automaton, word.decode())) for word in words
        ]

    benign_words = word_counts.filter(
        (F.col("clean") > 1) & (F.col("clean") > F.col("toxic"))
    )
    near_matches = benign_words.filter(
        map_text_slices("word", make_batch_matcher, "boolean")
    )
    top_matches = (
        near_matches.orderBy(F.desc("clean"), "word").limit(max_words).collect()
    )
    return BENIGN_NEAR_MATCHES.union(row.word for row in top_matches)


def _calibrate(
    features: list[list[float]], labels: list[int], prior: ToxicityModel
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior model."""
    inputs = np.array(features)
    prior_coefs = np.array(prior.coefficients)
    coefs = prior_coefs.copy()
    for _ in range(100):
        probs = _predict_probabilities(inputs, tuple(coefs))
        gradient = inputs.T @ (probs - labels) + (coefs - prior_coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(len(prior_coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())
