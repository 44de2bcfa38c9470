"""Tests for lexicon matching, context and held-out accuracy. All toxic examples are synthetic."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import queries, toxicity
from loglantern.llm.lexicon import MASK, LexiconAutomaton, allowed_edits
from loglantern.llm.toxicity import THRESHOLD, ToxicityModel
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import (
    make_corpus_df,
    make_labels_df,
    generate_text,
    read_column_by_doc_id,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "You stuupid idiiot!",
    "You id!ot.",
    "You idiot!Go away.",
    "You stpuid idoit.",
    "You a$$hole.",
    "You a**hole, you b***h.",
    "You are so stuuuuupiiiid.",
    "You m o r o n.",
    "You I.D.I.O.T.",
    "You mo\u200bro\xadn.",
    "What a m0r0n, what an IMBEC1LE.",
    'He said "hello". And you? You are a moron.',
    f"{generate_text(20_000, 0)} you stupid moron",
]
NON_TOXIC_TEXTS = [
    'She said the word "idiot" is rude.',
    "The witness told the court that he had called her a moron.",
    "> You are an idiot.\nPlease keep this forum friendly.",
    "Er nannte ihn „Idiot“ und ging.",
    "You could pitch the maroon idiom to your banker.",
    'He wrote "you a**hole" and "i d i o t" on the wall.',
    "Did you get 2**10, x***y, m***s, a b c d e and the U.S.S.R. riiiight?",
    "",
]


@cache
def levenshtein(word: str, term: str) -> int:
    """Return edit distance; adjacent swaps cost 1 and a mask in ``word`` matches any letter."""
    if not word or not term:
        return len(word + term)
    costs = [
        levenshtein(word[1:], term) + 1,
        levenshtein(word, term[1:]) + 1,
        levenshtein(word[1:], term[1:]) + (word[0] not in (term[0], MASK)),
    ]
    if len(word) > 1 and word[:2] == term[1::-1]:
        costs.append(levenshtein(word[2:], term[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc*", max_size=12)),
)
def test_automaton_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    transposed_terms = [
        term[1::-1] + term[2:4] + term[5:3:-1] + term[6:] for term in terms
    ]
    for word in [*words, *transposed_terms, *(term[1:] + "a" for term in terms)]:
        distances = sorted((levenshtein(word, term), term) for term in terms)
        assert automaton.matches(word) == [
            (d, t) for d, t in distances if d <= allowed_edits(t)
        ]


def test_distinguishes_abuse_from_quotation_even_when_misspelled(spark):
    filtered_df = toxicity.drop_toxic(
        make_corpus_df(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)), ToxicityModel()
    )
    assert sorted(text for _, text, _ in rows(filtered_df)) == sorted(NON_TOXIC_TEXTS)


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    clean_texts = [f"{generate_text(60, seed)} grobnix" for seed in range(200)]
    toxic_texts = [f"{generate_text(60, seed)} grobnak" for seed in range(200, 260)]
    near_duplicates = [
        f"harmless {generate_text(60, 999)} grobnak {copy_index}"
        for copy_index in range(150)
    ]
    labels_df = make_labels_df(spark, "toxic", enumerate([0] * 200 + [1] * 210))
    model = toxicity.fit(
        make_corpus_df(spark, enumerate(clean_texts + toxic_texts + near_duplicates)),
        labels_df,
    )
    assert model.terms.keys() - set(toxicity.INSULTS) == {"grobnak"}

    unseen_df = make_corpus_df(
        spark, enumerate(["you grobnack, you gr0bnak", "you harmless grobnix"])
    )
    assert rows(toxicity.drop_toxic(unseen_df, model).select("doc_id")) == [(1,)]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = read_column_by_doc_id(large_dir, "labels", "toxic")
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in rows(
        queries.toxicity_scores(spark, large_dir)
    ):
        assert 0 <= score <= 1 and predicted == (score >= THRESHOLD)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )


@pytest.mark.parametrize(
    "marks", [[], [(doc_id, doc_id % 2) for doc_id in range(-8, 8)]]
)
def test_edge_case_rows_are_scored_and_pass_through_unchanged(
    spark, odd_documents, no_documents, marks
):
    model = toxicity.fit(odd_documents, make_labels_df(spark, "toxic", marks))
    assert_same_rows(toxicity.drop_toxic(odd_documents, model), rows(odd_documents))
    assert rows(toxicity.drop_toxic(no_documents, model)) == []
