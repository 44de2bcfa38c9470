"""Tests for multiset fingerprints: algebraic properties and parity with a Python reference."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from loglantern.llm import fingerprints
from loglantern.llm.fingerprints import (
    delete,
    fingerprint,
    add_paragraphs,
    estimate_similarity,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import generate_text


def reference_fingerprint(text: str | None) -> str:
    paragraphs = filter(None, (text or "").encode().split(b"\n"))
    hashes = [hashlib.sha512(paragraph).hexdigest() for paragraph in paragraphs]
    sums = (
        sum(2 * int(digest[lane], 16) - 15 for digest in hashes) for lane in range(128)
    )
    return "".join(f"{value % 2**16:04x}" for value in sums)


def pairs(spark, text_pairs):
    return make_df(
        spark, [{"a": a, "b": b} for a, b in text_pairs], "a string, b string"
    )


def test_edge_case_rows_match_reference_without_python_udfs(
    odd_documents, no_documents
):
    fingerprints_df = fingerprints.fingerprint_documents(odd_documents)
    assert not re.search(
        "EvalPython|InPandas|InArrow", get_physical_plan(fingerprints_df)
    )
    assert_same_rows(
        fingerprints_df,
        [(row[0], reference_fingerprint(row[1])) for row in rows(odd_documents)],
    )
    assert rows(fingerprints.fingerprint_documents(no_documents)) == []


def test_fingerprint_ignores_order_but_not_duplicates_or_content(spark):
    expected_matches = {
        "b\n\na\n": True,
        "a\nb\nb": False,
        "a\nB": False,
        "ab": False,
        "a": False,
    }
    pairs_df = pairs(spark, [("a\nb", other) for other in expected_matches])
    assert_same_rows(
        pairs_df.select("b", fingerprint("a") == fingerprint("b")),
        expected_matches.items(),
    )


def test_adds_and_deletes_paragraphs_incrementally(spark):
    text_pairs = [
        (generate_text(90, 0, 9), generate_text(20, 1, 5)),
        ("", "x"),
        ("x", ""),
        ("x\n" * 5000, "x\nx"),
    ]
    combined = fingerprint(F.concat_ws("\n", "b", "a"))
    updates_match = (add_paragraphs(fingerprint("a"), "b") == combined) & (
        delete(combined, "b") == fingerprint("a")
    )
    propagates_null = add_paragraphs(F.lit(None).cast("string"), "b").isNull()
    assert (
        rows(pairs(spark, text_pairs).select(updates_match & propagates_null))
        == [(True,)] * 4
    )


def test_similarity_approximates_paragraph_overlap_at_any_length(spark):
    expected = {("", ""): 1, ("", "x"): 0}
    for size in (4, 2000):
        for overlap in (0, size // 2, size * 3 // 4, size):
            lines = [f"line {index}" for index in range(2 * size - overlap)]
            expected["\n".join(lines[:size]), "\n".join(lines[-size:])] = overlap / size
    similarity_df = pairs(spark, expected).select(
        "*", estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    for first, second, similarity in rows(similarity_df):
        assert similarity == pytest.approx(expected[first, second], abs=0.2)
        assert 0 <= similarity <= 1 and (similarity == 1) == (first == second)
