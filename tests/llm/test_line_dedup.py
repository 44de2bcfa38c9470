"""Tests for removing blocks of lines that already appear in an earlier document."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglantern.llm import line_dedup, patience, queries
from loglantern.llm.line_dedup import LineRules
from tests.comparing import assert_same_rows, collect_records, rows
from tests.llm.texts import make_corpus_df, generate_text, read_column_by_doc_id


def text(letters: str) -> str:
    """Build one line per character: long for uppercase, blank for a space, otherwise the character."""
    return "\n".join(
        generate_text(9, ord(char)) if char.isupper() else char.strip()
        for char in letters
    )


def get_deduplicated_texts(
    spark, documents: list[str], rules: LineRules = LineRules()
) -> list[str]:
    report_df = line_dedup.report(
        make_corpus_df(spark, enumerate(map(text, documents))), rules
    )
    return [row[1] for row in sorted(rows(report_df.select("doc_id", "text")))]


@settings(deadline=None)
@given(st.lists(st.integers(0, 8)), st.lists(st.integers(0, 8)))
def test_alignment_is_common_subsequence(first, second):
    matches = patience.align(first, second)
    assert all(first[i] == second[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(patience.align(first, first)) == len(first)


@settings(deadline=None)
@given(st.permutations(range(12)))
def test_unique_items_align_as_longest_common_subsequence(shuffled):
    lcs_lengths = {}
    for item in shuffled:
        lcs_lengths[item] = 1 + max(
            (size for end, size in lcs_lengths.items() if end < item), default=0
        )
    assert len(patience.align(shuffled, range(12))) == max(lcs_lengths.values())


def test_alignment_prefers_unique_items_as_anchors():
    assert patience.align("x--Ay", "zA--w") == [(3, 1)]


def test_removes_duplicate_blocks_from_later_document(spark, any_size):
    cases = {
        "ABx CD": "ABx CD",
        "EABx CF": "EF",
        "GCD": "G",
        "AHDI": "HI",
        "JxK": "JxK",
        "LL": "LL",
        "DMAB": "M",
    }
    assert get_deduplicated_texts(spark, [*cases, "ABx CD"]) == [
        *map(text, cases.values()),
        "",
    ]


def test_deduplicates_high_frequency_footers_and_documents(spark, any_size):
    bodies = [generate_text(9, 1000 + seed) for seed in range(120)]
    texts = (
        [f"{body}\n{text('Z')}" for body in bodies] + [text("KLZ")] * 120 + ["y"] * 120
    )
    expected = [texts[0], *bodies[1:], text("KL"), *[""] * 119, "y", *[""] * 119]
    report_df = line_dedup.report(make_corpus_df(spark, enumerate(texts)))
    assert_same_rows(report_df.select("doc_id", "text"), enumerate(expected))


def test_removes_duplicate_lines_even_if_repeated_or_reordered(spark):
    actual = get_deduplicated_texts(spark, ["AZBZC", "DZE", "CFAGA"])
    assert actual == [text("AZBZC"), text("DE"), text("FG")]


@pytest.mark.parametrize("count, moved", [(60, False), (400, False), (400, True)])
def test_block_removal_matches_brute_force(spark, any_size, count, moved):
    rng = random.Random(0)
    lines = [generate_text(rng.choice([1, 2, 2, 9]), seed) for seed in range(30)]
    documents = [sorted(rng.sample(lines, 14), key=lines.index) for _ in range(count)]
    if moved:
        documents = [rng.sample(doc_lines, len(doc_lines)) for doc_lines in documents]

    def remove_duplicate_blocks(
        doc_lines: list[str], earlier_docs: list[list[str]]
    ) -> str:
        earlier_texts = [f"|{'|'.join(other)}|" for other in earlier_docs]
        duplicate_indices = set()
        for start, end in combinations(range(len(doc_lines) + 1), 2):
            block = "|".join(doc_lines[start:end])
            if len(block.encode()) >= 32 and any(
                f"|{block}|" in other for other in earlier_texts
            ):
                duplicate_indices.update(range(start, end))
        return "\n".join(
            line
            for index, line in enumerate(doc_lines)
            if index not in duplicate_indices
        )

    report_df = line_dedup.report(
        make_corpus_df(spark, enumerate(map("\n".join, documents)))
    )
    expected = [
        (doc_id, remove_duplicate_blocks(doc_lines, documents[:doc_id]))
        for doc_id, doc_lines in enumerate(documents)
    ]
    assert_same_rows(report_df.select("doc_id", "text"), expected)


def test_removes_exact_duplicate_even_if_its_lines_first_occur_elsewhere(spark):
    documents = ["DMABx", "Ky", "ABD", "xy", *["ABD", "xy"] * 110]
    actual = get_deduplicated_texts(spark, documents)
    assert actual == [*map(text, ["DMABx", "Ky", "", "xy"]), *[""] * 220]


def test_ignores_trailing_whitespace_and_orders_null_ids_last(spark):
    padded_text = text("ABC").replace("\n", " \r\n")
    documents_df = make_corpus_df(
        spark, [(None, padded_text), (5, text("AB")), (9, text("B"))]
    )
    assert_same_rows(
        line_dedup.deduplicate(documents_df),
        [(None, text("C"), len(text("C"))), (5, text("AB"), len(text("AB")))],
    )


def test_deduplicates_sample_and_preserves_every_distinct_line(spark, sample_dir):
    original_texts = read_column_by_doc_id(sample_dir)
    seen = set()
    remaining_lines = set()
    report = collect_records(queries.without_copied_lines(spark, sample_dir))
    for row in sorted(report, key=lambda row: row["doc_id"]):
        original = original_texts[row["doc_id"]]
        assert original not in seen or row["text"] == ""
        seen.add(original)
        assert all(source_id < row["doc_id"] for source_id in row["source_ids"])
        source_text = "\n".join(
            original_texts[source_id] for source_id in row["source_ids"]
        )
        source_lines = set(map(str.strip, source_text.split("\n")))
        for span in row["spans"]:
            removed_text = original.encode()[span["start"] : span["end"]].decode()
            assert {
                line.strip() for line in removed_text.strip("\n").split("\n")
            } <= source_lines
        remaining_lines.update(map(str.strip, row["text"].split("\n")))
    assert remaining_lines >= {
        line.strip()
        for doc_text in original_texts.values()
        for line in doc_text.split("\n")
    }


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    assert_same_rows(line_dedup.deduplicate(odd_documents), rows(odd_documents))
    expected = [(*row[:2], 0, [], []) for row in rows(odd_documents)]
    assert_same_rows(line_dedup.report(odd_documents), expected)
    assert rows(line_dedup.report(no_documents)) == []
