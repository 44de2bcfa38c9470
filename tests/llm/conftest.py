"""Fixtures for the corpus operators."""

import pytest

from loglantern.plans import staging
from tests.llm.texts import make_corpus_df, generate_text


@pytest.fixture
def odd_documents(spark):
    """Build a corpus with nulls, blanks, a long text, duplicate rows and IDs, and internal column name collisions."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, "word"),
        (5, generate_text(30_000, seed=1, line_words=40)),
        (6, generate_text(80, seed=2)),
        (6, generate_text(80, seed=2)),
        (7, generate_text(80, seed=3)),
        (7, generate_text(80, seed=4)),
        (None, generate_text(80, seed=5)),
        (None, None),
        (-8, "\0 é 中文 \U0001f600\x1f"),
    ]
    colliding_columns = (
        "rank variant row spans words score ids label fingerprint first lines".split()
    )
    return make_corpus_df(spark, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in colliding_columns)
    )


@pytest.fixture
def no_documents(spark):
    return make_corpus_df(spark, [])


@pytest.fixture
def staged_counts(monkeypatch):
    """Record the row count of each intermediate result as it is staged."""
    original_fn, counts = staging._measured, []

    def record_count(*args):
        staged = original_fn(*args)
        counts.append(staged.count)
        return staged

    monkeypatch.setattr(staging, "_measured", record_count)
    return counts
