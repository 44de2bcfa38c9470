"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words, varied enough that different seeds share no word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(count: int, seed: int, line_words: int | None = None) -> str:
    """Generate ``count`` words on a single line, or ``line_words`` per line if given."""
    tokens = words(count, seed)
    words_per_line = line_words or max(count, 1)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, count, words_per_line)
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    return make_df(spark, documents, "doc_id bigint, text string, n_chars bigint")


def make_labels_df(
    spark: SparkSession, column: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a labels DataFrame from ``(doc_id, value)`` pairs, storing values in ``column``."""
    labels = [{"doc_id": doc_id, column: value} for doc_id, value in rows]
    return make_df(spark, labels, "doc_id bigint, quality int, toxic int")


def read_column_by_doc_id(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict:
    """Read one column of a Parquet table in ``data_dir`` into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column], strict=True))
