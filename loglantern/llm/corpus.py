"""Helpers for reading a corpus, keying its documents and applying per-document results.

A document is identified by its ID and text. Rows that match on both are the same document and get
the same result. Documents are ordered by ID (nulls last), then by a hash of the text.
"""

import os
from collections.abc import Sequence
from pathlib import Path
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm.columns import let
from loglantern.plans import bloom
from loglantern.plans.staging import StagedTable
from loglantern.storage import is_file

DOCUMENT_KEY = ("rank", "variant")
SOURCE_KEY = ("source_rank", "source_variant")
NULL_ID_RANK = 2**63 - 1

# Broadcast threshold multiplier for result tables, since the alternative is to shuffle the texts.
TEXT_JOIN_SIZE_FACTOR = 4

# No semi or anti joins: Spark would push them below the filter meant to reduce their input.
JoinKind = Literal["inner", "left"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``.

    A single file may not be splittable, so it is repartitioned across all cores.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_file(spark, path)
        else df
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file does not need to be available on executors.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def document_key() -> list[Column]:
    """Return the two non-null ``DOCUMENT_KEY`` columns that identify and order documents."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_RANK)).alias("rank"),
        F.xxhash64("doc_id", "text").alias("variant"),
    ]


def id_of(rank: Column) -> Column:
    """Convert a rank back to its ``doc_id``."""
    return F.when(rank != NULL_ID_RANK, rank)


def join_document_results(
    documents: DataFrame, results: StagedTable, how: JoinKind = "left"
) -> DataFrame:
    """Join results with one row per ``DOCUMENT_KEY``, nesting the document columns in ``row``."""
    keyed_df = documents.select(*document_key(), F.struct("*").alias("row"))
    return join_to_texts(keyed_df, results, DOCUMENT_KEY, how)


def join_to_texts(
    texts: DataFrame, table: StagedTable, join_keys: Sequence[str], how: JoinKind
) -> DataFrame:
    """Join wide rows to a narrow table with one row per key, shuffling as few as possible.

    The table is broadcast if its measured size allows. Otherwise a Bloom filter on the last join
    key selects candidate rows, and only those go through a shuffle hash join; a left join reads
    the rest in a second scan. All rows are shuffled only if the table is too large for the filter.
    """
    if table.fits_broadcast(TEXT_JOIN_SIZE_FACTOR):
        return texts.join(F.broadcast(table.rows), list(join_keys), how)
    lookup_df = table.rows.hint("shuffle_hash")
    if not bloom.is_selective(table):
        return texts.join(lookup_df, list(join_keys), how)
    flagged_df = bloom.with_possible_match(texts, table, join_keys[-1], "concerned")
    joined_df = flagged_df.filter("concerned").join(lookup_df, list(join_keys), how)
    if how == "left":
        joined_df = joined_df.unionByName(
            flagged_df.filter("NOT concerned"), allowMissingColumns=True
        )
    return joined_df.drop("concerned")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``(start, end)`` byte ranges from text. No-op if ``spans`` is null."""

    def concat_remaining(encoded: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(encoded)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )


def report_cuts(
    documents: DataFrame, removals: StagedTable, count_col: str
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``count_col``, ``spans`` and ``source_ids``."""
    return join_document_results(documents, removals).select(
        "row.doc_id",
        remove_spans(F.col("row.text"), F.col("spans")).alias("text"),
        F.zeroifnull(count_col).alias(count_col),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(F.transform("source_ranks", id_of), F.array()).alias("source_ids"),
    )


def apply_cuts(documents: DataFrame, removals: StagedTable) -> DataFrame:
    """Remove ``spans`` from each document and update ``n_chars`` if the column exists.

    Edited documents that end up empty or whitespace-only are dropped.
    """
    is_unchanged = F.col("spans").isNull()
    text = F.col("text")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        join_document_results(documents, removals)
        .withColumn("text", remove_spans(F.col("row.text"), F.col("spans")))
        .filter(is_unchanged | text.rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )
