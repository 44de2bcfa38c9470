"""Entry points that run each operator with production settings, given ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm import (
    byte_bpe,
    fingerprints,
    html_text,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from loglantern.llm.corpus import read_table, resolve_tokenizer_path
from loglantern.llm.labels import build_predictions, select_trusted_documents
from loglantern.llm.tokenizing import token_ids

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each text, append an end-of-document token and split into power-of-two chunks."""
    ids = token_ids(
        "text",
        resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return packing.split_into_chunks(documents.select("doc_id", ids.alias("ids")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's training batch assignment, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assign_buckets(chunks.drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a keep flag based on similarity to documents labelled good."""
    documents = read_table(spark, data_dir, "documents")
    trusted = select_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.assess_quality(
        documents, quality_rules.fit(trusted, documents)
    )


def without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and report the removed spans."""
    return line_dedup.report(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact or near duplicates of passages in earlier documents and report the spans."""
    return substring_dedup.report(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, which is independent of paragraph order."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents")
    round_trip_df = documents.select(
        "doc_id", byte_bpe.round_trip("text", ranks).alias("coded")
    )
    return round_trip_df.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the labels and predict each document's probability of high quality."""
    documents = read_table(spark, data_dir, "documents")
    network = quality_classifier.fit(documents, read_table(spark, data_dir, "labels"))
    return build_predictions(documents, network.score(), quality_classifier.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lexicon on the labels and predict each document's probability of being toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels"))
    return build_predictions(documents, model.score(), toxicity.THRESHOLD)
