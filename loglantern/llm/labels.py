"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.corpus import join_to_texts
from loglantern.plans.staging import stage


def is_held_out() -> Column:
    """Return whether a row is in the evaluation split (a third of all ids). False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_per_class`` training ids per class.

    Taking the ids with the smallest hashes makes the sample deterministic, and it is small enough
    to broadcast. Held-out ids, null labels and ids with conflicting labels are excluded.
    """
    training_labels = _get_training_labels(labels, label_col)
    negatives, positives = (
        training_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(F.broadcast(negatives.union(positives)), "doc_id")


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all documents that have a positive quality label and are not held out."""
    trusted_ids = stage(
        _get_training_labels(labels, "quality")
        .filter(F.col("label") == 1)
        .select("doc_id")
    )
    keyed_documents = documents.select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    )
    return join_to_texts(keyed_documents, trusted_ids, ["doc_id"], "inner").select(
        "row.*"
    )


def _get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )


def build_predictions(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)``, predicting 1 if ``score >= threshold``."""
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
