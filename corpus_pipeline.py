"""Build training sequences from raw documents: filter, deduplicate at three levels, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loglantern.llm import line_dedup, packing, simhash, substring_dedup, toxicity
from loglantern.llm.corpus import read_table
from loglantern.llm.queries import tokenize_and_chunk
from loglantern.plans.staging import new_staging_path
from loglantern.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return toxicity.drop_toxic(docs, toxicity.fit(*training_tables))


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left empty."""
    return line_dedup.deduplicate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents left empty."""
    return substring_dedup.deduplicate(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids, bucket and batch."""
    return packing.assign_buckets(tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_copied_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output.

    Each stage writes to ``<output>/<stage name>``. ``output`` defaults to a new staging path.
    """
    output = output or new_staging_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        result = apply_stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline as a ``spark-submit`` job."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
