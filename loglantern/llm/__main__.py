"""Run a corpus operator on a data directory and write the result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loglantern.llm import queries
from loglantern.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.without_copied_lines,
    queries.near_duplicate_groups,
    queries.without_repeated_passages,
    queries.document_fingerprints,
    queries.byte_bpe_round_trip,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m loglantern.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables, as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
