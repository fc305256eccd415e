"""Command-line interface for the corpus jobs: ``python -m tunemart.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tunemart.llm import queries
from tunemart.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repetition_verdicts,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.repeated_lines_removed,
    queries.repeated_bytes_removed,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tunemart.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder", help="a folder of Parquet tables, such as documents.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
