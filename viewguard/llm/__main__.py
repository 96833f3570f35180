"""Run a corpus operator on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse

from viewguard.llm import queries
from viewguard.session import build_session

JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.page_texts,
    queries.corpus_languages,
    queries.quality_scores,
    queries.document_licenses,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.mixture_rates,
    queries.nearest_vectors,
)


def main() -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m viewguard.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
