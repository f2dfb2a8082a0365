"""Run a corpus operator on the tables in a directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wordtide.llm import queries
from wordtide.session import build_session

_QUERIES = (
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.packed_sequences,
    queries.sampled_segmentations,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.secret_findings,
    queries.personal_data_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wordtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
