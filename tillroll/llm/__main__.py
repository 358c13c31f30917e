"""Running one corpus operator on a folder of tables: `python -m tillroll.llm near_dedup --data IN --output OUT`."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session

OPERATORS = (
    queries.language_id,
    queries.quality_rules,
    queries.quality_classifier,
    queries.line_dedup,
    queries.near_dedup,
    queries.backoff_scores,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.sequence_packing,
    queries.similar_vectors,
)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "tillroll.llm", description="Apply a corpus operator and write its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for operator in OPERATORS:
        subparser = subparsers.add_parser(
            operator.__name__, help=operator.__doc__, description=operator.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds the tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(operator=operator)
    return parser.parse_args(argv)


def main() -> None:
    args = parse_args()
    args.operator(build_session(args.operator.__name__), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
