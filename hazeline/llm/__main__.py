"""Run one corpus operator on a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from hazeline.catalog import get_module_queries
from hazeline.llm import queries
from hazeline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m hazeline.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
