"""Command-line entry point: ``python -m cohortwise.llm QUERY DATA_DIR [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from cohortwise.llm import queries
from cohortwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, and show its result or save it as Parquet."""
    parser = argparse.ArgumentParser(prog="cohortwise.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(query) is queries:
            command = subparsers.add_parser(name, help=inspect.getdoc(query))
            command.add_argument("data_dir", help="the folder of the corpus tables")
            command.add_argument("--save", help="write the result to this new folder")
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session("cohortwise corpus"), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=32)


if __name__ == "__main__":
    main()
