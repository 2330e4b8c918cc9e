"""Run a corpus query on a folder of input tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from wattledger.llm import queries
from wattledger.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="wattledger.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
