"""Command-line entry point: run a corpus query on a directory of tables and show or save the result."""

import argparse
import inspect
from collections.abc import Sequence

from fleetcarbon.llm.queries import QUERIES
from fleetcarbon.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fleetcarbon.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "tables",
            help="folder of documents, pages, labels and benchmark, each NAME.parquet",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there as Parquet; it must be new",
        )
        if "out_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--out-dir", help="new folder for the files that the query writes"
            )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        build_session(), args.tables, *([args.out_dir] if "out_dir" in args else [])
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
