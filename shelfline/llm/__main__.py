"""Run a corpus query on the tables in a data directory and write the result as Parquet."""

import argparse
import inspect

from pyspark.sql import DataFrame

from shelfline.llm import queries
from shelfline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m shelfline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        signature = inspect.signature(function)
        if (
            list(signature.parameters) == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        ):
            description = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
            )
            subparser.add_argument("--data-dir", required=True)
            subparser.add_argument("--output", required=True, help="a new folder")
            subparser.set_defaults(query=function)
    return parser


def main() -> None:
    args = build_parser().parse_args()
    with build_session(f"shelfline {args.command}") as spark:
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
