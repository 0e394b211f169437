"""Run one of the corpus reports on a data folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from chatgauge.llm.queries import REPORTS
from chatgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write it as Parquet, or show its first rows if no output path is given."""
    parser = ArgumentParser(prog="chatgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="folder with the corpus tables",
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write all rows there instead of showing some",
        )
    args = parser.parse_args(argv)
    try:
        result = args.report(
            SparkSession.getActiveSession() or build_session(args.name), args.data
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"chatgauge.llm {args.name}: {error}\n")


if __name__ == "__main__":
    main()
