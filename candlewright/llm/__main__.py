"""Run a corpus report: ``python -m candlewright.llm REPORT --data FOLDER --save-to FOLDER``."""

import argparse
from collections.abc import Sequence

from candlewright.llm.queries import REPORTS
from candlewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report on a corpus folder and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "candlewright.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("--data", required=True, help="corpus folder")
        subparser.add_argument(
            "--save-to", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
