"""CLI for the two file-to-file jobs: ``python -m wickgrid candles`` and ``python -m wickgrid multiply``."""

from __future__ import annotations

import argparse
import dataclasses
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wickgrid.operators.candles import CandleSettings
from wickgrid.operators.operands import DEFAULT_TAGS
from wickgrid.plans.candle_job import run_candle_job
from wickgrid.plans.product_job import run_product_job
from wickgrid.session import get_or_create_session
from wickgrid.sources.matrix_files import DEFAULT_FLOAT_FORMAT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickgrid",
        description="Candles from trades and matrix products, on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job_parser(
        name: str, help_text: str, *folder_args: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        for folder_arg in folder_args:
            job_parser.add_argument(folder_arg)
        job_parser.add_argument("output_folder", help="must not exist yet")
        job_parser.add_argument(
            "--num-files", type=int, default=1, help="the most output files to write"
        )
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad lines instead of quarantining them",
        )
        return job_parser

    defaults = CandleSettings()
    candles = add_job_parser(
        "candles", "turn a folder of trade CSV files into candle files", "trades_folder"
    )
    candles.add_argument(
        "--width-ms",
        type=int,
        default=defaults.width_ms,
        help="candle width in milliseconds",
    )
    candles.add_argument(
        "--securities",
        default=defaults.securities,
        help="Java pattern for the whole symbol",
    )
    candles.add_argument(
        "--date-from", default=defaults.date_from, help="first date, yyyyMMdd"
    )
    candles.add_argument(
        "--date-to", default=defaults.date_to, help="the date after the last, yyyyMMdd"
    )
    candles.add_argument(
        "--time-from", default=defaults.time_from, help="session start, HHmm"
    )
    candles.add_argument(
        "--time-to", default=defaults.time_to, help="session end, HHmm, exclusive"
    )
    candles.add_argument(
        "--by-symbol",
        action="store_true",
        help="give each symbol its own numbered files",
    )

    multiply = add_job_parser(
        "multiply", "multiply two matrix folders", "left_folder", "right_folder"
    )
    multiply.add_argument(
        "--tags", default=DEFAULT_TAGS, help="the left, right and result tag"
    )
    multiply.add_argument(
        "--float-format", default=DEFAULT_FLOAT_FORMAT, help="Java format of the values"
    )
    multiply.add_argument(
        "--groups",
        type=int,
        default=1,
        help="blocks along the smallest dimension, if dense",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Exit with status 1 on invalid settings, missing input, existing output or a bad line in strict mode."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        if options.pop("job") == "candles":
            field_names = [field.name for field in dataclasses.fields(CandleSettings)]
            settings = CandleSettings(
                **{name: options.pop(name) for name in field_names}
            )
            run_candle_job(get_or_create_session(), settings=settings, **options)
        else:
            run_product_job(get_or_create_session(), **options)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"wickgrid: {error}\n")


if __name__ == "__main__":
    main()
