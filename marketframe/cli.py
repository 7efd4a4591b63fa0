"""Run queries, batch pipelines and incremental jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import SparkSession

from marketframe.incremental.bars import ThresholdBars, TimeBars
from marketframe.incremental.job import IncrementalJob
from marketframe.incremental.prices import PriceTable, ReturnsTable
from marketframe.incremental.quotes import ConvertedQuotes, SpotPrices
from marketframe.incremental.responses import DailySeries
from marketframe.incremental.searches import TrendingCoins
from marketframe.incremental.trades import TradeLog
from marketframe.operators.bars import DOLLAR, TICK, VOLUME, BarRule
from marketframe.plans import loads, runs
from marketframe.plans.catalog import QUERIES
from marketframe.session import build_session
from marketframe.sources.downloads import get_valid_rates
from marketframe.sources.json_responses import SeriesLayout
from marketframe.sources.landed import FX_RATES, TRADES
from marketframe.sources.price_files import FILE_FORMATS, load_price_files
from marketframe.sources.response_files import ResponseFiles, build_load_report
from marketframe.sources.trades import valid_trades
from marketframe.storage.folders import Folder
from marketframe.streaming.closed_bars import ClosedBars
from marketframe.streaming.files import start_file_stream
from marketframe.streaming.stateful import StatefulStream
from marketframe.streaming.watermarked_bars import WatermarkedBars

JOBS: dict[str, type[IncrementalJob]] = {
    "trades": TradeLog,
    "time-bars": TimeBars,
    "threshold-bars": ThresholdBars,
    "prices": PriceTable,
    "returns": ReturnsTable,
    "spot-prices": SpotPrices,
    "eur-quotes": ConvertedQuotes,
    "trending": TrendingCoins,
    "daily-series": DailySeries,
}

STATEFUL_JOBS: dict[str, type[StatefulStream]] = {
    "closed-bars": ClosedBars,
    "watermarked-bars": WatermarkedBars,
}

RUNS = {
    "prepare": runs.preparation_run,
    "acquire": runs.acquisition_run,
    "poll-bars": runs.polled_trade_bars,
    "consolidate": runs.consolidated_daily_prices,
    "watchlist": runs.watchlist_run,
    "load-trades": loads.strict_trades_load,
    "fields": loads.response_fields_inventory,
    "history": loads.company_attribute_history,
    "panel": loads.monthly_stock_panel,
}


def _names(text: str) -> list[str]:
    return text.split(",") if text else []


def _duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


def _bar_rules(text: str) -> list[BarRule]:
    """Parse bar types and their sizes, such as `tick:100,dollar:25000`."""
    rules_by_name = {rule.name: rule for rule in (TICK, VOLUME, DOLLAR)}
    return [
        rules_by_name[name].sized(Decimal(size))
        for name, size in (item.split(":") for item in text.split(","))
    ]


# String parsers for query and job parameters, keyed by type annotation.
_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    str | None: str,
    int: int,
    int | None: lambda text: None if text == "all" else int(text),
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    Decimal | int: Decimal,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: _duration,
    timedelta | None: _duration,
    Sequence[str]: _names,
    Sequence[str] | None: _names,
    Sequence[timedelta]: lambda text: list(map(_duration, _names(text))),
    Sequence[BarRule]: _bar_rules,
    SeriesLayout: lambda text: SeriesLayout(**json.loads(text)),
}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def parse_parameters(
    query: Callable[..., object], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into typed keyword arguments for a query or job."""
    configurable = _get_configurable_parameters(query)
    parameters = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in configurable:
            raise UsageError(
                f"{query.__name__} has no parameter {name!r}; it has {sorted(configurable)}"
            )
        try:
            parameters[name] = _PARSERS[configurable[name].annotation](text)
        except (ArithmeticError, KeyError, TypeError, ValueError) as error:
            raise UsageError(f"{text!r} is not a valid value for {name}") from error
    return parameters


def _get_configurable_parameters(
    query: Callable[..., object],
) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty and parameter.annotation in _PARSERS
    }


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _list(args: argparse.Namespace) -> None:
    """List the queries and their parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name}({', '.join(_get_configurable_parameters(query))})\n    {_get_docstring_summary(query)}"
        )


def _query(args: argparse.Namespace) -> None:
    """Run a query and show its first rows or write the full result."""
    query = QUERIES[args.name]
    parameters = parse_parameters(query, args.set)
    result = query(build_session(args.master), args.input, **parameters)
    if args.where:
        result = result.where(args.where)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run(args: argparse.Namespace) -> None:
    parameters = parse_parameters(args.run, args.set) | {"output": args.output}
    args.run(build_session(args.master), args.input, **parameters).show(truncate=False)


def _load_prices(args: argparse.Namespace) -> None:
    """Load CSV or JSON-lines price files into Parquet, quarantining malformed lines."""
    load_price_files(build_session(args.master), args.input, args.format, args.output)


def _load_responses(args: argparse.Namespace) -> None:
    """Load saved response files into a payload table, quarantining those that cannot be decoded."""
    files = ResponseFiles(build_session(args.master), args.output)
    files.load(args.input)
    statuses = (
        build_load_report(files)
        .select("status")
        .union(files.pending(args.input).select("reason"))
    )
    statuses.groupBy("status").count().show()


def _update(args: argparse.Namespace) -> None:
    """Apply one batch of Parquet files to a stored table."""
    job = _create_job(build_session(args.master), args)
    job.apply(job.spark.read.schema(job.source.schema).parquet(args.input))


def _stream(args: argparse.Namespace) -> None:
    """Stream new Parquet files from a folder into a stored table."""
    if (args.history or args.take_over) and STATEFUL_JOBS.get(
        args.job
    ) is not ClosedBars:
        raise UsageError(f"{args.job} takes no --history and no --take-over")
    job = _create_job(build_session(args.master), args)
    if args.take_over:
        if not Folder(job.spark, args.take_over).exists("_stream"):
            raise UsageError(f"no stream has run in {args.take_over}")
        job.take_over(
            ClosedBars(
                job.spark, args.take_over, **parse_parameters(ClosedBars, args.set)
            )
        )
    if args.history:
        job.start_from(valid_trades(TRADES.read(job.spark, args.history)))
    limits = {
        name: value
        for name in ("files_per_batch", "bytes_per_batch")
        if (value := getattr(args, name))
    }
    if isinstance(job, IncrementalJob):
        start_file_stream(
            job, args.input, every=args.every, **limits
        ).awaitTermination()
    elif args.every:
        job.start(args.input, every=args.every, **limits).awaitTermination()
    else:
        job.catch_up(args.input, **limits)


def _create_job(
    spark: SparkSession, args: argparse.Namespace
) -> IncrementalJob | StatefulStream:
    job_class = (JOBS | STATEFUL_JOBS)[args.job]
    parameters = parse_parameters(job_class, args.set)
    if job_class is not ConvertedQuotes:
        return job_class(spark, args.output, **parameters)
    if not args.rates:
        raise UsageError(f"{args.job} needs --rates")
    return job_class(
        spark,
        args.output,
        get_valid_rates(FX_RATES.read(spark, args.rates)),
        **parameters,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(RUNS.get(name, command))
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, run=RUNS.get(name))
        if command not in (_list, _load_prices, _load_responses):
            subparser.add_argument(
                "--set",
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help="a parameter",
            )
        return subparser

    add_command("list", _list)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("input", help="folder of landed tables")
    query_parser.add_argument("--output", help="new folder to write the result to")
    query_parser.add_argument(
        "--where", help="SQL condition on the result, such as \"symbol = 'ACME'\""
    )

    for name in RUNS:
        run_parser = add_command(name, _run)
        run_parser.add_argument("input", help="folder of landed tables")
        run_parser.add_argument(
            "output", help="folder that gets one subfolder per result"
        )

    load_parser = add_command("load-prices", _load_prices)
    load_parser.add_argument("format", choices=FILE_FORMATS)
    load_parser.add_argument("input", help="folder of price files")
    load_parser.add_argument(
        "output", help="folder for the loaded and the quarantined lines"
    )

    load_parser = add_command("load-responses", _load_responses)
    load_parser.add_argument(
        "input", help="folder with the saved responses and the log of their requests"
    )
    load_parser.add_argument(
        "output", help="folder for the payload table and the quarantine"
    )

    update_parser = add_command("update", _update)
    stream_parser = add_command("stream", _stream)
    for job_parser, jobs in (
        (update_parser, JOBS),
        (stream_parser, JOBS | STATEFUL_JOBS),
    ):
        job_parser.add_argument("job", choices=jobs)
        job_parser.add_argument(
            "input", help="Parquet files of the table that the job reads"
        )
        job_parser.add_argument(
            "output", help="folder in which the job keeps its tables"
        )
        job_parser.add_argument(
            "--rates", help="folder with fx_rates.parquet, for eur-quotes"
        )
    stream_parser.add_argument(
        "--every", help='keep running and look for files this often, e.g. "1 minute"'
    )
    bootstrap = stream_parser.add_mutually_exclusive_group()
    bootstrap.add_argument(
        "--history",
        help="folder with trades.parquet that closed-bars takes in first, as a batch job",
    )
    bootstrap.add_argument(
        "--take-over",
        help="folder of a stopped closed-bars job whose state this one goes on from",
    )
    stream_parser.add_argument(
        "--bytes-per-batch", type=int, help="the most bytes of files that a batch takes"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="limit a batch by files instead of bytes"
    )
    return parser
