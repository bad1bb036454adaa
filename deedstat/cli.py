"""Explore and predict property sale prices with Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deedstat.catalog import discover_analyses
from deedstat.exceptions import InputError
from deedstat.operators.effects import EffectsModel
from deedstat.operators.summaries import profile
from deedstat.plans.cleaning import ComparisonMode, clean_sales
from deedstat.plans.ingest import ingest_delivery
from deedstat.plans.ledger import SalesLedger
from deedstat.plans.models import price_properties
from deedstat.plans.study import run_study, write_report
from deedstat.session import build_session
from deedstat.sources.inferred import find_ragged_lines, read_with_inferred_schema
from deedstat.sources.store import StoredTable
from deedstat.streaming import amendments, monitors
from deedstat.streaming.ingest import start_csv_ingest
from deedstat.streaming.running import stream_filings

MAX_DISPLAY_ROWS = 20

# Each command parameter after ``spark`` becomes a CLI option.
_OPTIONS = {
    "analysis": {"help": "a name from the 'list' command"},
    "data_dir": {"help": "folder with the register's Parquet tables"},
    "input_dir": {"help": "folder with the input files"},
    "model_dir": {"help": "folder of a saved price model"},
    "table_dir": {"help": "folder of a stored table"},
    "output_dir": {"help": "folder for the stored results"},
    "compare": {
        "choices": ["number", "text"],
        "help": "how prices meet the threshold of 1000",
    },
    "multi_line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "every": {
        "help": "keep running at an interval such as '1 minute', instead of stopping"
    },
}


def run(
    spark: SparkSession, analysis: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run an analysis on the register, saving it as 'result' in the output directory if given."""
    function = discover_analyses()[analysis]
    writes_output = "output_dir" in inspect.signature(function).parameters
    result = (
        function(spark, data_dir, output_dir)
        if writes_output
        else function(spark, data_dir)
    )
    _show_result(
        StoredTable(spark, f"{output_dir}/result").replace(result)
        if output_dir
        else result
    )


def show(spark: SparkSession, table_dir: str) -> None:
    """Print the first rows of a stored table."""
    _show_result(StoredTable(spark, table_dir).read())


def unused(spark: SparkSession, table_dir: str) -> None:
    """List the directories no longer referenced by the latest version of a stored table."""
    for folder in StoredTable(spark, table_dir).unused_folders():
        print(folder)


def describe(spark: SparkSession, input_dir: str, multi_line: bool = False) -> None:
    """Infer the schema of arbitrary CSV files and profile their columns."""
    df = read_with_inferred_schema(spark, input_dir, multi_line)
    profile(df, df.columns).show(len(df.columns), truncate=False)
    if ragged_count := find_ragged_lines(
        spark, input_dir, len(df.columns), multi_line
    ).count():
        print(
            f"{ragged_count} line(s) had too few or too many fields, and were filled up or cut."
        )


def ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
    multi_line: bool = False,
) -> None:
    """Load CSV files into the clean sales table, quarantining malformed lines."""
    _show_result(
        ingest_delivery(spark, input_dir, output_dir, compare, multi_line=multi_line)
    )


def study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
) -> None:
    """Run the full study on CSV files: clean, split, explore and compare six models."""
    _show_result(run_study(spark, input_dir, output_dir, compare).orderBy("step"))


def report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    compare: ComparisonMode = "number",
) -> None:
    """Compute the tables and figures of the written report from CSV files."""
    _show_result(write_report(spark, input_dir, output_dir, compare))


def price(spark: SparkSession, input_dir: str, model_dir: str, output_dir: str) -> None:
    """Predict prices for the properties in Parquet files using a saved model."""
    _show_result(price_properties(spark.read.parquet(input_dir), model_dir, output_dir))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Compact a ledger or appended table into one directory. Unsafe with concurrent writers."""
    ledger = SalesLedger(spark, table_dir)
    (ledger if ledger.is_ledger() else ledger.table).compact()


def stream_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    multi_line: bool = False,
) -> None:
    """Stream incoming CSV files into the clean sales table."""
    start_csv_ingest(
        spark, input_dir, output_dir, every, multi_line=multi_line
    ).awaitTermination()


def stream_weekly(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> None:
    """Update the weekly mean price as filings arrive."""
    filings = stream_filings(spark, input_dir)
    monitors.start_weekly_prices(filings, output_dir, every).awaitTermination()


def stream_histogram(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> None:
    """Update each borough's price histogram as sales are filed and amended."""
    filings = stream_filings(spark, input_dir)
    amendments.start_price_histogram(filings, output_dir, every).awaitTermination()


def stream_scores(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Compare each incoming filing's price with a saved model's prediction."""
    filings = stream_filings(spark, input_dir)
    model = EffectsModel.load(spark, model_dir)
    monitors.start_scoring(filings, model, output_dir, every).awaitTermination()


def stream_errors(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Monitor a saved model's daily prediction error on incoming filings."""
    filings = stream_filings(spark, input_dir)
    model = EffectsModel.load(spark, model_dir)
    monitors.start_error_monitor(filings, model, output_dir, every).awaitTermination()


def stream_model(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Refresh a saved model of the register's sales as filings arrive."""
    filings = stream_filings(spark, input_dir)
    sales = clean_sales(spark, data_dir)
    amendments.start_model_refresh(filings, sales, output_dir, every).awaitTermination()


COMMANDS = (
    run,
    show,
    unused,
    describe,
    ingest,
    study,
    report,
    price,
    compact,
    stream_ingest,
    stream_weekly,
    stream_histogram,
    stream_scores,
    stream_errors,
    stream_model,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command", None)
    if command is None:
        for name, function in discover_analyses().items():
            print(f"{name:28} {_get_docstring_summary(function)}")
        return 0
    if command is run and options["analysis"] not in discover_analyses():
        parser.error(
            f"there is no analysis named {options['analysis']}; see the 'list' command"
        )
    try:
        command(build_session(), **options)
    except (InputError, AnalysisException) as exc:
        print(f"deedstat: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedstat", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the analyses that 'run' accepts.")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _show_result(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
