"""Run a job from the command line.

Each command's options map to its job's parameters. Pass input tables as Parquet paths, catalog
tables as ``database.table`` (with a location on the first run), and mappings as JSON. Spark's
default catalog is in-memory, so commands that need an existing table, such as
``register-uploads``, require a session with a persistent catalog.
"""

import argparse
import datetime
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlake.jobs import (
    analysis,
    arrivals,
    compaction,
    imports,
    landing,
    publishing,
    quotes,
    refining,
    repairs,
)
from basketlake.models import clusters, exit_risk, forecast
from basketlake.plans.registry import run_plan
from basketlake.session import build_session, scratch_scope
from basketlake.sources.catalog import TableAddress
from basketlake.sources.folders import Folder
from basketlake.sources.inputs import read_input, stream_input
from basketlake.streaming import changes as change_streams
from basketlake.streaming import landing as landing_streams
from basketlake.streaming import notifications as notification_streams
from basketlake.streaming import quotes as quote_streams
from basketlake.streaming import refining as refining_streams

JOBS: Sequence[Callable] = (
    publishing.bootstrap_catalog,
    landing.land_payloads,
    landing.register_uploads,
    refining.publish_day,
    refining.publish_days,
    refining.backfill,
    refining.publish_day_by_ticker,
    refining.refine_with_quarantine,
    refining.enrich_new_days,
    arrivals.publish_announced_days,
    arrivals.refine_announced_folders,
    arrivals.merge_relanded_files,
    imports.publish_feeds,
    imports.import_exports,
    repairs.repair_misdated_rows,
    repairs.merge_legacy_table,
    repairs.publish_standardized,
    compaction.compact_table,
    publishing.query_date_range,
    publishing.publish_csv_table,
    publishing.export_csv,
    analysis.analyse_stocks,
    analysis.analyse_csv_files,
    analysis.analyse_exports,
    analysis.land_publish_and_analyse,
    analysis.publish_ticker_master,
    analysis.update_stock_stats,
    analysis.update_member_estimates,
    quotes.extract_quote_prices,
    clusters.cluster_stocks,
    forecast.forecast_weights,
    exit_risk.predict_exits,
    landing_streams.land_arriving_payloads,
    landing_streams.monitor_captures,
    refining_streams.refine_arriving_files,
    refining_streams.follow_raw_folders,
    refining_streams.serve_current_portfolios,
    change_streams.track_daily_changes,
    notification_streams.fold_notification_bursts,
    notification_streams.track_trigger_delays,
    quote_streams.build_candles,
    quote_streams.track_moving_prices,
    quote_streams.serve_latest_quotes,
    quote_streams.alert_on_price_jumps,
    run_plan,
)

_PARSERS = {datetime.date: datetime.date.fromisoformat, dict[str, str]: json.loads}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="basketlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job_doc.splitlines()[0],
            description=job_doc,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter_options(subparser, parameter)
    return parser


def _add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    arg_type = parameter.annotation
    if arg_type is DataFrame:
        parser.add_argument(option, required=True, metavar="PATH")
    elif arg_type is TableAddress:
        parser.add_argument(option, required=True, metavar="DATABASE.TABLE")
        parser.add_argument(
            f"{option}-location", metavar="PATH", help="if it must be created"
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type is not SparkSession:
        arg_type = (
            typing.get_args(arg_type)[0]
            if isinstance(arg_type, UnionType)
            else arg_type
        )
        converter = _PARSERS.get(arg_type, arg_type)
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            option, type=converter, required=required, default=parameter.default
        )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job to completion and display its result."""
    signature = inspect.signature(options.job)
    reader = (
        stream_input if signature.return_annotation is StreamingQuery else read_input
    )

    def resolve_argument(name: str, arg_type: type):
        if arg_type is SparkSession:
            return spark
        value = getattr(options, name)
        if arg_type is TableAddress:
            database, _, table = value.rpartition(".")
            return TableAddress(
                database or "default", table, getattr(options, f"{name}_location")
            )
        return reader(spark, name, value) if arg_type is DataFrame else value

    parameters = signature.parameters.values()
    result = options.job(
        *(resolve_argument(param.name, param.annotation) for param in parameters)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, Folder):
        print(f"Updated {result.location}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job in a dedicated Spark session."""
    options = build_parser().parse_args(argv)
    with build_session(f"basketlake {options.job.__name__}") as spark, scratch_scope(
        spark
    ):
        run(spark, options)
