"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.jobs import (
    backfill,
    capped_table,
    dashboard,
    drift,
    evaluation,
    feed,
    full_run,
    history_study,
    offline_table,
    promotion,
    recalibration,
    scaling,
    serving,
    training,
    validation,
)
from tillwatch.plans.catalog import QUERIES
from tillwatch.session import build_session
from tillwatch.sources.tables import write_and_read
from tillwatch.streaming import budget_alerts, progress
from tillwatch.streaming import features as feature_streams
from tillwatch.streaming import feed as feed_stream
from tillwatch.streaming import serving as serving_streams
from tillwatch.streaming import totals as total_streams


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query, such as features.all_features, on a data directory.

    If an output directory is given, write the result there as a table named after the query.
    """
    if name not in QUERIES:
        raise SystemExit(f"no query is named {name}; there are: {', '.join(QUERIES)}")
    result_df = QUERIES[name](spark, data_dir)
    return (
        result_df if output is None else write_and_read(result_df, f"{output}/{name}")
    )


COMMANDS: Mapping[str, Callable[..., Any]] = {
    "run": full_run.run_everything,
    "run-and-report": full_run.run_and_report,
    "validate": validation.validate_transactions,
    "build-table": offline_table.build_offline_table,
    "extend-capped-table": capped_table.extend_capped_table,
    "audit-table": offline_table.audit_offline_table,
    "study-history": history_study.study_history_lengths,
    "start-dated-table": backfill.start_dated_table,
    "backfill": backfill.backfill,
    "train": training.train_model,
    "retrain": promotion.retrain_and_promote,
    "score-table": training.score_table,
    "backtest": training.backtest,
    "ablate": training.ablate,
    "warm-state": serving.warm_state,
    "serve": serving.serve_requests,
    "start-events": feed.start_event_table,
    "merge-feed": feed.merge_feed,
    "refresh-state": feed.refresh_state,
    "extend-table": feed.extend_offline_table,
    "evaluate": evaluation.evaluate_score_log,
    "recalibrate": recalibration.recalibrate_scores,
    "apply-calibration": recalibration.apply_saved_maps,
    "measure-drift": drift.measure_drift,
    "judge-drift": drift.judge_drift,
    "record-operations": dashboard.record_operations,
    "dashboard": dashboard.build_dashboard,
    "report": dashboard.report_run,
    "top-features": training.chart_top_features,
    "measure-scaling": scaling.measure_scaling,
    "publish-scaling": scaling.publish_scaling,
    "stream-features": feature_streams.stream_features,
    "stream-table": feature_streams.stream_offline_table,
    "stream-forgetting": feature_streams.stream_forgetting,
    "stream-scores": feature_streams.stream_scores,
    "stream-alerts": feature_streams.stream_alerts,
    "stream-budget-alerts": budget_alerts.stream_budget_alerts,
    "stream-state": feature_streams.stream_state,
    "stream-event-time": feature_streams.stream_in_event_time,
    "stream-feed": feed_stream.stream_feed_features,
    "stream-lookups": serving_streams.stream_lookups,
    "stream-serving": serving_streams.stream_serving,
    "stream-daily-totals": total_streams.stream_daily_totals,
    "stream-merchant-hours": total_streams.stream_merchant_hours,
    "stream-latency": total_streams.stream_latency_budget,
    "stream-tracked": total_streams.stream_tracked_entities,
    "stream-report": progress.batch_reports,
    "query": run_query,
}


def _get_parameters(target: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    """Add one CLI option per parameter, expanding config dataclasses into one option per field."""
    for parameter in _get_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=param_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_arguments(
    options: argparse.Namespace, target: Callable[..., Any]
) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_parameters(target):
        param_type = parameter.annotation
        is_dataclass = dataclasses.is_dataclass(param_type)
        kwargs[parameter.name] = (
            param_type(**_build_arguments(options, param_type))
            if is_dataclass
            else getattr(options, parameter.name)
        )
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-fraud features, models and evaluation."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)

    job = COMMANDS[options.command]
    _print_result(
        job(
            SparkSession.getActiveSession() or build_session(),
            **_build_arguments(options, job),
        )
    )


def _print_result(result: object) -> None:
    """Print a job result, using JSON for an all-struct DataFrame and `show` for any other DataFrame."""
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif all(isinstance(field.dataType, StructType) for field in result.schema):
        print(json.dumps(result.first().asDict(recursive=True), indent=2))
    else:
        result.show(truncate=False)
