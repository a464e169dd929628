"""The command line. Each command starts one job and shows the first rows of its result."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import (
    BASELINE_MODEL,
    CENSOR_DATE,
    DEFAULT_SEED,
    DEFAULT_TARGET,
    HIGH_RISK_THRESHOLD,
    NETWORK_MODEL,
)
from lapsewatch.errors import InputError, ModelError, TooLargeError
from lapsewatch.explain.coefficients import TOP_COEFFICIENTS, coefficient_table
from lapsewatch.explain.importance import DEFAULT_REPEATS
from lapsewatch.features.panel import PanelSettings
from lapsewatch.models.network import NetworkSettings
from lapsewatch.models.risk_model import RiskModel
from lapsewatch.models.store import Registry, load_model, models_from_table
from lapsewatch.monitoring.report import AlertThresholds
from lapsewatch.outreach import DOLLARS_PER_SCORE, TOP_K
from lapsewatch.plans import (
    contacts,
    controls,
    end_to_end,
    explanations,
    forecast,
    portfolio,
    refresh,
    scoring,
    training,
    upserts,
    validation,
)
from lapsewatch.queries import inputs
from lapsewatch.queries.catalog import discover_queries
from lapsewatch.session import build_session
from lapsewatch.sources.policy_files import read_policies
from lapsewatch.sources.tables import load, read_table, table_path, write_table
from lapsewatch.streaming import payments, requests, scores, snapshots
from lapsewatch.streaming.runner import Inbox

MAX_DISPLAY_ROWS = 40

_MERGE_JOBS = {
    "snapshots": upserts.merge_snapshots,
    "notices": upserts.merge_notices,
    "scores": upserts.merge_scores,
}
_STREAMING_JOBS = {
    "payments": payments.start_tracking,
    "distributions": scores.start_distributions,
}
_SCORING_STREAMING_JOBS = {
    "answers": requests.start_answering,
    "traffic": requests.start_monitor,
    "risks": snapshots.start_scoring,
}
_MODEL_HELP = "a model folder, or TABLE.parquet#NAME for a row of a saved-models table"


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write policies as a raw Parquet or CSV export with fresh ids."""
    return portfolio.export_policies(
        read_policies(spark, args.policies, args.multi_line), args.out
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn raw CSV files into a clean policy table, setting bad lines aside."""
    return portfolio.ingest_policy_csv(spark, args.raw, args.out)


def panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the policy-quarter panel and its manifest."""
    if args.set_aside_bad_lines:
        portfolio.build_panel_from_csv(
            spark, args.raw, args.out, _settings_from_args(PanelSettings, args)
        )
    else:
        portfolio.build_policy_panel(
            spark,
            args.raw,
            args.out,
            _settings_from_args(PanelSettings, args),
            args.multi_line,
        )
    return portfolio.read_manifest(spark, args.out)


def train_logreg(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, save and measure the logistic baseline."""
    return training.train_logreg(
        spark, args.panel, args.out, args.target, args.include_djia
    )


def train_network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, save and measure the embedding network."""
    settings = _settings_from_args(NetworkSettings, args)
    return training.train_network(
        spark, args.panel, args.out, args.target, settings, args.include_djia
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run export, panel build and both trainers, skipping finished stages; or redo one stage."""
    end_to_end.run_stages(spark, args.policies, args.out, args.stage)
    return None if args.stage else end_to_end.read_results(spark, args.out)


def coefficients(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the largest coefficients of a logistic model."""
    return explanations.write_top_coefficients(
        coefficient_table(spark, _resolve_model(spark, args.model)), args.out, args.top
    )


def importance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a model's permutation importances on the test split."""
    rows = portfolio.read_panel(spark, args.panel, args.target)
    model = _resolve_model(spark, args.model)
    return explanations.write_importance(
        rows, model, args.out, args.target, args.repeats, args.seed
    )


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write metrics, curves, lift and calibration of saved models on the validation and test splits."""
    models = [_resolve_model(spark, source) for source in args.models]
    rows = portfolio.read_panel(spark, args.panel, args.target)
    return validation.compare_models(rows, models, args.out, args.target)


def score_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of JSON requests, setting invalid ones aside."""
    return scoring.score_requests(
        read_table(spark, args.requests), _resolve_model(spark, args.model), args.out
    )


def score_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The production batch run: versioned scores, outreach lists, drift and audit."""
    saved = [
        f"{table_path(args.data, 'saved_models')}#{name}"
        for name in (BASELINE_MODEL, NETWORK_MODEL)
    ]
    models = [_resolve_model(spark, source) for source in args.models or saved]
    return scoring.run_batch_scoring(
        load(spark, args.data, "policy_snapshots"),
        models,
        args.out,
        args.dates,
        args.top,
    )


def score_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The production batch run for retrained models, which take the whole feature view."""
    extracts = load(spark, args.data, "policy_snapshots")
    sources = inputs.load_view_sources(spark, args.data)
    registry = Registry(spark, args.registry)
    return scoring.run_view_scoring(
        extracts, sources, registry, dict(args.use), args.out, args.dates, args.top
    )


def persistency(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast the exits of the policies in force with a saved competing-risks model."""
    policies = read_policies(spark, args.policies)
    model = _resolve_model(spark, args.model)
    return forecast.write_forecast(
        policies, model, args.out, args.observed_until, args.quarters
    )


def contact_lists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a contact list per scoring run: the riskiest, all above a threshold, or what a budget pays for."""
    if args.rule == "calibrated":
        tables = (
            load(spark, args.data, table)
            for table in ("terminations", "policies", "products")
        )
        risks = inputs.load_current_risks(spark, args.data)
        return contacts.write_calibrated_contacts(
            risks, *tables, args.out, args.dollars_per_score
        )
    if args.rule == "budget":
        return contacts.write_budgeted_contacts(
            inputs.load_scores_with_expected_value(spark, args.data),
            args.out,
            args.dollars_per_score,
        )
    current = inputs.load_current_scores(spark, args.data)
    policies = load(spark, args.data, "policies")
    if args.rule == "threshold":
        return contacts.write_high_risk(current, policies, args.out, args.threshold)
    return contacts.write_top_k(current, policies, args.out, args.top)


def feature_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the production feature view and its feature contract."""
    scorable = inputs.load_scorable_snapshots(spark, args.data)
    sources = inputs.load_view_sources(spark, args.data)
    return refresh.write_feature_view(scorable, sources, args.out, args.dates)


def monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the monitoring report and the escalation list."""
    sources = (
        load(spark, args.data, table)
        for table in ("score_log", "policy_snapshots", "terminations")
    )
    return controls.write_monitoring_report(
        *sources,
        args.out,
        _settings_from_args(AlertThresholds, args),
        args.observed_until,
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one delivery into the stored snapshots, notices or scores."""
    _MERGE_JOBS[args.table](read_table(spark, args.delivery), args.out, args.name)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current from arriving files; stops once caught up unless given --every."""
    inbox = Inbox(args.inbox, args.files_per_batch)
    if args.job in _STREAMING_JOBS:
        query = _STREAMING_JOBS[args.job](spark, inbox, args.out, args.every)
    elif args.job in _SCORING_STREAMING_JOBS and args.model:
        query = _SCORING_STREAMING_JOBS[args.job](
            spark, inbox, _resolve_model(spark, args.model), args.out, args.every
        )
    elif args.job == "labels" and args.notices:
        notices = Inbox(args.notices, args.files_per_batch)
        query = scores.start_labelling(
            spark, inbox, notices, args.out, args.observed_until, args.every
        )
    else:
        raise InputError(
            f"The {args.job} stream needs {'--notices' if args.job == 'labels' else '--model'}."
        )
    query.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query and write its result, beside its other outputs, as result.parquet."""
    function = discover_queries()[args.name]
    outputs = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(function).parameters
        else {}
    )
    return write_table(
        function(spark, args.data, **outputs), table_path(args.out, "result")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Lapse-risk analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for name in (*paths, "out"):
            explanation = _MODEL_HELP if name == "model" else None
            added.add_argument(
                f"--{name}", required=True, metavar="PATH", help=explanation
            )
        if "panel" in paths:
            added.add_argument(
                "--target", default=DEFAULT_TARGET, help="the label column"
            )
        return added

    exporting = command(export, "policies")
    command(ingest, "raw")
    options = command(panel, "raw")
    for reading in (exporting, options):
        reading.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted CSV values may hold line breaks",
        )
    options.add_argument(
        "--set-aside-bad-lines", action="store_true", help="read --raw as untrusted CSV"
    )
    _add_settings_args(options, PanelSettings)
    command(train_logreg, "panel").add_argument("--include-djia", action="store_true")
    options = command(train_network, "panel")
    options.add_argument("--include-djia", action="store_true")
    _add_settings_args(options, NetworkSettings)
    command(run, "policies").add_argument(
        "--stage", choices=end_to_end.STAGE_DEPENDENCIES
    )
    command(coefficients, "model").add_argument(
        "--top", type=int, default=TOP_COEFFICIENTS
    )
    options = command(importance, "panel", "model")
    options.add_argument("--repeats", type=int, default=DEFAULT_REPEATS)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command(compare, "panel").add_argument(
        "--models", nargs="+", required=True, help=f"each {_MODEL_HELP}"
    )
    command(score_requests, "requests", "model")
    options = command(score_snapshots, "data")
    options.add_argument(
        "--models",
        nargs="+",
        help=f"each {_MODEL_HELP}; by default the two in production",
    )
    retrained = command(score_view, "data", "registry")
    retrained.add_argument(
        "--use", nargs=2, action="append", required=True, metavar=("NAME", "VERSION")
    )
    for scoring_run in (options, retrained):
        scoring_run.add_argument(
            "--top", type=int, default=TOP_K, help="length of each outreach list"
        )
    for dated in (options, retrained, command(feature_view, "data")):
        dated.add_argument(
            "--dates",
            nargs="+",
            type=date.fromisoformat,
            help="run dates; by default all",
        )
    options = command(persistency, "policies", "model")
    options.add_argument("--quarters", type=int, default=forecast.FORECAST_QUARTERS)
    _add_observed_until_arg(options)
    options = command(contact_lists, "data")
    options.add_argument("rule", choices=["top", "threshold", "budget", "calibrated"])
    options.add_argument("--top", type=int, default=TOP_K, help="length of each list")
    options.add_argument("--threshold", type=float, default=HIGH_RISK_THRESHOLD)
    options.add_argument(
        "--dollars-per-score",
        type=float,
        default=DOLLARS_PER_SCORE,
        help="sets each run's budget",
    )
    options = command(monitor, "data")
    _add_settings_args(options, AlertThresholds)
    _add_observed_until_arg(options)
    options = command(merge, "delivery")
    options.add_argument("table", choices=_MERGE_JOBS)
    options.add_argument(
        "--name",
        required=True,
        help="the delivery's name, under which unusable rows are filed",
    )
    options = command(stream, "inbox")
    options.add_argument(
        "job", choices=[*_SCORING_STREAMING_JOBS, *_STREAMING_JOBS, "labels"]
    )
    options.add_argument("--model", metavar="PATH", help=_MODEL_HELP)
    options.add_argument(
        "--notices",
        metavar="PATH",
        help="the folder in which termination notices arrive",
    )
    _add_observed_until_arg(options)
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--every", help="keep running and poll at this interval, such as '1 minute'"
    )
    command(query, "data").add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, ModelError, TooLargeError) as error:
        print(f"lapsewatch: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)
    return 0


def _resolve_model(spark: SparkSession, source: str) -> RiskModel:
    path, _, name = source.partition("#")
    return (
        models_from_table(read_table(spark, path), name)[0]
        if name
        else load_model(spark, path)
    )


def _add_observed_until_arg(parser: argparse.ArgumentParser) -> None:
    explanation = "the last day whose terminations are known; default: %(default)s"
    parser.add_argument(
        "--observed-until",
        type=date.fromisoformat,
        default=CENSOR_DATE,
        help=explanation,
    )


def _add_settings_args(parser: argparse.ArgumentParser, settings: type) -> None:
    """One option per field of a settings class, typed like its default. Optional fields are whole numbers."""
    special = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat},
        tuple: {"type": int, "nargs": "*"},
        type(None): {"type": int},
    }
    for field in fields(settings):
        kind = special.get(type(field.default), {"type": type(field.default)})
        option = "--" + field.name.replace("_", "-")
        parser.add_argument(
            option, default=field.default, help="default: %(default)s", **kind
        )


def _settings_from_args(settings: type, args: argparse.Namespace):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )
