"""The command line: one subcommand for each job. Inputs are Parquet paths or stored tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lanetrace import queries
from lanetrace.models.recurrent import RecurrentSettings
from lanetrace.models.shards import Schedule
from lanetrace.models.weights import load_model
from lanetrace.operators.samples import HISTORY, HORIZON
from lanetrace.plans import bundles, feature_selection, preparation
from lanetrace.plans.catalog import ChampionCatalog
from lanetrace.plans.cleaned_table import CleanedTable
from lanetrace.plans.experiments import (
    Experiment,
    compare_forecasters,
    forecaster_grid,
    review_runs,
)
from lanetrace.plans.icons import sync_icons
from lanetrace.plans.preparation import load_telemetry
from lanetrace.plans.roles import store_roles
from lanetrace.schema import (
    ALL_ROWS_FILTER,
    MERGE_COLUMNS,
    TELEMETRY_SCHEMA,
    TELEMETRY_TYPES,
)
from lanetrace.session import build_session
from lanetrace.sources.captures import read_recording_stream
from lanetrace.sources.rule_files import read_rules
from lanetrace.sources.tables import Table
from lanetrace.streaming import forecasts, ingest, summaries
from lanetrace.streaming.live_view import follow_captures

_SELECTIONS = {
    "position": feature_selection.select_position_features,
    "temporal": feature_selection.select_temporal_features,
    "role": feature_selection.select_role_features,
}
_SUMMARIES = {
    "state": summaries.follow_track_state,
    "zones": summaries.follow_zone_minutes,
    "roles": summaries.follow_roles,
}


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a folder of recordings, fit rules and clean it. Lists the unusable files."""
    columns = tuple(TELEMETRY_TYPES) if args.all_columns else MERGE_COLUMNS
    return preparation.prepare_captures(spark, args.folder, args.output, columns)[1]


def _combine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a folder of recordings into one table. Lists the unusable files."""
    return preparation.combine_captures(spark, args.folder, args.output).unusable


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the invalid rows of raw telemetry, and count the verdicts of each game."""
    return preparation.validate_telemetry(
        load_telemetry(spark, args.telemetry), args.quarantine
    )


def _fit_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit normalisation rules to raw telemetry."""
    return preparation.fit_rule_file(
        load_telemetry(spark, args.telemetry), args.rules
    ).entries()


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the cleaned table by fitted or hand-edited rules."""
    telemetry = load_telemetry(spark, args.telemetry)
    rules = read_rules(spark, args.rules)
    return preparation.clean_by_rules(
        telemetry, rules, CleanedTable(spark, args.cleaned)
    )


def _clean_fixed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the cleaned table with fixed scales and champion ids."""
    inputs = load_telemetry(spark, args.telemetry), spark.read.parquet(args.champions)
    return preparation.clean_with_fixed_scales(
        *inputs, CleanedTable(spark, args.cleaned), args.ids
    )


def _roles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a role on every row of the cleaned table, and count the rows of each role."""
    cleaned = CleanedTable(spark, args.cleaned)
    return store_roles(
        cleaned, recalculate=not args.report_only, exclusive=args.exclusive
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score and select the values that explain position."""
    scores = _SELECTIONS[args.scope](
        CleanedTable(spark, args.cleaned).read(), args.output
    )
    return scores.orderBy("importance_rank", "target")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare position forecasters, going on from any finished runs."""
    grid = forecaster_grid(args.units, args.epochs)
    if unknown := set(args.models) - grid.keys():
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {list(grid)}")
    experiment = Experiment(
        {name: grid[name] for name in args.models or grid},
        args.histories,
        args.horizons,
        row_filter=args.row_filter,
        amount=args.amount,
        schedule=replace(
            Experiment.schedule,
            rounds=args.rounds,
            shard_samples=args.shard_samples,
            lanes=args.lanes,
        ),
    )
    rows = CleanedTable(spark, args.cleaned).read()
    errors = compare_forecasters(rows, args.runs, experiment, train=not args.load_only)
    return errors.orderBy("test_error")


def _review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank saved runs, and store the error maps and histograms of the best beside them."""
    experiment = Experiment(
        {},
        args.histories,
        args.horizons,
        row_filter=args.row_filter,
        amount=args.amount,
    )
    error_maps = Table(spark, f"{args.runs}/review/error_maps")
    error_maps.replace(
        review_runs(CleanedTable(spark, args.cleaned).read(), args.runs, experiment)
    )
    return Table(spark, f"{args.runs}/review/metrics").read().orderBy("mean_test_error")


def _fit_bundle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit rules and a forecaster to raw telemetry, and save them as one model. Lists the rules."""
    network = args.units and RecurrentSettings(args.units, args.epochs)
    telemetry = load_telemetry(spark, args.telemetry)
    bundle = bundles.fit_bundle(
        telemetry, args.bundle, args.history, args.horizon, network
    )
    return bundle.stages[0].rules.entries()


def _apply_bundle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast raw telemetry in map units with a saved bundle, and store the forecasts."""
    output = Table(spark, args.output)
    output.replace(
        bundles.apply_bundle(load_telemetry(spark, args.telemetry), args.bundle)
    )
    return output.read()


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the champion catalogue of every fetched roster page."""
    inputs = map(spark.read.parquet, (args.pages, args.champions))
    return ChampionCatalog(spark, args.output).build(*inputs, strict=args.strict)


def _icons(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the missing champion icons from fetched images."""
    inputs = map(
        spark.read.parquet, (args.champions, args.listings, args.images, args.stored)
    )
    return sync_icons(*inputs, args.folder, args.logs)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append arriving recordings to the combined table. Lists the unusable files."""
    arriving = read_recording_stream(spark, args.folder, args.output)
    job = ingest.ingest_captures(arriving, args.output, args.interval)
    job.result()
    return job.unusable.read()


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow arriving recordings through to every player's latest position and forecast."""
    arriving = read_recording_stream(spark, args.folder, args.output)
    model, _ = load_model(spark, args.model)
    return follow_captures(arriving, model, args.output, args.interval).result()


def _read_telemetry_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.ingested:
        return ingest.read_ingested_stream(spark, args.folder)
    return spark.readStream.schema(TELEMETRY_SCHEMA).parquet(args.folder)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a summary of every track current as telemetry files arrive in a folder."""
    return _SUMMARIES[args.summary](
        _read_telemetry_stream(spark, args), args.output, args.interval
    ).result()


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a saved run's forecasts, or its errors, current as telemetry files arrive."""
    follow = (
        forecasts.follow_forecast_errors if args.errors else forecasts.follow_forecasts
    )
    model, _ = load_model(spark, args.model)
    return follow(
        _read_telemetry_stream(spark, args), model, args.output, interval=args.interval
    ).result()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made report on a folder of tables. Its own help lists them all."""
    rows = args.query(spark, args.data_dir)
    if not args.output:
        return rows
    rows.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    names = (found.name for found in pkgutil.iter_modules(queries.__path__))
    modules = (
        importlib.import_module(f".{name}", queries.__name__)
        for name in names
        if name != "inputs"
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanetrace", description=__doc__)
    parser.add_argument("--show", type=int, default=30, help="result rows to print")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(run, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        return command

    prepare = job(_prepare, "folder", "output")
    prepare.add_argument(
        "--all-columns", action="store_true", help="keep all 29 columns"
    )
    job(_combine, "folder", "output")
    job(_validate, "telemetry", "quarantine")
    job(_fit_rules, "telemetry", "rules")
    job(_clean, "telemetry", "rules", "cleaned")
    job(_clean_fixed, "telemetry", "champions", "cleaned", "ids")
    roles = job(_roles, "cleaned")
    roles.add_argument(
        "--report-only", action="store_true", help="count the stored roles"
    )
    roles.add_argument(
        "--exclusive", action="store_true", help="never pick the jungler for mid"
    )
    features = job(_features, "cleaned", "output")
    features.add_argument("--scope", choices=_SELECTIONS, default="position")
    train = job(_train, "cleaned", "runs")
    train.add_argument(
        "--models", nargs="+", default=[], help="by default the whole grid"
    )
    train.add_argument("--units", type=int, default=128)
    train.add_argument("--epochs", type=int, default=10)
    train.add_argument(
        "--rounds", type=int, default=Schedule.rounds, help="Spark jobs per epoch"
    )
    train.add_argument("--shard-samples", type=int, default=Schedule.shard_samples)
    train.add_argument(
        "--lanes", type=int, help="tasks per job; by default as the samples need"
    )
    bundle = job(_fit_bundle, "telemetry", "bundle")
    bundle.add_argument("--history", type=int, default=HISTORY)
    bundle.add_argument("--horizon", type=int, default=HORIZON)
    bundle.add_argument(
        "--units", type=int, help="of a network; the model is linear without"
    )
    bundle.add_argument("--epochs", type=int, default=RecurrentSettings.epochs)
    job(_apply_bundle, "telemetry", "bundle", "output")
    for command in (train, job(_review, "cleaned", "runs")):
        command.add_argument(
            "--histories", nargs="+", type=int, default=Experiment.histories
        )
        command.add_argument(
            "--horizons", nargs="+", type=int, default=Experiment.horizons
        )
        command.add_argument(
            "--row-filter", default=ALL_ROWS_FILTER, help="a Spark SQL condition"
        )
        command.add_argument(
            "--amount", type=float, help="a share (below 1) or a number of tracks"
        )
    train.add_argument("--load-only", action="store_true", help="list the saved runs")
    catalog = job(_catalog, "pages", "champions", "output")
    catalog.add_argument(
        "--strict", action="store_true", help="fail on any rejected page or row"
    )
    job(_icons, "champions", "listings", "images", "stored", "folder", "logs")
    follow = job(_follow, "folder", "output")
    follow.add_argument("--summary", choices=_SUMMARIES, default="state")
    forecast = job(_forecast, "folder", "model", "output")
    forecast.add_argument(
        "--errors", action="store_true", help="follow errors, not forecasts"
    )
    for stream in (follow, forecast):
        stream.add_argument(
            "--ingested", action="store_true", help="follow an ingest job's output"
        )
    live = job(_live, "folder", "model", "output")
    for stream in (job(_ingest, "folder", "output"), follow, forecast, live):
        stream.add_argument(
            "--interval", help="keep running, for example every '1 minute'"
        )
    reports = job(_report).add_subparsers(required=True, metavar="name")
    for name, query in _discover_reports().items():
        report = reports.add_parser(name, help=query.__doc__, description=query.__doc__)
        report.set_defaults(query=query)
        report.add_argument("data_dir")
        report.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the start of its result."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(SparkSession.getActiveSession() or build_session(), args).show(
        args.show, truncate=60
    )
