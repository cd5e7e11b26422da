"""Run the jobs from a shell or a scheduler."""

import argparse
import importlib
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.columns import SERVING_FEATURES
from blotter.errors import BlotterError, NotFoundError
from blotter.models.registry import DEFAULT_MODEL_NAME, ModelRegistry
from blotter.models.tuning import FULL_SEARCH, QUICK_SEARCH
from blotter.operators.comparison import CHAMPION, compare_named_models, rank_versions
from blotter.plans.features import BuildResult, FeaturePipeline
from blotter.plans.ingestion import RollingHistory
from blotter.plans.promotion import MonthlyCycle, train_on_build
from blotter.plans.scoring import score_incidents
from blotter.plans.training import recorded_test_metrics
from blotter.session import build_session
from blotter.sources.incidents import parse_raw_incidents, parse_sites
from blotter.sources.metrics import MetricsTable
from blotter.sources.tables import read_table
from blotter.streaming.incidents import (
    DailyCountStream,
    HistoryStream,
    DeduplicationStream,
)
from blotter.streaming.pages import EnrichmentStream
from blotter.streaming.requests import ScoringStream

_INCIDENT_STREAMS = {
    "history": HistoryStream,
    "versions": DeduplicationStream,
    "counts": DailyCountStream,
}
_MAX_DISPLAY_ROWS = 200


def _load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the history snapshot for a run date from the incidents table."""
    raw_df = read_table(spark, args.data, "incidents")
    snapshot = RollingHistory(spark, args.folder).pull_from(raw_df, args.run_date)
    print(f"{snapshot.count()} incidents in {snapshot.folder}")


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the feature pipeline that builds the train and test sets for a run date."""
    print(
        FeaturePipeline(spark, args.folder, args.run_date)
        .run(*_read_raw_tables(spark, args.data))
        .status
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit and register boosted trees on the latest complete feature build."""
    build = BuildResult.newest(spark, args.folder)
    train_on_build(args.folder, build, args.space, args.alias, args.features).show(
        vertical=True
    )


def _run_training_cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features, train a challenger, promote it if better, and score the ingested data."""
    cycle = MonthlyCycle(args.folder, args.run_date, args.space, features=args.features)
    scores = cycle.run(*_read_raw_tables(spark, args.data))
    print(f"{scores.count()} scores in {scores.folder}" if scores else "no_data")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the raw incidents table with the champion model."""
    incidents = parse_raw_incidents(read_table(spark, args.data, "incidents"))
    champion = ModelRegistry(spark, args.folder).load(CHAMPION)
    _write_or_show(
        score_incidents(incidents, _read_stations(spark, args.data), champion), args.out
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote the challenger to champion."""
    ModelRegistry(spark, args.folder).promote()
    _list_models(spark, args)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to the previous champion."""
    ModelRegistry(spark, args.folder).roll_back()
    _list_models(spark, args)


def _list_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the saved model versions with their aliases and test metrics, best first."""
    registry = ModelRegistry(spark, args.folder)
    metrics = recorded_test_metrics(spark, args.folder)
    _write_or_show(
        rank_versions(registry.version_table(), registry.aliases.read(), metrics), None
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare a champion and a challenger on the test metrics recorded at training."""
    names = args.champion, args.challenger
    champion_registry, challenger_registry = (
        ModelRegistry(spark, args.folder, name) for name in names
    )
    versions = (
        champion_registry.version_table()
        .union(challenger_registry.version_table())
        .distinct()
    )
    metrics = recorded_test_metrics(spark, args.folder)
    _write_or_show(
        compare_named_models(
            champion_registry.aliases.read(), versions, metrics, *names
        ),
        None,
    )


def _list_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the metrics that jobs have reported."""
    _write_or_show(
        MetricsTable(spark, args.folder).read().orderBy("run", "name"), args.out
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files in an input directory."""
    if args.job == "pages":
        if args.stations is None:
            raise NotFoundError("the pages stream needs --stations")
        job = EnrichmentStream(
            spark, args.inbox, args.folder, _read_stations(spark, args.stations)
        )
    elif args.job == "requests":
        job = ScoringStream(
            spark, args.inbox, args.folder, ModelRegistry(spark, args.folder)
        )
    else:
        job = _INCIDENT_STREAMS[args.job](spark, args.inbox, args.folder)
    job.start(args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"blotter.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise NotFoundError(f"there is no query {args.name}") from error
    _write_or_show(query(spark, args.data), args.out)


_ARGUMENTS = {
    "name": {"help": "module and function, such as profiles.daily_counts"},
    "job": {"choices": [*_INCIDENT_STREAMS, "pages", "requests"]},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--folder": {
        "required": True,
        "help": "folder that holds the stages, models and metrics",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first of a month",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--stations": {"help": "folder that holds the stations table"},
    "--every": {
        "help": "keep running, and look for new files at this interval: '1 minute'"
    },
    "--out": {
        "help": f"new folder for the result; without it, up to {_MAX_DISPLAY_ROWS} rows are shown"
    },
    "--alias": {
        "default": CHAMPION,
        "help": "alias of the new version (default: %(default)s)",
    },
    "--serving": {
        "dest": "features",
        "action": "store_const",
        "const": SERVING_FEATURES,
        "help": "fit on the seven features that requests carry, not on those the build selected",
    },
    "--champion": {
        "default": DEFAULT_MODEL_NAME,
        "help": "the model name that has the champion",
    },
    "--challenger": {
        "default": DEFAULT_MODEL_NAME,
        "help": "the one that has the challenger",
    },
    "--quick": {
        "dest": "space",
        "action": "store_const",
        "const": QUICK_SEARCH,
        "default": FULL_SEARCH,
        "help": "try 3 cheap settings instead of 40 from the full ranges",
    },
}

_COMMANDS = {
    "load-history": (_load_history, ["--data", "--folder", "--run-date"]),
    "build-features": (_build_features, ["--data", "--folder", "--run-date"]),
    "train": (_train, ["--folder", "--alias", "--serving", "--quick"]),
    "cycle": (
        _run_training_cycle,
        ["--data", "--folder", "--run-date", "--serving", "--quick"],
    ),
    "score": (_score, ["--data", "--folder", "--out"]),
    "compare": (_compare, ["--folder", "--champion", "--challenger"]),
    "promote": (_promote, ["--folder"]),
    "roll-back": (_roll_back, ["--folder"]),
    "models": (_list_models, ["--folder"]),
    "metrics": (_list_metrics, ["--folder", "--out"]),
    "stream": (_run_stream, ["job", "--inbox", "--folder", "--stations", "--every"]),
    "query": (_run_query, ["name", "--data", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (BlotterError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "portal_pages"), read_table(
        spark, data_dir, "stations"
    )


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sites(read_table(spark, data_dir, "stations"))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
