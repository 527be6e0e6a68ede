"""CLI for the batch and streaming jobs: ``python -m cutline <command> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from cutline.config import BoostingConfig, WindowConfig
from cutline.plans import backfill, ingest, outcomes, registration, scoring
from cutline.plans.experiments import Experiment
from cutline.plans.workflow import STAGES, Workflow
from cutline.session import build_session
from cutline.sources import schemas
from cutline.sources.parquet import stream_parquet
from cutline.store.definitions import BEHAVIOR, PRODUCT_CATALOG, RFM
from cutline.store.feature_store import FeatureStore
from cutline.store.online import ServingTable
from cutline.store.retrieval import Visibility
from cutline.store.tables import write_table
from cutline.streaming.ingest import FeedIngestion, WorkbookIngestion
from cutline.streaming.live import LiveFeatures
from cutline.streaming.totals import CustomerTotals, DecayedActivity
from cutline.streaming.windows import ProductWindows

Arguments = argparse.Namespace

PATHS = {
    "log": "the Parquet invoice log",
    "exports": "a folder of xlsx files",
    "frame": "a Parquet table with entity keys and event_timestamp",
    "source": "a Parquet folder that receives new files",
    "store": "the folder of the feature views",
    "serving": "the folder of the serving table",
    "keys": "a Parquet table with entity keys",
    "files": "Parquet files that another tool wrote",
    "predictions": "a Parquet table of scores, each with a score_id and model_version",
    "model": "the folder of the saved model",
    "output": "the folder to write to",
}

VIEWS = {view.name: view for view in (RFM, BEHAVIOR, PRODUCT_CATALOG)}

STREAMS = {
    "feed": (FeedIngestion, schemas.INVOICE_FEED),
    "workbooks": (WorkbookIngestion, schemas.WORKBOOKS),
    "totals": (CustomerTotals, schemas.INVOICE_LINES),
    "activity": (DecayedActivity, schemas.TELEMETRY),
    "products": (ProductWindows, schemas.TELEMETRY),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by spark-submit, or in a local session."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cutline").setLevel(logging.INFO)
    args.action(build_session(), args)


def _run_experiment(spark: SparkSession, args: Arguments) -> None:
    """Prepare, register, train and predict, skipping completed stages."""
    settings = _settings_or_default(WindowConfig, args), _settings_or_default(
        BoostingConfig, args
    )
    Workflow(spark, args.log, args.output, *settings).run(only=args.stage)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest spreadsheet exports into an invoice log, quarantining unreadable input."""
    ingest.import_workbooks(spark, args.exports, args.output)


def _materialize(spark: SparkSession, args: Arguments) -> None:
    """Materialize the customer feature views for the cutoffs from --start up to --end."""
    lines = ingest.read_log(spark, args.log)
    windows = _settings_from_args(WindowConfig, args)
    store = backfill.materialize(lines, args.store, args.start, args.end, windows)
    updated_store = FeatureStore.add_views(spark, args.store, store.views)
    if args.serving:
        ServingTable(updated_store, args.serving).refresh()


def _import_view(spark: SparkSession, args: Arguments) -> None:
    """Import and register a view with timezone-aware or nanosecond timestamps."""
    view = registration.import_view(spark, VIEWS[args.view], args.files, args.store)
    FeatureStore.add_views(spark, args.store, [view])


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the serving table from the registered views."""
    ServingTable(FeatureStore.load(spark, args.store), args.output).refresh()


def _lookup_online_features(spark: SparkSession, args: Arguments) -> None:
    """Look up features in the serving table by entity key and write the result."""
    store = FeatureStore.load(spark, args.store)
    keys = spark.read.parquet(args.keys)
    refs = args.features or store.feature_refs
    features = ServingTable(store, args.serving).look_up(
        keys, refs, args.at or datetime.now()
    )
    write_table(features, args.output, "features")


def _attach_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Attach outcomes to predictions whose label horizon is now covered by the log."""
    predictions = spark.read.parquet(args.predictions)
    lines = ingest.read_log(spark, args.log)
    outcomes.attach_outcomes(
        predictions, lines, args.output, args.run_no, args.horizon_days
    )


def _retrieve(spark: SparkSession, args: Arguments) -> None:
    """Join point-in-time features to an entity DataFrame and write the result."""
    store = FeatureStore.load(spark, args.store)
    entity_df = spark.read.parquet(args.frame)
    refs = args.features or store.feature_refs
    write_table(
        store.retrieve(entity_df, refs, Visibility(args.rule)), args.output, "features"
    )


def _score_active_customers(spark: SparkSession, args: Arguments) -> None:
    """Score the customers who are active at the end of the log."""
    scoring.predict_current(spark, args.log, args.model, args.output)


def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Backtest retraining over the most recent cutoffs and write per-fold metrics."""
    _build_experiment(spark, args).backtest(args.folds)


def _tune(spark: SparkSession, args: Arguments) -> None:
    """Tune the tree depth on a validation cutoff and save the best model."""
    _build_experiment(spark, args).tune_depth(args.depths)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on all available data, or continuously with --every."""
    job_cls, schema = STREAMS[args.job]
    stream = stream_parquet(spark, args.source, schema)
    job_cls(stream, args.output).start(args.every).awaitTermination()


def _run_streaming(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the customer views and their serving table from the message feed."""
    messages = stream_parquet(spark, args.source, schemas.INVOICE_FEED)
    job = LiveFeatures(
        messages, args.output, args.origin, _settings_or_default(WindowConfig, args)
    )
    job.start(args.every).awaitTermination()


def _build_experiment(spark: SparkSession, args: Arguments) -> Experiment:
    settings = _settings_from_args(WindowConfig, args), _settings_or_default(
        BoostingConfig, args
    )
    return Experiment(spark, args.log, args.store, args.output, *settings)


def _settings_or_default(
    config_cls: type[WindowConfig | BoostingConfig], args: Arguments
) -> WindowConfig | BoostingConfig:
    return _settings_from_args(config_cls, args) or config_cls()


def _settings_from_args(
    config_cls: type[WindowConfig | BoostingConfig], args: Arguments
) -> WindowConfig | BoostingConfig | None:
    """Build a config from its flags. Return None if none are set, so stored windows can apply."""
    values = {field.name: getattr(args, field.name) for field in fields(config_cls)}
    overrides = {name: value for name, value in values.items() if value is not None}
    return config_cls(**overrides) if overrides else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cutline")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, paths: Sequence[str], *config_classes: type
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, help=PATHS[path])
        for field in (
            field for config_cls in config_classes for field in fields(config_cls)
        ):
            flag = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=field.type, help=f"default {field.default}"
            )
        return subparser

    run = add_command(
        "run", _run_experiment, ["log", "output"], WindowConfig, BoostingConfig
    )
    run.add_argument(
        "--stage", choices=STAGES, help="run just this stage, even if finished"
    )
    add_command("ingest", _ingest, ["exports", "output"])
    materialize = add_command(
        "materialize", _materialize, ["log", "store"], WindowConfig
    )
    materialize.add_argument("--start", type=datetime.fromisoformat)
    materialize.add_argument("--end", type=datetime.fromisoformat)
    materialize.add_argument("--serving", help="a serving table to refresh afterwards")
    add_command("import", _import_view, ["files", "store"]).add_argument(
        "view", choices=VIEWS
    )
    add_command("refresh", _refresh, ["store", "output"])
    lookup = add_command(
        "lookup", _lookup_online_features, ["keys", "store", "serving", "output"]
    )
    lookup.add_argument("--at", type=datetime.fromisoformat, help="default now")
    retrieve = add_command("retrieve", _retrieve, ["frame", "store", "output"])
    for command in (lookup, retrieve):
        command.add_argument(
            "--features", nargs="+", metavar="VIEW:FEATURE", help="default all"
        )
    retrieve.add_argument(
        "--rule", choices=[rule.value for rule in Visibility], default="as-of"
    )
    add_command("score-today", _score_active_customers, ["log", "model", "output"])
    attach = add_command("outcomes", _attach_outcomes, ["predictions", "log", "output"])
    attach.add_argument(
        "--run-no", type=int, required=True, help="higher for every new run"
    )
    attach.add_argument("--horizon-days", type=int, default=WindowConfig.horizon_days)
    backtest = add_command(
        "backtest", _backtest, ["log", "store", "output"], WindowConfig, BoostingConfig
    )
    backtest.add_argument("--folds", type=int, default=3)
    tune = add_command(
        "tune", _tune, ["log", "store", "output"], WindowConfig, BoostingConfig
    )
    tune.add_argument("--depths", type=int, nargs="+", default=[2, 4, 6])
    stream = add_command("stream", _stream, ["source", "output"])
    stream.add_argument("job", choices=STREAMS)
    live = add_command("live", _run_streaming, ["source", "output"], WindowConfig)
    live.add_argument(
        "--origin", type=datetime.fromisoformat, required=True, help="any one cutoff"
    )
    for job_parser in (stream, live):
        job_parser.add_argument(
            "--every", help="interval between batches, such as '1 minute'"
        )
    return parser
