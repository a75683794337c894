"""The command line: ``python -m txnrisk <command> --help``."""

import argparse
import importlib
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import DEFAULT_COLUMNS, TransactionColumns
from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.jobs.feature_sets import write_feature_sets
from txnrisk.jobs.ingest import ingest_feed, merge_feed, read_feed_files
from txnrisk.jobs.reports import write_report
from txnrisk.jobs.scoring import (
    write_cut_report,
    write_explanation,
    write_sampled_explanation,
)
from txnrisk.jobs.study import StudySettings, load_transactions, run_study
from txnrisk.models.classifiers import CLASSIFIERS
from txnrisk.models.fitted import FittedModel
from txnrisk.models.selection import FOLD_METRICS
from txnrisk.models.store import load_model
from txnrisk.operators.balancing import BALANCING_METHODS
from txnrisk.operators.cuts import FINE_BINS, FRAUD_LIMIT, chosen_cuts
from txnrisk.operators.decisions import with_decision
from txnrisk.operators.profile import ColumnRoles
from txnrisk.operators.woe import load_woe
from txnrisk.plans.evaluation import FALSE_ALARM_COST, money_metrics
from txnrisk.session import get_session
from txnrisk.sources.formats import load_table, save_table
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import SCORE_REQUESTS, TRANSACTIONS
from txnrisk.streaming.card_features import (
    backfill,
    read_inbox,
    get_or_init_state_key_count,
    start_decisions,
)
from txnrisk.streaming.runner import read_stream
from txnrisk.streaming.scoring import read_responses, start_scoring


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole study on a file of raw transactions, and show the chosen cuts."""
    settings = _build_study_settings(args)
    money = money_metrics(
        args.false_alarm_cost, settings.columns.label, settings.columns.amount
    )
    rank_by, tune_for = (money.get(name, name) for name in (args.ranking, args.tuning))
    chosen = chosen_cuts(
        run_study(spark, replace(settings, rank_by=rank_by, tune_for=tune_for))
    )
    return chosen.select(
        "policy", "cut", "acceptance_rate", "chargeback_rate", "amount_saved"
    )


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the training set, the test set and the merchant encoding."""
    settings = _build_study_settings(args)
    transactions = load_transactions(spark, settings)
    with JobOutput(spark, "feature_sets", settings.output_dir) as output:
        return write_feature_sets(
            transactions,
            output,
            settings.columns,
            settings.test_share,
            settings.look_ahead,
        )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the exploratory report on any labelled table, and show its overview."""
    table = load_table(spark, args.input_path).drop(*args.dropped)
    roles = ColumnRoles.infer(table, args.identifiers)
    with JobOutput(spark, "report", args.output_dir) as output:
        return write_report(table, roles, output, args.label)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of delivered CSV files, and optionally apply it to a stored table."""
    lines = read_feed_files(spark, args.input_path)
    stored = (
        load_table(spark, args.stored, TRANSACTIONS.schema) if args.stored else None
    )
    with JobOutput(spark, "feed_ingest", args.output_dir) as output:
        return (
            ingest_feed(lines, output)
            if stored is None
            else merge_feed(stored, lines, output)
        )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a population with a saved model, and accept or reject each row."""
    scored = load_model(spark, args.model).score(load_table(spark, args.input_path))
    with JobOutput(spark, "scoring", args.output_dir) as output:
        return output.save("scored_population", with_decision(scored, args.cut))


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Explain a saved model on a population: exactly if it is built in, else by sampling."""
    model = load_model(spark, args.model)
    population = load_table(spark, args.input_path)
    with JobOutput(spark, "model_explanation", args.output_dir) as output:
        if isinstance(model, FittedModel):
            return write_explanation(model, population, args.key, output).bands
        return write_sampled_explanation(
            {"model": model}, population, args.key, output
        ).summary


def cuts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a saved model's cut table on a labelled population, and show the chosen cuts."""
    scored = load_model(spark, args.model).score(load_table(spark, args.input_path))
    with JobOutput(spark, "cut_choice", args.output_dir) as output:
        limits = {"bins": args.cuts, "fraud_limit": args.fraud_limit}
        return chosen_cuts(
            write_cut_report(scored, output, args.label, args.amount, **limits)
        )


def serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the scoring requests that arrive in a folder."""
    requests = read_stream(spark, args.input_path, SCORE_REQUESTS.schema)
    model = load_model(spark, args.model)
    query = start_scoring(
        requests, args.output_dir, model, args.cut, args.interval, args.remember
    )
    query.awaitTermination()
    return read_responses(spark, args.output_dir)


def live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decide on a stored table of raw transactions, then on those that arrive in its inbox."""
    stored = load_table(spark, args.input_path, TRANSACTIONS.schema)
    encoding = (
        load_woe(spark, args.encoding, DEFAULT_COLUMNS.merchant)
        if args.encoding
        else None
    )
    model = load_model(spark, args.model)
    start = partial(start_decisions, encoding=encoding, model=model, cut=args.cut)
    get_or_init_state_key_count(spark, args.output_dir, args.expected_rows)
    decisions = backfill(stored, args.output_dir, start)
    if args.interval:
        arriving = read_inbox(spark, args.output_dir, stored.schema)
        start(arriving, args.output_dir, interval=args.interval).awaitTermination()
    return decisions


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any ready-made job on a data folder, such as decisions.cut_table."""
    result = args.job(spark, args.data_dir)
    if not args.save:
        return result
    save_table(result, args.save)
    return load_table(spark, args.save, result.schema)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Card-transaction risk on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, paths=("input_path", "output_dir")) -> argparse.ArgumentParser:
        about = command.__doc__
        options = commands.add_parser(command.__name__, help=about, description=about)
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        return options

    options = _add_feature_options(add(study))
    options.add_argument("--balancing", choices=BALANCING_METHODS)
    options.add_argument(
        "--exact-neighbours", action="store_true", help="when balancing by smote"
    )
    options.add_argument("--classifiers", nargs="+", choices=CLASSIFIERS)
    metrics = [*FOLD_METRICS, "cost_per_payment", "amount_recall", "brier"]
    options.add_argument(
        "--rank-by", dest="ranking", choices=metrics, default="accuracy"
    )
    options.add_argument(
        "--tune-for", dest="tuning", choices=metrics, default="precision"
    )
    options.add_argument("--false-alarm-cost", type=float, default=FALSE_ALARM_COST)
    options.add_argument(
        "--encode-in-folds", action="store_true", help="refit merchant weights"
    )
    options.add_argument("--folds", type=int, help="of the cross-validation")
    options.add_argument(
        "--trials", type=int, help="random settings to try when tuning"
    )
    options.add_argument("--rounds", type=int, help="trees per boosted model")
    options.add_argument("--cuts", type=int, help="rows of the cut table")
    options.add_argument(
        "--fraud-limit", type=float, help="highest acceptable chargeback rate"
    )
    options.add_argument("--seed", type=int)

    _add_feature_options(add(features))

    options = add(report)
    options.add_argument("--label", default=DEFAULT_COLUMNS.label)
    options.add_argument(
        "--identifiers", nargs="*", default=[], help="numbers that are only names"
    )
    options.add_argument(
        "--dropped", nargs="*", default=[], help="columns to leave out"
    )

    add(ingest).add_argument(
        "--stored", help="transaction table to apply the delivery to"
    )

    options = _add_model_argument(add(explain))
    options.add_argument(
        "--key", default=DEFAULT_COLUMNS.key, help="column that names each row"
    )

    options = _add_model_argument(add(cuts))
    options.add_argument("--label", default=DEFAULT_COLUMNS.label)
    options.add_argument("--amount", default=DEFAULT_COLUMNS.amount)
    options.add_argument(
        "--cuts", type=int, default=FINE_BINS, help="rows of the cut table"
    )
    options.add_argument("--fraud-limit", type=float, default=FRAUD_LIMIT)

    _add_model_options(add(score))
    options = _add_model_options(add(serve), streaming=True)
    options.add_argument(
        "--remember", help="recognise redeliveries for '7 days', say, not forever"
    )
    options = _add_model_options(add(live), streaming=True)
    options.add_argument(
        "--encoding", help="saved merchant encoding, unless the model has one"
    )
    options.add_argument(
        "--expected-rows", type=int, help="all it will ever see; speeds it up"
    )

    options = add(run, paths=())
    options.add_argument("job", type=_ready_made_job)
    options.add_argument("data_dir")
    options.add_argument(
        "--save", help="path ending in .csv or .parquet for the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.command(get_session(), args).show()


def _add_feature_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    for column in fields(TransactionColumns):
        options.add_argument(
            f"--{column.name}", help=f"column, usually {column.default}"
        )
    options.add_argument(
        "--file-order", action="store_true", help="key the rows by position"
    )
    options.add_argument("--dropped", nargs="*", help="columns that are not features")
    options.add_argument("--test-share", type=float)
    options.add_argument(
        "--no-look-ahead",
        dest="look_ahead",
        action="store_false",
        help="count a card's payments only up to each row, as the live stream does",
    )
    return options


def _add_model_argument(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument("--model", required=True, help="folder of a saved model")
    return options


def _add_model_options(
    options: argparse.ArgumentParser, streaming: bool = False
) -> argparse.ArgumentParser:
    _add_model_argument(options)
    options.add_argument(
        "--cut", type=float, default=DEFAULT_THRESHOLD, help="highest accepted score"
    )
    if streaming:
        options.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
    return options


def _build_study_settings(args: argparse.Namespace) -> StudySettings:
    def given(settings: type) -> dict:
        values = {
            field.name: getattr(args, field.name, None) for field in fields(settings)
        }
        return {name: value for name, value in values.items() if value is not None}

    columns = TransactionColumns(**given(TransactionColumns))
    return StudySettings(columns=columns, **given(StudySettings))


def _ready_made_job(name: str):
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"txnrisk.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"no job {name!r} in txnrisk.plans") from None
