"""Command-line interface. Run ``python -m riskspark COMMAND --help`` for details on each job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from fractions import Fraction
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from riskspark import plans
from riskspark.jobs import exports, loading
from riskspark.jobs.evaluation import evaluate, read_metrics
from riskspark.jobs.neural_training import train_network
from riskspark.jobs.scoring import score_transactions
from riskspark.jobs.training_tables import DataOptions, TrainingRows
from riskspark.jobs.tree_training import train_trees
from riskspark.models.boosting import TREE_BUDGET
from riskspark.models.network_training import NETWORK_BUDGET
from riskspark.models.search import Budget
from riskspark.operators import tracking
from riskspark.operators.ranking import probabilities
from riskspark.operators.splits import SEED, STRATEGIES, Shares
from riskspark.operators.vocabulary import MAX_WORDS
from riskspark.schema import MODEL
from riskspark.session import build_session
from riskspark.sinks.run_log import Run, read_run_log
from riskspark.sinks.stored_table import overwrite_table
from riskspark.sources.export_lines import read_export_files
from riskspark.sources.tables import require_table

SYNTHETIC_ROWS = 20_000
MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], None]


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic transactions and identities as CSV, as sample input for the other jobs."""
    exports.write_synthetic_transactions(spark, args.rows, args.seed, args.output)
    exports.write_synthetic_identities(spark, args.rows, args.seed, args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join transactions and identities, downcast numeric types and write the `merged` table."""
    loading.write_merged_table(
        *_load_inputs(spark, args),
        f"{args.output}/merged",
        narrow_types=not args.keep_types,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load directories of raw CSV exports into the `merged` table, writing invalid lines to `quarantine`."""
    exports.ingest_exports(read_export_files(spark, args.exports), args.output)


def trees(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit, evaluate and save boosted trees."""
    run = Run(spark, args.output, args.experiment)
    train_trees(
        _build_training_rows(spark, args),
        run,
        _build_budget(args),
        args.seed,
        args.unseen_valid_scores,
    )
    _print_metrics(run)


def network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, fit, evaluate and save a neural network with categorical embeddings."""
    run = Run(spark, args.output, args.experiment)
    train_network(
        _build_training_rows(spark, args),
        run,
        _build_budget(args),
        args.seed,
        args.max_words,
    )
    _print_metrics(run)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score transactions with a training run's model and threshold, and write the `scores` table."""
    overwrite_table(
        score_transactions(*_load_inputs(spark, args), args.run),
        f"{args.output}/scores",
    )


def evaluate_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report and save test metrics, curves and confusion matrices for a table of holdout scores."""
    run = Run(spark, args.output, args.experiment)
    evaluate(
        probabilities(require_table(spark, args.scores)),
        run,
        args.threshold,
        run_per_model=True,
    )
    _print_metrics(run)


def runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the latest runs in an output directory."""
    comparison = tracking.compare_runs(read_run_log(spark, args.output))
    comparison.orderBy("run_id", ascending=False).show(MAX_DISPLAY_ROWS, truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of standard tables. Streams resume from their output directory."""
    query_fn = discover_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    kwargs = {}
    if "output_dir" in parameters:
        kwargs["output_dir"] = args.output
    overrides = {
        name: getattr(args, name)
        for name in ("n_trials", "max_steps", "patience")
        if getattr(args, name)
    }
    if overrides:
        if "budget" not in parameters:
            raise SystemExit(f"riskspark: {args.name} has no budget to set")
        kwargs["budget"] = replace(parameters["budget"].default, **overrides)
    result = query_fn(spark, args.data, **kwargs)
    if args.output and "output_dir" not in parameters:
        result = overwrite_table(result, f"{args.output}/{args.name}")
    result.show(MAX_DISPLAY_ROWS)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame | None]:
    roles = loading.Roles(
        args.id_column, args.label_column, args.time_column, args.amount_column
    )
    default_sources = (
        f"{args.output}/transaction",
        args.identities or f"{args.output}/identity",
    )
    sources = (
        (args.transactions, args.identities) if args.transactions else default_sources
    )
    return loading.read_inputs(spark, *sources, args.rows, roles)


def _build_training_rows(spark: SparkSession, args: argparse.Namespace) -> TrainingRows:
    fractions = Shares(args.test_share, args.valid_share)
    options = DataOptions(
        args.split,
        fractions,
        args.seed,
        args.as_categories,
        args.frequency_columns,
        args.drop_time,
    )
    return TrainingRows.build(*_load_inputs(spark, args), options).stored()


def _build_budget(args: argparse.Namespace) -> Budget:
    return Budget(
        args.trials,
        args.max_steps,
        args.patience,
        args.time_limit,
        args.parallel_trials,
    )


def _print_metrics(run: Run) -> None:
    metrics = read_metrics(run.spark, run.folder)
    report = {
        "run": run.folder,
        "test_metrics": [
            row.asDict() for row in metrics.orderBy(MODEL).take(MAX_DISPLAY_ROWS)
        ],
    }
    if n_omitted := metrics.count() - len(report["test_metrics"]):
        report["not_shown"] = (
            f"{n_omitted} more models; all are in {run.path('metrics')}"
        )
    print(json.dumps(report, indent=2))


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--transactions",
        help="CSV with a header, Parquet or a catalog table; else what `generate` put in the output",
    )
    add("--identities", help="likewise; the job carries on without it if it is absent")
    add("--rows", type=int, help="use only this many transactions, those of lowest id")
    for role, name in asdict(loading.Roles()).items():
        add(
            f"--{role}-column",
            default=name,
            help=f"the input column that holds the {role}",
        )


def _add_training_options(
    parser: argparse.ArgumentParser, experiment: str, step_unit: str, budget: Budget
) -> None:
    _add_input_options(parser)
    add = parser.add_argument
    add(
        "--experiment",
        default=experiment,
        help="the name under which the run is logged",
    )
    add(
        "--seed",
        type=int,
        default=SEED,
        help="decides the split, the trials and the fits",
    )
    add(
        "--split",
        choices=STRATEGIES,
        default=STRATEGIES[0],
        help="at random within each class, or by time",
    )
    add(
        "--test-share",
        type=Fraction,
        default=Shares.test,
        help="the share of rows held out for the final test",
    )
    add(
        "--valid-share",
        type=Fraction,
        default=Shares.valid,
        help="the share of rows held out for tuning",
    )
    add(
        "--trials",
        type=int,
        default=budget.n_trials,
        help="the number of settings to try",
    )
    add(
        f"--{step_unit}",
        type=int,
        default=budget.max_steps,
        dest="max_steps",
        help=f"the most {step_unit} of a trial",
    )
    add(
        "--patience",
        type=int,
        default=budget.patience,
        help=f"stop after this many {step_unit} without improvement",
    )
    add(
        "--time-limit",
        type=float,
        help="start no further trial after this many seconds",
    )
    add(
        "--parallel-trials",
        type=int,
        default=budget.parallel_trials,
        help="how many trials run at once",
    )
    add(
        "--as-categories",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="numeric codes to treat as categories",
    )
    add(
        "--frequency-columns",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="add these columns' train frequencies",
    )
    add("--drop-time", action="store_true", help="withhold the raw time from the model")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``args.command``."""
    parser = argparse.ArgumentParser(
        prog="riskspark", description="Risk scoring of online payments on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        formatter = argparse.ArgumentDefaultsHelpFormatter
        sub = subparsers.add_parser(
            name, help=summary, description=summary, formatter_class=formatter
        )
        sub.add_argument(
            "--output",
            required=needs_output,
            help="the folder of tables, runs and the run log",
        )
        sub.set_defaults(command=handler)
        return sub

    sub = add_command("generate", generate)
    sub.add_argument(
        "--rows", type=int, default=SYNTHETIC_ROWS, help="the number of transactions"
    )
    sub.add_argument(
        "--seed", type=int, default=SEED, help="equal seeds give equal rows"
    )

    sub = add_command("load", load)
    _add_input_options(sub)
    sub.add_argument(
        "--keep-types", action="store_true", help="do not narrow the numeric types"
    )

    sub = add_command("ingest", ingest)
    sub.add_argument(
        "--exports",
        required=True,
        help="a folder of folders with transaction.csv and identity.csv",
    )

    sub = add_command("train-trees", trees)
    _add_training_options(sub, "trees", "rounds", TREE_BUDGET)
    sub.add_argument(
        "--unseen-valid-scores",
        action="store_true",
        help="choose the threshold with trees not fitted on valid",
    )

    sub = add_command("train-network", network)
    _add_training_options(sub, "networks", "epochs", NETWORK_BUDGET)
    sub.add_argument(
        "--max-words",
        type=int,
        default=MAX_WORDS,
        help="the most values kept per string column",
    )

    sub = add_command("score", score)
    _add_input_options(sub)
    sub.add_argument(
        "--run", required=True, help="the run folder that a training command printed"
    )

    sub = add_command("evaluate", evaluate_scores)
    sub.add_argument(
        "--scores",
        required=True,
        help="a table of model_name, split_name, isfraud and score",
    )
    sub.add_argument(
        "--threshold",
        type=float,
        help="instead of each model's best threshold on its valid rows",
    )
    sub.add_argument(
        "--experiment",
        default="evaluation",
        help="the name under which the run is logged",
    )

    add_command("runs", runs)

    sub = add_command("query", query, needs_output=False)
    sub.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    sub.add_argument("--data", required=True, help="the folder of the standard tables")
    sub.add_argument(
        "--trials",
        type=int,
        dest="n_trials",
        help="of a training query, instead of its default",
    )
    sub.add_argument(
        "--steps",
        type=int,
        dest="max_steps",
        help="its most rounds or epochs per trial",
    )
    sub.add_argument(
        "--patience", type=int, help="its rounds or epochs without improvement"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        raise SystemExit(f"riskspark: {error}") from error
