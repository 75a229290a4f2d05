"""Command-line interface with one subcommand per file-based job, plus ``query`` for the built-in queries."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyfit.errors import TallyfitError
from tallyfit.jobs.column_moments import column_moments
from tallyfit.jobs.cv_regression import cross_validate_and_predict
from tallyfit.jobs.model_exchange import MODEL_CLASS, import_models, publish_models
from tallyfit.jobs.regression_report import write_regression_report
from tallyfit.jobs.term_matrix import write_term_matrix
from tallyfit.jobs.training_csv import write_training_csv
from tallyfit.operators.moments import merge_means, merge_variances
from tallyfit.plans import TOPICS
from tallyfit.plans.outcomes import Query
from tallyfit.session import get_session
from tallyfit.sources.file_copy import copy_files
from tallyfit.sources.state_files import (
    MEAN_STATE,
    VARIANCE_STATE,
    read_states,
    write_states,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Output folders must be new, as nothing is ever overwritten."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    try:
        arguments.command(get_session(arguments.master), arguments)
    except TallyfitError as error:
        parser.exit(1, f"tallyfit: {error}\n")


def _run_column_moments(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Mean, variance and count of an integer column of untidy CSV files."""
    state_columns = MEAN_STATE if arguments.mean_only else VARIANCE_STATE
    column_moments(
        spark, arguments.input, arguments.column, arguments.output, state_columns
    ).show(truncate=False)


def _run_merge_states(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the result lines of several column-moments runs into one."""
    state_columns, merge_fn = (
        (MEAN_STATE, merge_means)
        if arguments.mean_only
        else (VARIANCE_STATE, merge_variances)
    )
    write_states(
        merge_fn(read_states(spark, arguments.inputs, state_columns)),
        arguments.output,
        state_columns,
    )


def _run_term_matrix(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """The document-by-term matrix of tf/df scores of a CSV's text column."""
    column_args = arguments.text_column, arguments.key, not arguments.drop_id
    write_term_matrix(
        spark, arguments.csv, arguments.terms, arguments.output, *column_args
    )


def _run_training_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """A numeric training CSV of tf/df scores and labels from one CSV of rated texts."""
    column_args = arguments.text_column, arguments.label_column
    write_training_csv(
        spark, arguments.csv, arguments.terms, arguments.output, *column_args
    )


def _run_cv_regression(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cross-validate on numeric CSV and write the fold ensemble's test predictions."""
    cv_params = arguments.folds, arguments.epochs, arguments.lr
    cross_validate_and_predict(
        spark,
        arguments.train,
        arguments.test,
        *cv_params,
        arguments.output,
        arguments.key,
    )


def _run_regression_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Least-squares weights, standard errors and t values for the last column of a Parquet table."""
    report = write_regression_report(
        spark.read.parquet(arguments.table), arguments.key, arguments.output
    )
    report.drop("report_line").show(report.count(), truncate=False)


def _run_publish_models(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a Parquet table of models as folders for JVM readers, and show those left out."""
    publish_models(
        spark.read.parquet(arguments.table), arguments.output, arguments.model_class
    ).show(truncate=False)


def _run_import_models(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read a folder of model folders into a Parquet table."""
    import_models(spark, arguments.folder).write.parquet(arguments.output)


def _run_copy_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy a folder of files in parallel, resuming an earlier copy."""
    print(f"{copy_files(spark, arguments.source, arguments.target)} files copied")


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = discover_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by ``module.function``."""
    return {
        f"{topic}.{name}": function
        for topic in TOPICS
        for name, function in vars(
            importlib.import_module(f"tallyfit.plans.{topic}")
        ).items()
        if inspect.isfunction(function)
        and function.__module__ == f"tallyfit.plans.{topic}"
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit")
    parser.add_argument(
        "--master", help="the Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    moments = add_command(
        "column-moments", _run_column_moments, "input", "column", "output"
    )
    moments.add_argument(
        "--mean-only", action="store_true", help="write just the mean and the count"
    )

    merge = add_command("merge-states", _run_merge_states)
    merge.add_argument("inputs", nargs="+")
    merge.add_argument("output")
    merge.add_argument(
        "--mean-only",
        action="store_true",
        help="the lines hold just a mean and a count",
    )

    matrix = add_command("term-matrix", _run_term_matrix, "csv", "output")
    matrix.add_argument(
        "--terms", type=int, default=100, help="the vocabulary size (default: 100)"
    )
    matrix.add_argument(
        "--text-column", default="review", help="the column of texts (default: review)"
    )
    matrix.add_argument(
        "--key",
        help="the column that identifies a document; by default doc_id or a new one",
    )
    matrix.add_argument(
        "--drop-id", action="store_true", help="write only the term columns"
    )

    training = add_command("training-csv", _run_training_csv, "csv", "output")
    training.add_argument(
        "--terms", type=int, default=100, help="the vocabulary size (default: 100)"
    )
    training.add_argument(
        "--text-column", default="review", help="the column of texts (default: review)"
    )
    training.add_argument(
        "--label-column",
        default="rating",
        help="the column of labels (default: rating)",
    )

    regression = add_command(
        "cv-regression", _run_cv_regression, "train", "test", "output"
    )
    regression.add_argument(
        "--folds", type=int, default=3, help="the number of folds (default: 3)"
    )
    regression.add_argument(
        "--epochs", type=int, default=100, help="the number of steps (default: 100)"
    )
    regression.add_argument(
        "--lr", type=float, default=0.0001, help="the learning rate (default: 0.0001)"
    )
    regression.add_argument(
        "--key", default="row_id", help="the ordering column; without it, file order"
    )

    report = add_command("regression-report", _run_regression_report, "table", "output")
    report.add_argument(
        "--key", default="row_id", help="a column that is no feature (default: row_id)"
    )

    publish = add_command("publish-models", _run_publish_models, "table", "output")
    publish.add_argument(
        "--model-class",
        default=MODEL_CLASS,
        help="the class that the metadata names as the writer",
    )

    add_command("import-models", _run_import_models, "folder", "output")
    add_command("copy-files", _run_copy_files, "source", "target")

    queries = discover_queries()
    query = add_command("query", _run_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    return parser
