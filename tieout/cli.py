"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig, Weights
from tieout.functions.money import HIGH_PRECISION_DECIMALS, money_type_with_scale
from tieout.jobs.exports import reconcile_exports
from tieout.jobs.reconcile import (
    PublishedReview,
    publish_report,
    publish_review_table,
    report_lags,
    report_seeds,
)
from tieout.operators.date_formats import AmbiguousDatesError, with_parsed_dates
from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import BANK, REGISTER, ROW_ID, Ledgers, MissingColumnError
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.reports import audit_report
from tieout.plans.catalog import all_queries
from tieout.session import build_session
from tieout.sources.ledger_csv import read_ledger_csv
from tieout.sources.tables import save_table
from tieout.sources.uploads import read_upload_dir
from tieout.text.model import TextModel
from tieout.text.sentence_models import SentenceModel
from tieout.text.trigrams import TrigramModel
from tieout.text.word_vectors import WordVectorModel

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AmbiguousDatesError, MissingColumnError) as error:
        parser.error(str(error))


def _reconcile(args: argparse.Namespace) -> None:
    """Match two ledgers and write the audit report, its summary and the review table."""
    ledgers = _load_ledgers(args)
    config = MatchConfig(Weights(*args.weights), args.threshold, args.amount_scale)
    run = Reconciliation(
        ledgers.bank, ledgers.register, _load_text_model(ledgers.spark, args), config
    )
    publish_report(audit_report(run), run.scope, args.output, ordered=True)
    publish_review_table(run, args.output)


def _exports(args: argparse.Namespace) -> None:
    """Reconcile many pairs of exported files, each with its own date format and columns, and write their reports."""
    spark = _get_session(args)
    uploads = (
        spark.read.parquet(args.uploads)
        if _is_parquet_path(args.uploads)
        else read_upload_dir(spark, args.uploads)
    )
    reconcile_exports(
        uploads, _load_text_model(spark, args), args.output, args.decimals
    )


def _seeds(args: argparse.Namespace) -> None:
    """Split two CSV files into unique-amount pairs and unmatched rows, keeping all columns. Needs no text model."""
    spark = _get_session(args)
    money_type = money_type_with_scale(args.decimals)
    ledgers = (
        read_ledger_csv(
            spark,
            getattr(args, side),
            side,
            _date_format(args, side),
            money=money_type,
            extra=True,
        )
        .withColumnRenamed(row_id, "row_id")
        .withColumn("side", F.lit(side))
        for side, row_id in ROW_ID.items()
    )
    save_table(
        report_seeds(union_by_name(*ledgers), DEFAULT_CONFIG.scope),
        f"{args.output}/seeds",
    )


def _lags(args: argparse.Namespace) -> None:
    """Show how many days transactions take to clear. Needs no text model."""
    lags = report_lags(_load_ledgers(args))
    lags.orderBy("account_id", "lag_days").show(args.rows, truncate=False)


def _inspect(args: argparse.Namespace) -> None:
    """Show the match for a register transaction ID from the output of a previous reconcile run."""
    register = _ledger(args, REGISTER)
    entries = register.filter(F.col("transaction_id") == args.transaction_id)
    PublishedReview(_get_session(args), args.output).inspect(entries).show(
        args.rows, truncate=False, vertical=True
    )


def _run(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables, and write the result to OUTPUT/result or show its first rows."""
    query = all_queries()[args.query]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(_get_session(args), args.data, **options)
    if args.output:
        save_table(result, f"{args.output}/result")
    else:
        result.show(args.rows, truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:31}{inspect.getdoc(query)}")


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _date_format(args: argparse.Namespace, side: str) -> str | None:
    return getattr(args, f"{side}_date_format") or args.date_format


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _ledger(args: argparse.Namespace, side: str) -> DataFrame:
    spark = _get_session(args)
    path = getattr(args, side)
    if not _is_parquet_path(path):
        return read_ledger_csv(spark, path, side, _date_format(args, side))
    df = spark.read.parquet(path)
    return (
        with_parsed_dates(df, path, _date_format(args, side))
        if ("txn_date", "string") in df.dtypes
        else df
    )


def _load_ledgers(args: argparse.Namespace) -> Ledgers:
    return Ledgers(_ledger(args, BANK), _ledger(args, REGISTER))


def _load_text_model(spark: SparkSession, args: argparse.Namespace) -> TextModel:
    if args.sentence_model:
        return SentenceModel.named(args.sentence_model)
    if args.word_vectors:
        return WordVectorModel(spark.read.parquet(args.word_vectors))
    log.warning(
        "no text model is given, so descriptions are compared by spelling and not by meaning"
    )
    return TrigramModel()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tieout", description="Reconcile bank statements with check registers."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="most rows to show on the screen"
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (_reconcile, _exports, _seeds, _lags, _inspect, _run, _list):
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        commands[command] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        commands[command].set_defaults(command=command)

    for command in (_reconcile, _seeds, _lags, _inspect):
        for side in (REGISTER,) if command is _inspect else (BANK, REGISTER):
            commands[command].add_argument(
                f"--{side}",
                required=True,
                help="CSV file or folder, or a .parquet table",
            )
            commands[command].add_argument(
                f"--{side}-date-format", help="replaces --date-format for this ledger"
            )
        commands[command].add_argument(
            "--date-format", help="pattern of the dates; by default found from all rows"
        )

    reconcile = commands[_reconcile]
    reconcile.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=DEFAULT_CONFIG.weights,
        metavar=("TEXT", "DATE", "AMOUNT"),
    )
    reconcile.add_argument("--threshold", type=float, default=DEFAULT_CONFIG.threshold)
    reconcile.add_argument(
        "--amount-scale", type=float, default=DEFAULT_CONFIG.amount_scale
    )
    commands[_exports].add_argument(
        "--uploads", required=True, help="folder of uploaded files, or a .parquet table"
    )
    for command in (_reconcile, _exports):
        group = commands[command].add_mutually_exclusive_group()
        group.add_argument(
            "--sentence-model",
            help="an .onnx file, or the name of a sentence-transformers model",
        )
        group.add_argument(
            "--word-vectors",
            help="Parquet table of word vectors; with no model, spelling is compared",
        )
    for command in (_reconcile, _exports, _seeds):
        commands[command].add_argument(
            "--output", required=True, help="folder for the results"
        )
    for command in (_exports, _seeds):
        commands[command].add_argument(
            "--decimals",
            type=int,
            default=HIGH_PRECISION_DECIMALS,
            help="places of amounts compared",
        )

    commands[_inspect].add_argument(
        "--output", required=True, help="folder that reconcile wrote to"
    )
    commands[_inspect].add_argument("transaction_id")

    commands[_run].add_argument("query", choices=all_queries(), metavar="QUERY")
    commands[_run].add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    commands[_run].add_argument(
        "--output", help="folder for the result and for what the query stores"
    )
    return parser
