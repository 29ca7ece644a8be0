"""Helpers that build ledgers, text models and reconciliations from the tables in a data directory."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.ledgers import SHARED_COLUMNS, SIDE_SPECIFIC_COLUMNS, Ledgers
from tieout.operators.pair_scoring import PairScorer
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.seeding import find_seeds, split_by_amount
from tieout.operators.skew import join_lookup
from tieout.scratch import new_scratch_path
from tieout.session import run_concurrently
from tieout.sources.files import exists
from tieout.sources.tables import read_table, stream_table
from tieout.sources.uploads import Uploads, read_upload_dir
from tieout.text.model import EmbeddingModel, TextModel
from tieout.text.sentence_models import SentenceModel
from tieout.text.word_vectors import WordVectorModel

log = logging.getLogger(__name__)

LEDGER_TABLES = ("bank_statements", "check_register")
SENTENCE_MODEL_SETTING = "spark.tieout.sentenceModel"


def ledgers(spark: SparkSession, data_dir: str) -> Ledgers:
    return Ledgers(
        *run_concurrently(
            spark,
            *(partial(read_table, spark, data_dir, name) for name in LEDGER_TABLES),
        )
    )


def read_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both ledgers as a streaming DataFrame."""
    return Ledgers(
        *(stream_table(spark, data_dir, name) for name in LEDGER_TABLES)
    ).stacked()


def uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read `ledger_uploads.parquet` if it exists, otherwise the CSV files under `ledger_uploads/`."""
    if exists(spark, f"{data_dir}/ledger_uploads.parquet"):
        return read_table(spark, data_dir, "ledger_uploads")
    return read_upload_dir(spark, f"{data_dir}/ledger_uploads")


def load_word_vector_model(spark: SparkSession, data_dir: str) -> WordVectorModel:
    return WordVectorModel(read_table(spark, data_dir, "word_vectors"))


def sentence_model(spark: SparkSession, data_dir: str) -> EmbeddingModel:
    """Return the model set in `spark.tieout.sentenceModel`, or encode with the word vectors in `data_dir` if unset.

    If the vocabulary is too large to load on each worker, word vectors are looked up with a join instead.
    """
    if model_name := spark.conf.get(SENTENCE_MODEL_SETTING, None):
        return SentenceModel.named(model_name)
    log.warning(
        "%s is not set; encoding with the word vectors instead", SENTENCE_MODEL_SETTING
    )
    word_model = load_word_vector_model(spark, data_dir)
    return (
        word_model
        if word_model.vocabulary is None
        else SentenceModel(word_model.encoder_loader())
    )


def reconciliation(
    spark: SparkSession, data_dir: str, *carried: str, model: TextModel | None = None
) -> Reconciliation:
    """Build a reconciliation of the two ledgers in `data_dir`, using its word vectors by default.

    `carried` lists the passthrough columns that the calling query needs in its output.
    """
    return Reconciliation(
        *_load_ledgers_and_model(spark, data_dir, model), carried=carried
    )


def build_pair_scoring(spark: SparkSession, data_dir: str) -> PairScorer:
    """Build a scorer for queries that score given pairs without running the matching."""
    return PairScorer(*_load_ledgers_and_model(spark, data_dir, None))


def get_seed_matches(ledger_pair: Ledgers) -> DataFrame:
    return find_seeds(ledger_pair.stacked(), ledger_pair.scope)


def get_detailed_seed_matches(ledger_pair: Ledgers) -> DataFrame:
    return split_by_amount(
        ledger_pair.stacked([*SHARED_COLUMNS, *SIDE_SPECIFIC_COLUMNS]),
        ledger_pair.scope,
    ).seeds


def get_residual_rows(ledger_pair: Ledgers) -> DataFrame:
    return split_by_amount(ledger_pair.stacked(), ledger_pair.scope).residual


def with_bank_code(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Add each account's `bank_code`, which is null for an unknown account."""
    bank_codes_df = read_table(spark, data_dir, "accounts").select(
        "account_id", "bank_code"
    )
    return join_lookup(rows, bank_codes_df, ["account_id"], "left")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def _load_ledgers_and_model(
    spark: SparkSession, data_dir: str, model: TextModel | None
) -> tuple[DataFrame, DataFrame, TextModel]:
    ledger_pair, model = run_concurrently(
        spark,
        lambda: ledgers(spark, data_dir),
        lambda: model or load_word_vector_model(spark, data_dir),
    )
    return ledger_pair.bank, ledger_pair.register, model
