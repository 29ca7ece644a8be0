"""Reconcile bank statements with check registers on Spark.

run = Reconciliation(bank, register, WordVectorModel(word_vectors))
audit_report(run).show()
"""

import sys

from pyspark import cloudpickle

from tieout.config import MatchConfig, TileSizes, Weights
from tieout.operators.date_formats import AmbiguousDatesError
from tieout.operators.evaluation import summarize_report
from tieout.operators.ledgers import Ledgers, MissingColumnError
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.reports import audit_report, inspect_register, review_table
from tieout.session import build_session
from tieout.sources.ledger_csv import read_ledger_csv
from tieout.text.model import SuppliedEmbeddings, TextModel
from tieout.text.sentence_models import SentenceModel
from tieout.text.trigrams import TrigramModel
from tieout.text.word_vectors import WordVectorModel

__all__ = [
    "AmbiguousDatesError",
    "Ledgers",
    "MatchConfig",
    "MissingColumnError",
    "Reconciliation",
    "SentenceModel",
    "SuppliedEmbeddings",
    "TextModel",
    "TileSizes",
    "TrigramModel",
    "Weights",
    "WordVectorModel",
    "audit_report",
    "build_session",
    "inspect_register",
    "read_ledger_csv",
    "review_table",
    "summarize_report",
]

# Pickle this package's code by value, so executors need NumPy and PyArrow installed but not tieout itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
