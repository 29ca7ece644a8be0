"""Synthetic test tables. All accounts, merchants and payments are fictional, and the dirty data is intentional."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tieout import MatchConfig, Reconciliation, TileSizes, WordVectorModel

Rows = list[dict]

# These sizes force accounts with a few dozen rows through the code paths meant for millions of rows.
TINY_TILES = TileSizes(candidates=24, block=7, seekers=10, unpruned_blocks=8)
TINY_CONFIG = MatchConfig(tiles=TINY_TILES)

_ID = pa.int64()
_TEXT = pa.string()
_MONEY = pa.decimal128(18, 2)
_TIME = pa.timestamp("us")
_ENTRY = {
    "transaction_id": _TEXT,
    "txn_date": pa.date32(),
    "description": _TEXT,
    "amount": _MONEY,
    "txn_type": _TEXT,
}
_REGISTER = {
    "entry_id": _ID,
    "account_id": _ID,
    **_ENTRY,
    "category": _TEXT,
    "notes": _TEXT,
}
SCHEMAS = {
    "bank_statements": {"line_id": _ID, "account_id": _ID, **_ENTRY, "balance": _MONEY},
    "check_register": _REGISTER,
    "accounts": {
        "account_id": _ID,
        "owner_id": _ID,
        "bank_code": _TEXT,
        "account_kind": _TEXT,
        "opening_balance": _MONEY,
    },
    "word_vectors": {"word": _TEXT, "embedding": pa.list_(pa.float32())},
    "ledger_uploads": {
        "upload_id": _ID,
        "account_id": _ID,
        "uploaded_at": _TIME,
        "bank_csv": _TEXT,
        "register_csv": _TEXT,
    },
    "register_edits": {
        "edit_id": _ID,
        "edit_kind": _TEXT,
        "edited_at": _TIME,
        **_REGISTER,
    },
    "review_decisions": {
        "decision_id": _ID,
        "line_id": _ID,
        "entry_id": _ID,
        "verdict": _TEXT,
        "decided_at": _TIME,
    },
    "lookup_requests": {"request_id": _ID, "account_id": _ID, "transaction_id": _TEXT},
}

TOPICS = (
    ("FUEL", "PUMP", "Petrol"),
    ("GROCER", "MARKET", "Food"),
    ("LETTINGS", "FLAT", "Rent"),
    ("PLAN", "SEAT", "Fee"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    "  ",
    "N/A",
    " padded ",
    'the "best", really',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "İLKÖZ café \u212a \U0001f355",
    "up down",
    "FUEL12REF999999",
    "#hash\ttab",
    "market " * 300 + "rent",
)
EDGE_CASE_AMOUNTS = (
    None,
    "0.00",
    "-15.00",
    "-4.25",
    "9999999999999999.99",
    "9999999999999999.98",
    "-9999999999999999.99",
)
EDGE_CASE_DATES = (None, None, date(2024, 2, 29), date(1000, 1, 1), date(9999, 12, 1))
EDGE_CASE_IDS = (None, None, "", "B", "R", "B7", "R7", "R007", "\U0001f3557")

# Transaction count per account. One skewed account holds most rows, and one has a single price and so no seeds.
ACCOUNT_SIZES = {7: 220, 10: 60, -3: 25, 2**62: 12, 15: 3, 21: 40}
SINGLE_PRICE_ACCOUNT = 21
BANK_ONLY_ACCOUNT = 30
REGISTER_ONLY_ACCOUNT = 31


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(number)


def make_ledger(spark: SparkSession, id_col: str, rows: Sequence[tuple]) -> DataFrame:
    """One account's ledger from (transaction id, day number, description, amount); row ids count from 1."""
    typed_rows = [
        (
            1,
            row_id,
            txn_id,
            None if offset is None else day(offset),
            text,
            None if amount is None else Decimal(amount),
        )
        for row_id, (txn_id, offset, text, amount) in enumerate(rows, 1)
    ]
    schema = (
        "transaction_id string, txn_date date, description string, amount decimal(18,2)"
    )
    return spark.createDataFrame(
        typed_rows, f"account_id bigint, {id_col} bigint, {schema}"
    ).coalesce(1)


def make_2d_word_model(spark: SparkSession) -> WordVectorModel:
    """Build a model of 2D word vectors whose cosine similarities are easy to compute by hand."""
    vectors = {
        "east": [1, 0],
        "north": [0, 1],
        "west": [-1, 0],
        "slope": [3, 4],
        "nowhere": [0, 0],
        "<empty>": [0, -1],
    }
    rows = [
        (word, [float(value) for value in vector]) for word, vector in vectors.items()
    ]
    return WordVectorModel(
        spark.createDataFrame(rows, "word string, embedding array<float>")
    )


def make_reconciliation(
    spark: SparkSession, bank: Sequence[tuple], register: Sequence[tuple], **settings
) -> Reconciliation:
    ledgers = make_ledger(spark, "line_id", bank), make_ledger(
        spark, "entry_id", register
    )
    return Reconciliation(*ledgers, make_2d_word_model(spark), MatchConfig(**settings))


def write_tables(data_dir: Path, tables: Mapping[str, Rows], part: int = 0) -> str:
    """Write a numbered Parquet part file to each table's directory, simulating an incremental feed."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate a small version of every table, with nulls, duplicates, ties and extreme values throughout."""
    rng = random.Random(seed)
    bank, register = _generate_ledgers(rng)
    return {
        "bank_statements": bank,
        "check_register": register,
        "accounts": [
            dict(zip(SCHEMAS["accounts"], row))
            for row in (
                (7, 1, "A", "business", Decimal(100)),
                (10, 1, "A", None, None),
                (-3, None, None, "household", Decimal(0)),
                (15, 1, "A", "household", Decimal(-5)),
                (21, 2, "A", "billing", Decimal(1)),
                (30, 1, "b", None, Decimal(1)),
                (31, 1, "B", None, Decimal(1)),
            )
        ],
        "word_vectors": _word_vectors(rng),
        "ledger_uploads": _uploads(rng, bank, register),
        "register_edits": _generate_edits(rng, register),
        "review_decisions": _generate_decisions(rng, bank, register),
        "lookup_requests": [
            {
                "request_id": request_id,
                "account_id": row["account_id"],
                "transaction_id": row["transaction_id"],
            }
            for request_id, row in enumerate(rng.choices(register + bank[:40], k=120))
        ],
    }


def _word_vectors(rng: random.Random) -> Rows:
    def random_vector(scale: int) -> list[float]:
        return [rng.randint(-scale, scale) / 64 for _ in range(64)]

    vectors = {
        "<empty>": random_vector(8),
        "up": random_vector(8),
        **{str(i): random_vector(5) for i in range(20)},
    }
    vectors["down"] = [-value for value in vectors["up"]]
    for topic in TOPICS:
        centroid = random_vector(8)
        vectors.update(
            {
                word.lower(): [a + b for a, b in zip(centroid, random_vector(4))]
                for word in topic
            }
        )
    return [{"word": word, "embedding": vector} for word, vector in vectors.items()]


def _generate_ledgers(rng: random.Random) -> tuple[Rows, Rows]:
    def inject_faults(row: dict) -> Rows:
        edge_cases = {
            "transaction_id": EDGE_CASE_IDS,
            "txn_date": EDGE_CASE_DATES,
            "description": (
                *EDGE_CASE_TEXTS,
                row["description"][1:],
                row["description"][2:],
            ),
            "amount": [amount and Decimal(amount) for amount in EDGE_CASE_AMOUNTS],
            "txn_type": (None, "debit", "Cr", " DR", "CREDIT", "CREDİT"),
            "account_id": (
                10,
                15,
                BANK_ONLY_ACCOUNT if "balance" in row else REGISTER_ONLY_ACCOUNT,
            ),
        }
        for column, values in edge_cases.items():
            if rng.random() < (0.15 if column == "description" else 0.04):
                row[column] = rng.choice(values)
        return [dict(row) for _ in range(rng.choices((0, 1, 2, 5), (5, 88, 6, 1))[0])]

    bank, register = [], []
    for account_id, num_txns in ACCOUNT_SIZES.items():
        balance = Decimal(100)
        for txn_no in range(num_txns):
            topic = rng.choice(TOPICS)
            entry_day = rng.randrange(10, 70)
            prices = (
                (1500,)
                if account_id == SINGLE_PRICE_ACCOUNT
                else (500, 1500, 2000, *rng.sample(range(9000), 3))
            )
            amount = Decimal(rng.choice(prices)) / 100
            balance -= amount
            line = (
                f"B{txn_no:03}",
                day(entry_day + rng.choice((0, 1, 1, 1, 1, 2, 2, 3, 5, -2, 19))),
                f"{topic[0]} {topic[1]}{rng.choice(('', '', f' #{rng.randrange(25)}'))}",
                amount,
                "DEBIT",
            )
            bank += inject_faults(
                {
                    "account_id": account_id,
                    **dict(zip(_ENTRY, line)),
                    "balance": balance,
                }
            )
            amount_variants = (
                [amount],
                [amount + Decimal("0.03")],
                [5, amount - 5],
                [2, 2, amount - 4],
            )
            for entry_amount in rng.choices(amount_variants, (16, 2, 1, 1))[0]:
                entry = (
                    f"R{txn_no:03}",
                    day(entry_day),
                    rng.choice(topic[1:]),
                    Decimal(entry_amount),
                    "DR",
                )
                category = rng.choice((topic[2],) * 8 + (None, "Other"))
                extras = {"category": category, "notes": rng.choice((None, "?"))}
                register += inject_faults(
                    {"account_id": account_id, **dict(zip(_ENTRY, entry)), **extras}
                )
    for rows, id_col in ((bank, "line_id"), (register, "entry_id")):
        row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 2000), len(rows) - 2)]
        for row, row_id in zip(rows, row_ids):
            row[id_col] = row_id
        rng.shuffle(rows)
    return bank, register


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, rng.randint(1, 4), rng.randint(1, 2))


def _uploads(rng: random.Random, bank: Rows, register: Rows) -> Rows:
    def render_csv(ledger: Rows, account_id: int, fault: str | None) -> str | None:
        headers = dict(zip(_ENTRY, ("transaction_id", "date", "description", "amount")))
        optional_headers = [
            ("txn_type", "type"),
            ("balance", "balance"),
            ("notes", "notes"),
            ("unknown", "memo"),
        ]
        headers.update(rng.sample(optional_headers, 2))
        columns = rng.sample(list(headers), len(headers))
        records = [
            [row.get(column) for column in columns]
            for row in ledger
            if row["account_id"] == account_id
        ]
        malformed_records = {
            "surplus": [*[None] * len(columns), "x"],
            "date": [
                "2025-02-30" if column == "txn_date" else "NULL" for column in columns
            ],
            "amount": [
                "$18.20" if column == "amount" else "None" for column in columns
            ],
            "short": [None],
        }
        buffer = io.StringIO()
        quoting, line_end = rng.choice(
            ((csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n"))
        )
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerow(
            headers[column].upper() if fault == "header" else headers[column]
            for column in columns
        )
        writer.writerows(
            []
            if fault == "no_records"
            else [*records, [], malformed_records.get(fault, [])]
        )
        return {"missing": None, "empty": ""}.get(
            fault, rng.choice(("", "\ufeff", "\ufeff\n")) + buffer.getvalue()
        )

    faults = (None,) * 6 + (
        "surplus",
        "date",
        "amount",
        "short",
        "header",
        "no_records",
        "missing",
        "empty",
    )
    fault_pairs = [rng.sample((fault, None), 2) for fault in faults] + [
        ("no_records",) * 2,
        ("empty", "missing"),
    ]
    uploads = []
    for upload_id, (bank_fault, register_fault) in enumerate(fault_pairs):
        account_id = rng.choice((10, -3, 15, 21, 2**62))
        files = render_csv(bank, account_id, bank_fault), render_csv(
            register, account_id, register_fault
        )
        uploads.append(
            dict(
                zip(
                    SCHEMAS["ledger_uploads"],
                    (upload_id, account_id, _random_timestamp(rng), *files),
                )
            )
        )
    return uploads


def _generate_edits(rng: random.Random, register: Rows) -> Rows:
    editable = [row for row in register if row["account_id"] in (7, 10, 15)]
    entries = rng.sample(editable, 25) + [
        {**editable[0], "entry_id": 5000 + i} for i in range(4)
    ]
    edits = []
    for entry in rng.choices(entries, k=50):
        source_row = rng.choice(editable)
        updates = {
            column: source_row[column]
            for column in rng.sample(("account_id", *_ENTRY), 2)
        }
        edit_kind = rng.choice(("insert", "update", "update", "delete", "UPDATE"))
        edits.append({**entry, **updates, "edit_kind": edit_kind})
    edits += [
        {**row, "edit_kind": "delete"}
        for row in register
        if row["account_id"] == REGISTER_ONLY_ACCOUNT
    ]
    edits = [
        {**edit, "edit_id": i, "edited_at": _random_timestamp(rng)}
        for i, edit in enumerate(edits)
    ]
    return rng.sample(edits + edits[:6], len(edits) + 6)


def _generate_decisions(rng: random.Random, bank: Rows, register: Rows) -> Rows:
    pairs = []
    for line in rng.choices(bank, k=220):
        account_rows = [
            row for row in register if row["account_id"] == line["account_id"]
        ]
        matches = [
            row
            for row in account_rows
            if (row["transaction_id"] or "?")[1:]
            == (line["transaction_id"] or "??")[1:]
        ]
        entries, verdict = rng.choice(
            (
                (matches, "confirm"),
                (matches, "confirm"),
                (account_rows, "reject"),
                (register, "reject"),
            )
        )
        entry_id = rng.choice(entries)["entry_id"] if entries else 9999
        pairs.append(
            (
                line["line_id"],
                entry_id,
                rng.choice((verdict,) * 8 + ("confirm", "reject", "skip", None)),
            )
        )
    decisions = [
        dict(zip(SCHEMAS["review_decisions"], (i, *pair, _random_timestamp(rng))))
        for i, pair in enumerate(pairs)
    ]
    return rng.sample(decisions + decisions[:10], len(decisions) + 10)
