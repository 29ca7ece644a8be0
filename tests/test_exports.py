"""Tests for date format inference and the exports command. All files are synthetic, some intentionally malformed."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tieout import AmbiguousDatesError
from tieout.cli import main
from tieout.operators.date_formats import with_inferred_dates, with_parsed_dates

pytestmark = pytest.mark.concurrent

MARCH_9 = date(2025, 3, 9)
MARCH_13 = date(2025, 3, 13)


def parse_dates(spark, date_strings) -> list:
    ledger = spark.createDataFrame(
        [(text,) for text in date_strings], "txn_date string"
    ).coalesce(1)
    return [
        row.txn_date for row in with_parsed_dates(ledger, "the test ledger").collect()
    ]


def test_infers_most_common_date_format_per_file(spark):
    files = {
        ("dd/MM/yyyy", False): [
            ("09/03/2025", MARCH_9),
            ("13/03/2025", MARCH_13),
            (None, None),
        ],
        ("MM/dd/yyyy", True): [
            ("09/03/2025", date(2025, 9, 3)),
            ("01/01/2025", date(2025, 1, 1)),
        ],
        ("MM/dd/yyyy", False): [("03/13/2025", MARCH_13)] * 3
        + [("13/03/2025", None), ("14/03/2025", None)],
        ("dd MMM yyyy", False): [
            ("09 Mar 2025", MARCH_9),
            ("09 MAR 2025", None),
            ("9 Mar 2025", None),
        ],
        ("yyyy-MM-dd", True): [("2025/03/09", None), ("2025-03-09", MARCH_9)],
        (None, False): [
            (text, None)
            for text in (
                "2025-02-29",
                "0000-01-01",
                "2025-03-09 ",
                "2025-03-09\n",
                None,
            )
        ],
    }
    expected = [
        (i, text, *inferred, parsed)
        for i, inferred in enumerate(files)
        for text, parsed in files[inferred]
    ]
    records = spark.createDataFrame(
        [row[:2] for row in expected], "file int, date_text string"
    )
    assert_same_rows(with_inferred_dates(records, ["file"]), expected)


@pytest.mark.parametrize(
    "expected",
    [
        {"2025-03-09": MARCH_9, None: None},
        {"3/9/2025": MARCH_9, "03/13/2025": MARCH_13},
        {"9.3.25": MARCH_9},
        {"20250309": MARCH_9},
        {"Mar 9, 2025 2:30 PM": datetime(2025, 3, 9, 14, 30)},
        {
            "2025-03-09T02:30:05.25": datetime(2025, 3, 9, 2, 30, 5, 250_000),
            "2025-03-13": datetime(2025, 3, 13),
        },
        {"01/01/2025": date(2025, 1, 1), "02/02/2025": date(2025, 2, 2)},
        {None: None},
    ],
)
def test_parses_dates_without_explicit_format(spark, expected):
    assert parse_dates(spark, expected) == list(expected.values())


def test_ambiguous_dates_raise_unless_last_row_disambiguates(spark):
    assert parse_dates(spark, ["09/03/2025"] * 5000 + ["13/03/2025"])[0] == MARCH_9
    with pytest.raises(
        AmbiguousDatesError,
        match="the test ledger read as M/d/yyyy and just as well as d/M/yyyy",
    ):
        parse_dates(spark, ["09/03/2025"] * 5000)


def test_error_includes_date_not_matching_inferred_format(spark):
    with pytest.raises(
        Exception, match="unreadable date in the test ledger: 03/13/2025"
    ):
        parse_dates(spark, ["2025-03-09", "2025-03-10", "03/13/2025"])


def test_exports_command_end_to_end(spark, tmp_path):
    header = "transaction_id,date,description,amount"
    bank = f"{header},memo\nB1,14/03/2025,rent,60.0,flat\nB2,02/04/2025,fuel,1.001,x\nB3,03/04/2025,fee,90,N/A"
    register = f"{header}\nR1,13 Mar 2025,lease,60\nR2,01 Apr 2025,Fuel,1.004"
    for upload_id, files in enumerate(
        [(bank, register), (bank, f"{register}\nR3,2025-04-02,fee,90")]
    ):
        (upload_dir := tmp_path / f"uploads/account_id=7/upload_id={upload_id}").mkdir(
            parents=True
        )
        for side, content in zip(("bank", "register"), files):
            (upload_dir / f"{side}.csv").write_text(content)
    main(["exports", "--uploads", str(tmp_path / "uploads"), "--output", str(tmp_path)])

    report = spark.read.parquet(str(tmp_path / "audit_report"))
    columns = "upload_id bank_record_no register_record_no confidence_score date_bank amount_bank extra_bank extra_check"
    assert_same_rows(
        report.select(columns.split()),
        [
            (0, 1, 1, None, date(2025, 3, 14), None, [("memo", "flat")], []),
            (0, 2, 2, 0.99997, date(2025, 4, 2), Decimal("1.001000"), None, None),
            (
                0,
                3,
                None,
                None,
                date(2025, 4, 3),
                Decimal("90.000000"),
                [("memo", None)],
                None,
            ),
        ],
    )
    part_files = tmp_path.glob("audit_report_csv/*.csv")
    csv_rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(csv_rows) == 3 and list(csv_rows[0]) == report.columns[:-2]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine.select("upload_id", "status"), [(1, "bad_records")])
