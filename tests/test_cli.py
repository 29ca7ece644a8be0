"""Tests for the command-line interface, using two synthetic CSV files."""

from __future__ import annotations

import csv

import pytest

from tieout.cli import main

BANK = """transaction_id,date,description,amount,type,balance
B1,2025-03-02,CORNER BAKERY #12,4.5,DEBIT,95.5
B2,2025-03-06,CITY PARKING,20.02,DEBIT,75.48
B3,2025-03-09,SERVICE FEE,1,DEBIT,74.48
"""
REGISTER = """transaction_id,date,description,amount,type,category,notes
R2,2025-03-05,City parking,20,DR,Car,
R1,2025-03-01,Bread,4.50,DR,Food,
"""


@pytest.fixture
def ledger_options(spark, tmp_path):
    (tmp_path / "bank.csv").write_text(BANK)
    (tmp_path / "register.csv").write_text(REGISTER)
    return [
        "--bank",
        str(tmp_path / "bank.csv"),
        "--register",
        str(tmp_path / "register.csv"),
    ]


def test_reconcile_then_inspect(ledger_options, tmp_path, capsys, caplog):
    output_options = ["--output", str(tmp_path / "out")]
    main(["reconcile", *ledger_options, *output_options])
    assert (
        "precision 100.00%, recall 66.67%, F1 80.00%" in caplog.text
        and "by spelling" in caplog.text
    )
    (report_path,) = tmp_path.glob("out/audit_report_csv/*.csv")
    rows = csv.DictReader(report_path.read_text().splitlines())
    actual = [
        (
            row["transaction_id_bank"],
            row["transaction_id_check"],
            row["confidence_score"],
        )
        for row in rows
    ]
    assert actual == [("B1", "R1", ""), ("B2", "R2", "0.9998"), ("B3", "", "")]

    main(["inspect", *ledger_options[2:], *output_options, "R2"])
    stdout = capsys.readouterr().out
    assert "R2 | City parking ($20.00)" in stdout and "$20.02" in stdout


def test_lags(ledger_options, capsys, caplog):
    main(["lags", *ledger_options])
    assert "1 seeds" in caplog.text and "lag_days" in capsys.readouterr().out


def test_seeds_with_per_ledger_date_format(spark, ledger_options, tmp_path, caplog):
    (tmp_path / "register.csv").write_text(
        REGISTER.replace("2025-03-05", "5.3.25").replace("2025-03-01", "1.3.25")
    )
    main(
        [
            "seeds",
            *ledger_options,
            "--register-date-format",
            "d.M.yy",
            "--decimals",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    seeds = (
        spark.read.parquet(str(tmp_path / "seeds"))
        .filter("lag_days = 1")
        .orderBy("line_id")
        .collect()
    )
    assert "2 seeds" in caplog.text and [
        dict(row.extra_check)["category"] for row in seeds
    ] == ["Food", "Car"]


def test_us_dates_and_sub_cent_amounts_need_no_flags(spark, ledger_options, tmp_path):
    us_register = REGISTER.replace("2025-03-05", "3/5/2025").replace(
        "2025-03-01", "2/28/2025"
    )
    (tmp_path / "register.csv").write_text(us_register.replace("4.50", "4.504"))
    main(["reconcile", *ledger_options, "--output", str(tmp_path / "out")])
    row = (
        spark.read.parquet(str(tmp_path / "out/audit_report"))
        .filter("transaction_id_check = 'R1'")
        .first()
    )
    assert (str(row.date_check), str(row.amount_check), row.line_id) == (
        "2025-02-28",
        "4.504",
        None,
    )


def test_ambiguous_date_format_exits_with_error(ledger_options, tmp_path, capsys):
    (tmp_path / "register.csv").write_text(
        REGISTER.replace("2025-03-05", "3/5/2025").replace("2025-03-01", "3/1/2025")
    )
    with pytest.raises(SystemExit):
        main(["lags", *ledger_options])
    assert (
        "register.csv read as M/d/yyyy and just as well as d/M/yyyy"
        in capsys.readouterr().err
    )


def test_missing_column_exits_with_error(ledger_options, tmp_path, capsys):
    (tmp_path / "bank.csv").write_text(BANK.replace("amount", "sum"))
    with pytest.raises(SystemExit):
        main(["lags", *ledger_options])
    assert "lacks amount" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "upload_validation" in capsys.readouterr().out
    main(["run", "upload_validation", "--data", odd_dir, "--output", str(tmp_path)])
    result_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "quarantine")
    )
    assert result_df.filter("status <> 'accepted'").count() == quarantine_df.count() > 0
