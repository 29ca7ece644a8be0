"""Tests comparing split CSV reads with Python's CSV reader and with whole-file reads. All files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tests.compare import assert_same_rows, get_executed_plan
from tests.conditions import session_setting
from tieout import read_ledger_csv
from tieout.sources.large_csv import read_large_records
from tieout.sources.uploads import ScannedUploads, read_upload_dir

HEADER = ["transaction_id", "date", "description", "amount", "memo.text"]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def parse_reference_records(content: str) -> list[tuple[int, str]]:
    lines = content.split("\n")
    records = []
    lines_read = 0
    reader = csv.reader(io.StringIO(content, newline="\n"))
    for fields in reader:
        if fields:
            records.append(
                (lines_read + 1, "\n".join(lines[lines_read : reader.line_num]))
            )
        lines_read = reader.line_num
    return records


def generate_ledger_csv(seed: int, num_rows: int, line_end: str) -> bytes:
    rng, buffer = random.Random(seed), io.StringIO()
    texts = [
        "".join(rng.choices(["a", "é", " ", ",", '"', line_end], k=rng.randint(0, 9)))
        for _ in range(num_rows)
    ]
    texts[num_rows // 2] = f"B0,2025-01-01,looks like a record,1{line_end}" * 100
    records = ([f"B{i}", "2025-03-14", text, i, text] for i, text in enumerate(texts))
    csv.writer(buffer, lineterminator=line_end).writerows([HEADER, *records])
    return buffer.getvalue().encode("utf-8-sig")


@pytest.mark.parametrize("stretch_rows", [20, 10_000])
def test_finds_records_regardless_of_quote_state_at_split_start(
    spark, tmp_path, stretch_rows
):
    expected = []
    for seed in range(4):
        # The suffix closes any open quoted field without starting a new one.
        content = (
            "".join(
                random.Random(seed).choices(['"', '"', ",", "a", "\n", "\r\n"], k=2500)
            )
            + 'a"a'
        )
        (tmp_path / f"seed={seed}").mkdir()
        (tmp_path / f"seed={seed}" / "any.csv").write_bytes(content.encode())
        expected += [(seed, *record) for record in parse_reference_records(content)]
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 700):
        records = read_large_records(
            spark, str(tmp_path), whole_bytes=0, stretch_rows=stretch_rows
        )
    assert sum("\n" in record for _, _, record in expected) > 100
    assert_same_rows(records.select("seed", "line_no", "record"), expected)


def test_ledger_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tieout.sources.file_order.SPLIT_LINES", 50)
    for name, num_rows, line_end in (
        ("a", 150, "\n"),
        ("b", 3, "\n"),
        ("c", 150, "\r\n"),
    ):
        (tmp_path / f"{name}.csv").write_bytes(
            generate_ledger_csv(num_rows, num_rows, line_end)
        )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 2000):
        split_df = read_ledger_csv(
            spark, str(tmp_path), "bank", extra=True, whole_bytes=5000
        )
    assert split_df.count() == 303
    assert_same_rows(
        split_df, read_ledger_csv(spark, str(tmp_path), "bank", extra=True)
    )


def test_upload_split_read_matches_whole_file_read(spark, tmp_path):
    for upload_id, line_end in enumerate(["\n", "\r\n"]):
        upload_dir = tmp_path / "account_id=1" / f"upload_id={upload_id}"
        upload_dir.mkdir(parents=True)
        (upload_dir / "bank.csv").write_bytes(
            generate_ledger_csv(upload_id, 150, line_end)
        )
        (upload_dir / "register.csv").write_bytes(
            generate_ledger_csv(upload_id, 3, line_end)
        )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 2000):
        files = read_upload_dir(spark, str(tmp_path), whole_bytes=5000)
    split_df = ScannedUploads(files).records
    assert split_df.count() == 306
    assert_same_rows(
        split_df, ScannedUploads(read_upload_dir(spark, str(tmp_path))).records
    )


@pytest.mark.concurrent
def test_file_without_multiline_fields_is_not_shuffled(spark, tmp_path):
    (tmp_path / "any.csv").write_text('a,"b,c"\n\n12" pizza,d\n')
    records = read_large_records(spark, str(tmp_path), whole_bytes=0)
    assert_same_rows(
        records.select("line_no", "record"), [(1, 'a,"b,c"'), (3, '12" pizza,d')]
    )
    assert "partitioning" not in get_executed_plan(records)
    assert read_large_records(spark, str(tmp_path), whole_bytes=100) is None


@pytest.mark.concurrent
@pytest.mark.parametrize("whole_bytes", [0, 10_000])
def test_line_ids_are_assigned_per_account(spark, tmp_path, whole_bytes):
    lines = [
        ",".join([*HEADER, "account_id"]),
        *(f"B{i},,,,,{i % 3}" for i in range(30)),
    ]
    (tmp_path / "bank.csv").write_text("\n".join(lines))
    ledger = read_ledger_csv(
        spark, str(tmp_path / "bank.csv"), "bank", "yyyy-MM-dd", whole_bytes=whole_bytes
    )
    expected = [(i % 3, i // 3 + 1, f"B{i}") for i in range(30)]
    assert_same_rows(ledger.select("account_id", "line_id", "transaction_id"), expected)


@pytest.mark.concurrent
def test_unterminated_quote_does_not_consume_remaining_lines(spark, tmp_path):
    (tmp_path / "any.csv").write_text('"a\nb"\n"c\nd\n')
    records = read_large_records(spark, str(tmp_path), whole_bytes=0)
    assert_same_rows(
        records.select("line_no", "record"), [(1, '"a\nb"'), (3, '"c'), (4, "d")]
    )


@pytest.mark.concurrent
def test_rejects_large_file_with_mismatched_header(spark, tmp_path):
    for name, header in ("a", HEADER), ("b", HEADER[::-1]):
        (tmp_path / f"{name}.csv").write_text(",".join(header) + "\n,,,,\n")
    with pytest.raises(ValueError, match="another header"):
        read_ledger_csv(spark, str(tmp_path), "bank", whole_bytes=0)
