"""Tests for reading uploads and ledger files and writing reports. All files are synthetic, some malformed on purpose."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_executed_plan
from tests.conditions import session_setting
from tests.made_up import EDGE_CASE_TEXTS, read_rows
from tieout import MissingColumnError, read_ledger_csv
from tieout.jobs.uploads import seed_uploads
from tieout.operators.date_formats import EXPORT_FORMATS
from tieout.plans.reporting import csv_report_sink
from tieout.plans.uploads import csv_scan, upload_validation
from tieout.sources.report_csv import read_report_csv, write_report_csv
from tieout.sources.tables import FEED_SCHEMAS
from tieout.sources.uploads import MISSING_VALUES, ScannedUploads, read_upload_dir

HEADER = "transaction_id,date,description,amount"
TRICKY_TEXTS = st.lists(
    st.text(alphabet='a ,"\\\n\r\t#\u00e9\u2028\ufeff', max_size=8),
    min_size=40,
    max_size=60,
)


def make_uploads_df(spark, *file_pairs):
    uploads = [
        (upload_id, 1, datetime(2025, 1, 1), *files)
        for upload_id, files in enumerate(file_pairs)
    ]
    return spark.createDataFrame(uploads, FEED_SCHEMAS["ledger_uploads"])


def scan_uploads(spark, *file_pairs):
    return ScannedUploads(make_uploads_df(spark, *file_pairs), store=False)


def read_csv_rows(csv_dir):
    """Yield the header and records of each CSV file in the directory, without using Spark."""
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
            yield header, records


@settings(deadline=None, max_examples=6, database=None, derandomize=True)
@given(texts=TRICKY_TEXTS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_upload_scan_round_trips_csv_writer_output(spark, texts, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [[*HEADER.split(","), "notes"], *(["B", "", t, "", t] for t in texts)]
    )
    records_df = scan_uploads(spark, (buffer.getvalue(), None)).records.select(
        "record_no", "description", "notes", "problem"
    )
    values = [None if text in MISSING_VALUES else text for text in texts]
    assert_same_rows(
        records_df,
        [(record_no, value, value, None) for record_no, value in enumerate(values, 1)],
    )


def test_values_are_parsed_or_flagged_as_invalid(spark):
    long_text = 'a "",\n' * 50_000
    cases = {
        "B,2024-02-29,x,17.125": (date(2024, 2, 29), Decimal("17.13"), None),
        'B,"NULL",x,-0.005': (None, Decimal("-0.01"), None),
        f'B,None,"{long_text}",+3': (None, Decimal("3.00"), None),
        'B,,12" pizza,60.0': (None, Decimal("60.00"), None),
        "B": (None, None, None),
        "B,2025-02-29,x,$1": (None, None, "bad_date"),
        "B,2025-3-9,x,1": (None, Decimal("1.00"), "bad_date"),
        'B,"2025-03-09\n",x,1': (None, Decimal("1.00"), "bad_date"),
        "B,,x,1e3": (None, None, "bad_amount"),
        "B,,x, 1": (None, None, "bad_amount"),
        "B,,x,9999999999999999.995": (None, None, "bad_amount"),
        "B,never,x,1,": (None, Decimal("1.00"), "surplus_fields"),
    }
    records_df = scan_uploads(
        spark, ("\ufeff" + "\r\n\r\n".join([HEADER, *cases]), None)
    ).records
    expected = [
        (record_no, *values) for record_no, values in enumerate(cases.values(), 1)
    ]
    assert_same_rows(
        records_df.select("record_no", "txn_date", "amount", "problem"), expected
    )


def test_only_oversized_files_are_shuffled(spark, monkeypatch):
    def get_partition_counts_and_plan(*files: str) -> tuple[dict[str, int], str]:
        records_df = ScannedUploads(
            make_uploads_df(spark, files).coalesce(1), store=False
        ).records
        counts_df = (
            records_df.selectExpr("side", "spark_partition_id()")
            .distinct()
            .groupBy("side")
            .count()
        )
        assert records_df.count() == sum(file.count("\n") for file in files)
        return dict(counts_df.collect()), get_executed_plan(records_df)

    normal_csv = HEADER + "\nB,,,1" * 3000
    monkeypatch.setattr("tieout.sources.uploads.OVERSIZED_BYTES", len(normal_csv))
    partition_counts, plan = get_partition_counts_and_plan(normal_csv, normal_csv)
    assert partition_counts == {"bank": 1, "register": 1} and "Exchange" not in plan
    partition_counts, plan = get_partition_counts_and_plan(
        normal_csv, normal_csv + "\nR,,,1" * 3000
    )
    assert (
        partition_counts["bank"] == 1
        and partition_counts["register"] > 4
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("date_formats", [(), EXPORT_FORMATS])
def test_materialized_scan_reads_each_upload_once_regardless_of_size(
    spark, monkeypatch, date_formats
):
    small = f"{HEADER}\nB,2025-01-02,,1"
    large = HEADER + '\nR,2025-01-03,"a\nb",2' * 1200
    uploads_df = make_uploads_df(
        spark,
        (small, large),
        (f"{large}\nR,,,x", small),
        ("x" * 999, small),
        (None, large),
    )
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(upload_id):
        read_count.add(1)
        return True

    unshuffled_df = ScannedUploads(uploads_df, store=False).records
    monkeypatch.setattr("tieout.sources.uploads.OVERSIZED_BYTES", len(small))
    scanned = ScannedUploads(
        uploads_df.filter(count_read("upload_id")), date_formats=date_formats
    )
    assert_same_rows(scanned.records.select(*unshuffled_df.columns), unshuffled_df)
    assert_same_rows(
        scanned.statuses.select(
            "upload_id", "status", "bank_records", "register_records"
        ),
        [
            (0, "accepted", 1, 1200),
            (1, "bad_records", 1201, 1),
            (2, "missing_column", 0, 1),
            (3, "missing_file", 0, 1200),
        ],
    )
    assert read_count.value == 4


def test_first_validation_failure_determines_status(spark):
    good = f"{HEADER}\nB,,,\n"
    bad = f"{HEADER}\nB,,,x\nB,,,\n"
    file_pairs = [
        ("", None),
        (bad, ""),
        (good, good.replace("date", "Date")),
        (good, bad),
        (good, HEADER),
    ]
    assert_same_rows(
        scan_uploads(spark, *file_pairs).statuses.drop("account_id", "uploaded_at"),
        [
            (0, "missing_file", 0, 0, 0),
            (1, "missing_column", 2, 0, 1),
            (2, "missing_column", 1, 0, 0),
            (3, "bad_records", 1, 2, 1),
            (4, "accepted", 1, 0, 0),
        ],
    )


def test_reads_uploads_from_partitioned_directory(spark, odd_dir, tmp_path):
    uploads = read_rows(odd_dir, "ledger_uploads")
    for upload in uploads:
        upload_dir = (
            tmp_path
            / "ledger_uploads"
            / "account_id={account_id}/upload_id={upload_id}".format(**upload)
        )
        upload_dir.mkdir(parents=True)
        for side in ("bank", "register"):
            if upload[f"{side}_csv"] is not None:
                (upload_dir / f"{side}.csv").write_bytes(upload[f"{side}_csv"].encode())
    assert_same_rows(csv_scan(spark, str(tmp_path)), csv_scan(spark, odd_dir))
    complete_ids = [
        row["upload_id"] for row in uploads if row["bank_csv"] and row["register_csv"]
    ]
    status_dfs = (
        upload_validation(spark, data_dir) for data_dir in (str(tmp_path), odd_dir)
    )
    assert_same_rows(*(df.filter(df.upload_id.isin(complete_ids)) for df in status_dfs))


@pytest.mark.concurrent
def test_streams_upload_file_with_records_of_any_length(spark, tmp_path):
    lines = [f'B{i},,"{i} ""x"",\r\ny",{i}' for i in range(40_000)]
    lines[7:7] = [
        '"a ""sole"", field"',
        " ",
        "#,,,1",
        'B,,"' + 'a "",\n' * 300_000 + '",2',
        "B,,,3,",
    ]
    content = "\ufeff" + "\r\n\r\n".join([HEADER, *lines])
    (tmp_path / "account_id=1/upload_id=0").mkdir(parents=True)
    (tmp_path / "account_id=1/upload_id=0/bank.csv").write_bytes(content.encode())
    files = read_upload_dir(spark, str(tmp_path))
    assert files.listing.first().bank_csv.endswith("bank.csv")
    scans = ScannedUploads(files), scan_uploads(spark, (content, None))
    from_file_df, from_text_df = (
        scanned.records.drop("uploaded_at") for scanned in scans
    )
    assert (
        from_file_df.count() == len(lines)
        and from_file_df.exceptAll(from_text_df).isEmpty()
    )


@pytest.mark.concurrent
def test_seeds_preserve_sub_cent_amounts_and_extra_columns(spark):
    extra_cols = [f"x{i}" for i in range(30)]
    bank_csv = f'{",".join(extra_cols)},{HEADER}\n"a,b",N/A{"," * 29}B1,2025-01-03,,1.001\n{"," * 30}B2,,,60.0'
    uploads_df = make_uploads_df(
        spark, (bank_csv, f"{HEADER}\nR1,2025-01-01,,1.004\nR2,,,60.00\nR3")
    )
    null_extras = [(column, None) for column in extra_cols]
    populated_extras = [("x0", "a,b"), *null_extras[1:]]
    assert_same_rows(
        seed_uploads(uploads_df).drop("upload_id", "account_id"),
        [
            (2, 2, Decimal("60.000000"), None, null_extras, []),
            (1, None, Decimal("1.001000"), None, populated_extras, None),
            (None, 1, Decimal("1.004000"), None, None, []),
            (None, 3, None, None, None, []),
        ],
    )
    rounded_df = seed_uploads(uploads_df, decimals=2).select(
        "bank_record_no", "register_record_no", "lag_days"
    )
    assert_same_rows(rounded_df, [(1, 1, 2), (2, 2, None), (None, 3, None)])


def test_ledger_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "bank.csv"
    header = "\ufeffamount,memo,description,date,transaction_id"
    path.write_text(
        f'{header}\n1.5,x," a ""b""\nc",09/03/2025 14:30,B9\nN/A,,,,007\n',
        encoding="utf-8",
    )
    ledger_df = read_ledger_csv(
        spark, str(path), "bank", date_format="dd/MM/yyyy HH:mm", account_id=4
    )
    assert_same_rows(
        ledger_df.select(
            "account_id",
            "line_id",
            "transaction_id",
            "txn_date",
            "description",
            "amount",
        ),
        [
            (4, 1, "B9", datetime(2025, 3, 9, 14, 30), ' a "b"\nc', Decimal("1.50")),
            (4, 2, "007", None, None, None),
        ],
    )


def test_ledger_preserves_row_order_across_files_and_splits(spark, tmp_path):
    for name, ids in (("a.csv", range(1, 100)), ("b.csv", range(100, 400))):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"{i},2025-01-01,x,1" for i in ids)])
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 700):
        ledger_df = read_ledger_csv(
            spark, str(tmp_path), "register", line_breaks_in_fields=False
        )
    assert_same_rows(
        ledger_df.select("entry_id", "transaction_id"),
        [(i, str(i)) for i in range(1, 400)],
    )


@pytest.mark.parametrize(
    "content, error, message",
    [
        ("transaction_id,date,amount\n", MissingColumnError, "lacks description"),
        (f"{HEADER}\nB,2025-13-01,x,1", Exception, "unreadable date"),
        (f"{HEADER}\nB,2025-01-01,x,$1", Exception, "unreadable amount"),
    ],
)
def test_malformed_ledger_file_raises_descriptive_error(
    spark, tmp_path, content, error, message
):
    (tmp_path / "bank.csv").write_text(content)
    with pytest.raises(error, match=message):
        read_ledger_csv(spark, str(tmp_path / "bank.csv"), "bank")


@settings(deadline=None, max_examples=4, database=None, derandomize=True)
@given(texts=TRICKY_TEXTS)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    output_dir = tmp_path_factory.mktemp("export")
    rows = [(i, text, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    report_df = spark.createDataFrame(rows, "number int, middle string, last string")
    write_report_csv(report_df, str(output_dir))
    actual_df = read_report_csv(spark, str(output_dir), report_df.schema)
    assert_same_rows(
        actual_df, [(number, text or None, text or None) for number, text, _ in rows]
    )
    raw_records = [
        record for _, records in read_csv_rows(output_dir) for record in records
    ]
    assert_same_rows(
        raw_records, [(str(number), text or "", text or "") for number, text, _ in rows]
    )


def test_export_is_sorted_and_overwrites_previous_export(spark, odd_dir, tmp_path):
    write_report_csv(spark.range(3), str(tmp_path / "audit_report_csv"))
    report_df = csv_report_sink(spark, odd_dir, str(tmp_path))
    files = list(read_csv_rows(tmp_path / "audit_report_csv"))
    assert all(header == report_df.columns for header, _ in files)
    sort_keys = [
        (int(record[0]), int(record[1])) for _, records in files for record in records
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == report_df.count()


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_report_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_failed_export_raises(spark, tmp_path):
    (tmp_path / "taken").write_text("a file, not a folder")
    with pytest.raises(Exception, match="taken"):
        write_report_csv(spark.range(3), str(tmp_path / "taken" / "report"))
