"""Spreadsheet-compatible CSV reports: UTF-8, with a header row and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.functions.dates import DATE_FORMAT
from tieout.sources.files import check_replaceable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write `report` as CSV, overwriting any previous export. Nulls and empty strings both become empty fields."""
    check_replaceable(report.sparkSession, path)
    report.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
