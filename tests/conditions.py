"""Helpers for overriding session configuration, counting Spark jobs and injecting write failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

_stop_at: set[str] = set()


@contextmanager
def session_setting(spark, name: str, value) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def stoppable_commits() -> Iterator[None]:
    """Patch Parquet writes so `stopped_before` can simulate a partial commit: data files but no `_SUCCESS` marker."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, path: str, *args, **options) -> None:
        original_write(writer, path, *args, **options)
        if path.startswith(tuple(_stop_at)):
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


@contextmanager
def stopped_before(table: Path) -> Iterator[None]:
    """Inject a failure just before a write at or under `table` commits, and assert that the enclosed job raises it."""
    _stop_at.add(str(table))
    with pytest.raises(Exception, match="stopped on purpose"):
        yield
    _stop_at.remove(str(table))
