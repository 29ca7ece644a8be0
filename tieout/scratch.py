"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.sources.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_INLINE_ROWS = 10_000

_application_dirs: dict[tuple[str, str], str] = {}
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing `short_lived` block, or to the application if there is none."""
    step_dir = _step_dir.get()
    return (
        f"{step_dir}/{prefix}-{uuid4().hex}"
        if step_dir
        else new_application_path(spark, prefix)
    )


def new_application_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application exits."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, to bound storage use in long loops."""
    step_dir = new_scratch_path(spark, "step")
    fs, hadoop_path = locate(spark, step_dir)
    fs.mkdirs(hadoop_path)
    token = _step_dir.set(step_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: a later join broadcasts the
    table only if it is under the session's threshold, and otherwise uses a shuffle join whose skewed
    partitions adaptive query execution can split.
    """
    return _store(df, new_scratch_path(df.sparkSession, "table"), partition_by)


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the materialized `df` and the number of rows matching the SQL `condition`, counted during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr(f"count_if({condition}) AS rows"))),
        observation.get["rows"],
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete any intermediate results it created."""
    path = new_scratch_path(spark, "table")
    with short_lived(spark):
        return _store(step(), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_dirs.pop(df, None):
            fs, hadoop_path = locate(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def inline_or_materialize(df: DataFrame) -> DataFrame:
    """Inline or materialize a narrow result that is usually small, such as a list of oversized groups.

    Up to `MAX_INLINE_ROWS` rows are inlined in the query plan, where an empty result lets the optimizer prune
    entire branches. Larger results are materialized.
    """
    head = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if head.num_rows > MAX_INLINE_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema).limit(head.num_rows)


def _store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_dirs[materialized_df] = path
    return materialized_df


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_dirs:
        application_dir = f"{shared_dir}/tieout-{uuid4().hex}"
        fs, hadoop_path = locate(spark, application_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[key] = application_dir
    return _application_dirs[key]
