"""Plain Parquet tables that persist across job runs, as either appended batches or versioned snapshots.

Each write goes to its own numbered directory, which is considered committed once Spark completes the write. An
interrupted job overwrites the same directory on retry, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.operators.frames import union_by_name
from tieout.sources.files import children, is_write_complete, locate
from tieout.sources.tables import read_parquet_dirs, save_table


class BatchTable:
    """An append-only table at `path`, partitioned by `batch`. Each batch is clustered by `lookup_keys`, if any."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        lookup_keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._lookup_keys = lookup_keys

    @property
    def next_batch(self) -> int:
        return _get_latest_version(self._spark, self._path) + 1

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        batch_id = self.next_batch if batch_id is None else batch_id
        save_table(
            _cast_to_schema(rows, self._schema),
            f"{self._path}/batch={batch_id}",
            self._lookup_keys,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        return self.read_numbered(before).drop("batch")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like `read`, but include the `batch` column."""
        before = self.next_batch if before is None else before
        rows = read_parquet_dirs(
            self._spark, [self._path] if before else [], f"{self._schema}, batch bigint"
        )
        return rows.filter(F.col("batch") < before)


class VersionedTable:
    """A mutable table at `path`, stored as one full snapshot per generation. Reads default to the latest generation.

    The previous generation is retained so that a job can retry its last step. Older generations are deleted only if
    this instance wrote them; those from earlier runs may be archived.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: set[int] = set()

    @property
    def next_generation(self) -> int:
        return _get_latest_version(self._spark, self._path) + 1

    def write(self, rows: DataFrame, generation: int | None = None) -> None:
        generation = self.next_generation if generation is None else generation
        save_table(_cast_to_schema(rows, self._schema), self._folder(generation))
        self._written.add(generation)
        for expired_generation in sorted(self._written)[:-2]:
            fs, hadoop_path = locate(self._spark, self._folder(expired_generation))
            fs.delete(hadoop_path, True)
            self._written.remove(expired_generation)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows` on `keys`, which must be non-null, and write the result as the next generation."""
        self.write(
            union_by_name(
                self.read().join(rows.select(*keys), list(keys), "anti"), rows
            )
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest generation, or the one immediately preceding `before`."""
        before = self.next_generation if before is None else before
        return read_parquet_dirs(
            self._spark, [self._folder(before - 1)] if before else [], self._schema
        )

    def _folder(self, generation: int) -> str:
        return f"{self._path}/generation={generation}"


def _get_latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed batch or generation number under `path`, or -1 if there is none."""
    versions = sorted(
        (int(name.partition("=")[2]), name)
        for name in children(spark, path)
        if "=" in name
    )
    return next(
        (
            version
            for version, name in reversed(versions)
            if is_write_complete(spark, f"{path}/{name}")
        ),
        -1,
    )


def _cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )
