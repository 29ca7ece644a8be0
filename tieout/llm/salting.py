"""Salted joins for skewed keys, using only built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.scratch import materialize
from tieout.session import get_parallelism

# Keys with fewer rows than this are not worth salting.
HOT_KEY_MIN_ROWS = 1000


class SaltedRows:
    """Materialized `rows`, salted for repeated joins on `keys` with tables that have few rows per key.

    A hot key has more rows than the average task and gets one salt per task's worth of rows. There are fewer hot
    keys than tasks, which bounds the size of the broadcast hot-key table.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    ):
        self._keys = list(keys)
        self._tasks = get_parallelism(rows.sparkSession)
        num_salts = F.ceil(
            F.count("*") / max(hot_key_min_rows, rows.count() / self._tasks)
        ).alias("salts")
        self._hot = materialize(rows.groupBy(*keys).agg(num_salts).filter("salts > 1"))
        self._rows = self._with_salt(
            rows, F.pmod(F.xxhash64(*rows.columns), F.expr("nvl(salts, 1)"))
        )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with `other`, which is broadcast only if below the session's auto-broadcast threshold."""
        replicated = self._with_salt(
            other, F.expr("explode(sequence(0, nvl(salts, 1) - 1))")
        )
        return self._rows.join(replicated, [*self._keys, "salt"], how).drop("salt")

    @contextmanager
    def held_in_place(self) -> Iterator[SaltedRows]:
        """Shuffle and persist the rows once for all joins in the block. Lost partitions are recomputed from storage."""
        join_keys = [*self._keys, "salt"]
        self._rows = (
            self._rows.repartition(self._tasks, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            self._rows.count()
            yield self
        finally:
            self._rows.unpersist()

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(F.broadcast(self._hot), self._keys, "left").select(
            *rows.columns, salt.alias("salt")
        )
