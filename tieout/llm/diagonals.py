"""Group window matches between a text and a pattern into passages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_diagonals(
    matches: DataFrame, pair_key: Sequence[str], drift: Column
) -> DataFrame:
    """Add a `passage` id per text-pattern pair, starting a new one when the gap between diagonals exceeds `drift`.

    A match's `diagonal` is its position in the text minus its position in the pattern. An exact copy lies on a
    single diagonal, and each inserted or deleted word shifts subsequent matches to an adjacent one.
    """
    pair_window = Window.partitionBy(*pair_key).orderBy("diagonal")
    is_new_passage = F.col("diagonal") - F.lag("diagonal").over(pair_window) > drift
    return matches.withColumn("passage", is_new_passage).withColumn(
        "passage", F.count_if("passage").over(pair_window)
    )
