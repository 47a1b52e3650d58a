"""Top-k selection, globally and per group.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge, so no full sort or hot partition arises.

Per-group top-k ranks with ``row_number`` and filters ``rank <= k``;
Spark then inserts a partial ``WindowGroupLimit`` before the shuffle, so a
huge group sends at most k rows per upstream task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The k first rows in ``order``; fewer when the input is smaller."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_column: str = "rank"
) -> DataFrame:
    """The k first rows of each group in ``order``, ranked 1..k without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)
