"""Lookups that attach a few columns of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookups counted to have no more rows go to every task.
MOST_BROADCAST = 100_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left", rows: int | None = None) -> DataFrame:
    """Join ``small`` onto ``big``.

    If ``small`` is known to have few ``rows``, it is broadcast, and ``big`` stays where it is.
    Otherwise adaptive execution broadcasts a side once its size in bytes is known to be small, or
    shuffles both and splits skewed keys.
    """
    return big.join(F.broadcast(small) if rows is not None and rows <= MOST_BROADCAST else small, on, how)
