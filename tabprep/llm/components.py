"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: neighbours of each node are linked to its smallest neighbour instead.

    The large step moves larger neighbours, the small step the node and its smaller ones.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionAll(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn(
        "least", F.least("least", "u"))
    moved = both.join(least, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("least").alias("b")).unionAll(
            least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame, phases: Phases, name: str) -> DataFrame:
    """``a, b`` rows where ``b`` is the smallest node of the component of each other node ``a``.

    ``edges`` has ``a > b``. Each step is written to the shared folder; steps repeat until the
    edges no longer change, which takes a number of steps logarithmic in the component size.
    """
    state = lambda frame: tuple(frame.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    current, before, step = phases.keep(edges.distinct(), f"{name}_edges"), None, 0
    now = state(current)
    while now != before:
        step += 1
        current = phases.keep(_contract(_contract(current, True), False), f"{name}_step{step}")
        before, now = now, state(current)
    return current
