"""Connected components of links between ids, by union-find in tasks and star steps between them.

Each task reduces a bounded number of links to a forest of stars. Links that still join stars of
different tasks are moved to ever smaller ids, and the tasks start again, until every id hangs on
its component's smallest. The number of links per task is bounded, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from effortlens.llm.staging import staged

#: Links that one task joins by union-find.
TASK_LINKS = 250_000

_LINK = "id long, root long"


def stars(first: Iterable[int], second: Iterable[int]) -> tuple[list[int], list[int]]:
    """Union-find over links: every linked id but the roots, and its component's smallest id."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in zip(first, second):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    ids = [x for x in parent if parent[x] != x]
    return ids, [root(x) for x in ids]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stars of a task's links, kept up as batches arrive."""
    ids: list[int] = []
    roots: list[int] = []
    for batch in batches:
        ids, roots = stars(ids + batch.column("id").to_pylist(), roots + batch.column("root").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)), pa.array(np.array(roots, np.int64))], names=["id", "root"])


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Ids that hang on a smaller one: (id, root), root being the component's smallest id.

    ``links`` has the columns id and root, in either order. Ids that are their component's
    smallest, or have no link, do not occur as ``id``.
    """
    links = staged(links.select("id", "root"), "links")
    while True:
        tasks = math.ceil(links.count() / task_links)
        links = staged(links.repartition(max(tasks, 1)).mapInArrow(_contract, _LINK), "stars")
        if tasks <= 1 or _all_stars(links):
            return links.distinct()
        # Larger neighbours of every id, then its smaller ones, move to the smallest id it knows.
        both = links.union(links.select("root", "id"))
        links = _moved(both, F.col("root") > F.col("id"))
        links = staged(_moved(links.union(links.select("id", "id")), F.lit(True)), "moved-links")


def _all_stars(links: DataFrame) -> bool:
    """Whether every id has one root and no root hangs on another."""
    hung = links.union(links.select("root", "root"))
    return hung.groupBy("id").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most").isEmpty()


def _moved(links: DataFrame, which: Column) -> DataFrame:
    """Links from the roots of each id for which ``which`` holds to the smallest of the id and its roots."""
    least = links.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least")).withColumnRenamed("id", "known")
    moved = links.join(least, F.col("id") == F.col("known")).filter(which)
    return moved.select(F.col("root").alias("id"), F.col("least").alias("root")).filter("id <> root").distinct()
