"""Issue snapshots: the export holds several snapshots of an issue; keep the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Issue rows that one task sorts.
ROWS_PER_TASK = 500_000


def latest_snapshot(issues: DataFrame, key: str = "issueId", version: str = "updated") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    Rows equal in key and version are copies, so any one of them is kept. The rows are wide and
    most keys have one row, so they are shuffled as they are read and sorted only afterwards: a sort
    before the shuffle removes little and spills nearly everything. The number of partitions
    follows from the number of rows, which keeps each one small enough to be sorted in memory.
    """
    partitions = max(issues.sparkSession.sparkContext.defaultParallelism, issues.count() // ROWS_PER_TASK + 1)
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    ranked = issues.repartition(partitions, key).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")
