"""Intermediate tables of the corpus operators, kept in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs the tasks that it ran, never the
steps before the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from effortlens.storage import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under a fresh folder of the shared checkpoint folder and reread."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shard_starts(df: DataFrame, shard: str, amount: str) -> DataFrame:
    """The sum of ``amount`` in all shards before each shard: one row (shard, shard_start).

    ``shard`` numbers the tasks that wrote the rows. Totals are summed per task first, so the
    ordered running sum sees one small row per task, never the rows themselves.
    """
    before = Window.orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(shard).agg(F.sum(amount).alias("shard_total"))
    return totals.select(shard, F.coalesce(F.sum("shard_total").over(before), F.lit(0)).alias("shard_start"))
