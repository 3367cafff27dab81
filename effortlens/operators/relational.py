"""General table operators: filters, joins, counts, stacking and ordered positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effortlens.storage import run_dir

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti", "semi", "anti")


def filter_expr(df: DataFrame, condition: str) -> DataFrame:
    """Rows for which the SQL condition is true; false and NULL drop the row."""
    return df.filter(condition)


def join_using(left: DataFrame, right: DataFrame, columns, how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name, which appear once in the result."""
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    return left.join(right, list(columns), how)


def join_expr(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join on any condition; Spark picks the algorithm from the condition's equality parts."""
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    return left.join(right, condition, how)


def range_join(points: DataFrame, value: Column, ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of ``points`` joined to every range of ``ranges`` with start <= value <= end.

    Spark has no range-join operator, so both sides are binned by calendar month: each
    range is listed under every month it touches, each point under its own month, and the
    two are equi-joined on the month before the exact bounds are tested. Work is
    proportional to points times the ranges sharing their month, with no nested loop over
    all pairs. ``value``, ``start`` and ``end`` are dates; a NULL value matches nothing.
    """
    month = F.trunc(value, "month")
    keyed = points.withColumn("_month", month).filter(F.col("_month").isNotNull())
    binned = ranges.withColumn(
        "_month",
        F.explode(F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"), F.expr("INTERVAL 1 MONTH"))),
    ).withColumnRenamed(start, "_range_start").withColumnRenamed(end, "_range_end")
    joined = keyed.join(binned, "_month", "inner")
    inside = joined.filter(value.between(F.col("_range_start"), F.col("_range_end")))
    return inside.withColumnsRenamed({"_range_start": start, "_range_end": end}).drop("_month")


def group_count(df: DataFrame, *columns: str) -> DataFrame:
    """Row count per group of one to four columns, NULL forming its own group."""
    if not 1 <= len(columns) <= 4:
        raise ValueError("group_count takes one to four columns")
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``count``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of ``first`` followed by those of ``second``, matched by column name, not merged."""
    return first.unionByName(second)


def with_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position`` 1..n in ``order``, which must be a total order.

    A global row number over one unpartitioned window would move every row into one task.
    Instead rows are range-partitioned and sorted within their partitions, and each row
    records its partition and its place in it. That table is written to the shared folder,
    which fixes both values (a recomputation could sample other range bounds); then
    the rows of each partition are counted, and a row's position is its partition's offset
    (a running total over a table with one row per partition) plus its place.
    """
    spark = df.sparkSession
    count = partitions or spark.sparkContext.defaultParallelism
    folder = run_dir(spark, "positions")
    # The input is written first: range partitioning samples its input in a job of its
    # own, which would otherwise compute the whole input plan a second time.
    df.write.parquet(f"{folder}/input")
    stored = spark.read.parquet(f"{folder}/input")
    ordered = stored.repartitionByRange(count, *order).sortWithinPartitions(*order)
    ranked = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)
    )
    ranked.write.parquet(f"{folder}/ranked")
    fixed = spark.read.parquet(f"{folder}/ranked")
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).drop("_size")
    positioned = fixed.join(F.broadcast(offsets), "_part", "inner")
    return positioned.withColumn("position", F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_part", "_local", "_offset"
    )
