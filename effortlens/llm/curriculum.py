"""Mixing sources to target weights along a curriculum.

Each source has a schedule: its weight at points of the training run, linear between them. The
schedule's integral is the source's share of the mix; its running integral, scaled to the
source's target, is the source's cumulative demand for words. A source's documents are laid end
to end in a fixed pseudo-random order, up to ``most_repeats`` times over. Inverting the demand
at the middle of a document gives its position in training, and documents are range-sorted by it.

A source's target stops at ``most_repeats`` times its size; the excess is shared by the others
in proportion to their weights. Running sums go through 65,536 order ranges per source, so a
source that holds a third of all rows is spread over many tasks.

Defined cases: a null text has no words; documents without words take no room and are mixed in
once for each pass that reaches them. A null source is a source of its own, after all others.
Rows that repeat a doc_id are documents of their own. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from effortlens.llm.staging import staged

#: A schedule: (time from 0 to 1, weight) in ascending time, from 0 to 1.
Schedule = Sequence[tuple[float, float]]

#: Weights 1, 2 and 3 on average: steady, rising and falling.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)), ((0.0, 4.0), (0.5, 3.0), (1.0, 2.0)))

_WORD = r"[^\x20\x09-\x0D]+"
_RANGE_BITS = 16


def _pieces(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Per linear piece: time, running integral before it, weight, slope, and the integral's end."""
    before, pieces = 0.0, []
    for (t, w), (u, v) in zip(schedule, schedule[1:]):
        if u > t:
            end = before + (w + v) / 2 * (u - t)
            pieces.append((t, before, w, (v - w) / (u - t), end))
            before = end
    return pieces


def _time_of(schedule: Schedule, share: Column) -> Column:
    """When the running integral reaches ``share`` of the whole: the root of each piece's parabola."""
    pieces = _pieces(schedule)
    area = share * F.lit(pieces[-1][4])
    time = F.lit(1.0)
    for t, before, weight, slope, end in reversed(pieces):
        rest = F.greatest(area - F.lit(before), F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(weight**2) + F.lit(2 * slope) * rest, F.lit(0.0)))
        # 2r / (w + root) is the root of w x + slope x^2 / 2 = r that also holds for slope 0.
        time = F.when(area <= F.lit(end), F.lit(t) + F.coalesce(F.try_divide(2 * rest, F.lit(weight) + root), F.lit(0.0))).otherwise(time)
    return time


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_repeats: int = 3) -> DataFrame:
    """Targets that share the whole size by weight, from one row (source, source_size) per source.

    Adds ``schedule`` (its number; sources take them in turn, by code point, null last) and
    ``target``. Sources are ordered by how soon they reach their limit; the ones before the
    first that does not reach it get their limit, the others the rest.
    """
    weights = F.array(*[F.lit(_pieces(s)[-1][4]) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reached", "turn")
    up_to, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most_repeats))
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("schedule", (F.col("turn") % len(schedules)).cast("int"))
        .withColumn("weight", F.get(weights, F.col("schedule")))
        .withColumn("reached", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(up_to), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("open", F.when(F.col("reached") > F.col("level"), F.struct("reached", "turn", "level")))
        .withColumn("target", F.least(limit, F.coalesce(F.min("open").over(everything)["level"] * F.col("weight"), limit)))
        .select("source", "source_size", "schedule", "target")
    )


def mixing_plan(documents: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_repeats: int = 3) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, positions.

    ``positions`` holds the document's places in training, from 0 to 1, one for each time it is
    taken; ``taken`` counts its words in all of them.
    """
    order = F.xxhash64("doc_id")
    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
    ).withColumns({"order": order, "range": F.shiftrightunsigned(order, 64 - _RANGE_BITS)})
    sized = staged(sized, "document-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), schedules, most_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    of_range = ranges.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of_source"), F.col("range").alias("of_range"), "range_start", "source_size", "schedule", "target"
    )
    within = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    placed = sized.join(of_range, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda n: F.col("middle") + n * F.col("source_size"))
    shares = F.transform(F.filter(passes, lambda m: m < F.col("target")), lambda m: m / F.col("target"))
    positions = F.lit(None)
    for number, schedule in enumerate(schedules):
        positions = F.when(F.col("schedule") == number, F.transform(shares, lambda x: _time_of(schedule, x))).otherwise(positions)
    return placed.withColumn("middle", middle).withColumn("positions", positions).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions", "text_hash"
    )


def mixed_documents(documents: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_repeats: int = 3) -> DataFrame:
    """The mix itself: rows of ``documents`` in training order, repeated as often as they are taken."""
    plan = mixing_plan(documents, schedules, most_repeats).select(
        F.coalesce("doc_id", F.lit(0)).alias("planned_id"), F.col("doc_id").isNull().alias("planned_null"), "source", "text_hash", "positions"
    )
    # Rows that repeat a doc_id are told apart by their place in the order of source and text.
    place = lambda ids, source, text_hash: F.row_number().over(Window.partitionBy(*ids).orderBy(source, text_hash))
    plan = plan.withColumn("planned_place", place(["planned_id", "planned_null"], F.col("source"), F.col("text_hash")))
    plan = plan.select("planned_id", "planned_null", "planned_place", F.explode("positions").alias("position")).hint("merge")
    doc_id = F.col("doc_id").cast("long")
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("is_null"), F.col("source").cast("string").alias("by"), F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumn("place", place(["id", "is_null"], F.col("by"), F.col("text_hash")))
    # As a difference, the place is checked beside the join's keys, and the texts are shuffled once.
    same = (F.col("id") == F.col("planned_id")) & (F.col("is_null") == F.col("planned_null")) & (F.col("place") - F.col("planned_place") == 0)
    return rows.join(plan, same).orderBy("position", "id", "place").select("document.*")
