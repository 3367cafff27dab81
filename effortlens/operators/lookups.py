"""Lookup tables, reduced to one row per key.

Every lookup is reduced to one row per key before it is joined, so a key listed twice can
never multiply effort. Ties are broken by value, ascending by code point with NULLs last,
which makes the choice deterministic on any partitioning. Spark broadcasts a lookup if its size
estimate is small enough and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Release label of the roster snapshot the report places people by.
DEFAULT_RELEASE = "2020年9月份版本"
# Employment status of staff who have left.
LEFT_STATUS = "离职"


def _nulls_last(*columns: str) -> Column:
    """Struct whose ordering sorts by ``columns`` ascending with NULLs last."""
    fields = []
    for name in columns:
        fields.append(F.col(name).isNull().alias(f"{name}_missing"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def first_per_key(df: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the row whose ``values`` come first, ascending, NULLs last.

    A hash aggregate on the key with a struct minimum, so duplicated keys are merged
    map-side before the shuffle.
    """
    picked = df.groupBy(key).agg(F.min(_nulls_last(*values)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{name}").alias(name) for name in values])


def roster_snapshot(roster: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Roster rows of one release snapshot: userNo, dutyDept, team.

    A snapshot is chosen by prefix, so ``2020年9月份版本-补录`` belongs to
    ``2020年9月份版本``; a NULL version never matches. Copies stay.
    """
    return roster.filter(F.col("version").startswith(release)).select("userNo", "dutyDept", "team")


def leaver_lookup(members: DataFrame) -> DataFrame:
    """Staff-list rows of people who have left: userNo, dept. Copies stay."""
    return members.filter(F.col("memberStatus") == LEFT_STATUS).select("userNo", "dept")


def placement_by_number(roster: DataFrame, members: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """One row per staff number with the roster placement and, for leavers, their department.

    Columns: userNo, dutyDept, team (from the release snapshot, first by (dutyDept, team)),
    leaverDept (from the staff list, first by dept).
    """
    placed = first_per_key(roster_snapshot(roster, release), "userNo", ("dutyDept", "team"))
    left = first_per_key(leaver_lookup(members), "userNo", ("dept",)).withColumnRenamed("dept", "leaverDept")
    # A union keeps Spark's size estimate near the truth, where a full join multiplies it.
    both = placed.withColumn("leaverDept", F.lit(None).cast("string")).unionByName(left, allowMissingColumns=True)
    return both.groupBy("userNo").agg(*[F.max(c).alias(c) for c in ("dutyDept", "team", "leaverDept")])


def project_types(projects: DataFrame) -> DataFrame:
    """One row per projNo with its smallest projType by code point (NULL only if all are)."""
    return projects.groupBy("projNo").agg(F.min("projType").alias("projType"))


def resolve_org(df: DataFrame, placement: DataFrame, number: Column) -> DataFrame:
    """Add the person's dept and team to ``df``, looked up by staff number ``number``.

    dept is the roster snapshot's dutyDept, else the leaver's dept; team is the roster's
    only. Both are NULL for people in neither lookup.
    """
    looked_up = placement
    joined = df.join(looked_up, number == looked_up["userNo"], "left")
    return joined.withColumn("_dept", F.coalesce(looked_up["dutyDept"], looked_up["leaverDept"])).withColumn(
        "_team", looked_up["team"]
    ).drop("userNo", "dutyDept", "team", "leaverDept")
