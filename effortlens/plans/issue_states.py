"""Every state that an issue has been in, with the time it was valid.

Snapshots of an issue that follow each other and agree in every column but ``updated`` are one state. A
stored state keeps the times at which it was seen, so that a late snapshot can split it, and the
same exports merged again change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortlens.sources.stored import StoredTable

# The same result in DuckDB SQL, to test against; {columns} are all columns but issueId and updated.
ISSUE_STATES_SQL = """
WITH snapshots AS (SELECT DISTINCT * FROM issue_history),
ordered AS (
    SELECT *, row_number() OVER w AS n, lag(struct_pack({packed})) OVER w AS before
    FROM snapshots WINDOW w AS (PARTITION BY issueId ORDER BY updated)
)
SELECT issueId, {columns}, updated AS validFrom, lead(updated) OVER (PARTITION BY issueId ORDER BY updated) AS validTo
FROM ordered WHERE n = 1 OR before IS DISTINCT FROM struct_pack({packed})
"""


def as_states(snapshots: DataFrame) -> DataFrame:
    """Snapshots as states seen once: all columns but ``updated``, then ``seen``, a list of times."""
    return snapshots.withColumn("seen", F.array("updated")).drop("updated")


def merge_states(states: DataFrame) -> DataFrame:
    """States, possibly overlapping or repeated, brought into order: one row per state with all its times."""
    columns = [c for c in states.columns if c != "seen"]
    by_time = Window.partitionBy("issueId").orderBy("_time")
    content = F.struct(*[c for c in columns if c != "issueId"])
    snapshots = states.withColumn("_time", F.explode("seen")).drop("seen").withColumn("_content", content)
    before = F.lag(F.struct("_content")).over(by_time)
    marked = snapshots.withColumn("_before", before).withColumn("_new", F.expr("_before IS NULL OR NOT (_before._content <=> _content)"))
    numbered = marked.withColumn("_state", F.count_if("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    # All rows of a state agree, so the first stands for them; its times are gathered in the same task.
    together = numbered.withColumn("seen", F.sort_array(F.collect_set("_time").over(Window.partitionBy("issueId", "_state"))))
    return together.filter("_new").select(*columns, "seen")


def state_table(spark: SparkSession, table: str) -> StoredTable:
    """The stored table that exported snapshots, as states, are merged into."""
    return StoredTable(spark, table, merge_states)


def states_over_time(states: DataFrame) -> DataFrame:
    """Each state with validFrom, its first time, and validTo, when the issue's next state begins (NULL for the last)."""
    dated = states.withColumn("validFrom", F.element_at("seen", 1)).drop("seen")
    return dated.withColumn("validTo", F.lead("validFrom").over(Window.partitionBy("issueId").orderBy("validFrom")))


def issues_as_of(states: DataFrame, day: dt.date) -> DataFrame:
    """The issues as the exports before the start (UTC) of ``day`` gave them, from the rows of ``states_over_time``."""
    start = f"{(day - dt.date(1970, 1, 1)).days * 86_400_000_000}L"
    micros = "unix_micros(cast({} AS timestamp))".format
    in_force = f"{micros('validFrom')} < {start} AND (validTo IS NULL OR {micros('validTo')} >= {start})"
    return states.filter(in_force).drop("validFrom", "validTo")
