"""How issues, credits and schedules move over time: status changes, restated periods, late phases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.functions.dates import parse_date_sql, quote
from effortlens.operators import periods
from effortlens.operators.credits import effort_credits_by_window
from effortlens.operators.rules import RULES
from effortlens.operators.snapshots import latest_snapshot
from effortlens.schema import PLACEHOLDER

# Work phases with their actual and planned finish dates.
PHASE_DATES = (
    ("design", "designActualEndDate", "designEndDate"),
    ("coding", "programActualEndDate", "programEndDate"),
    ("funcTest", "testActualEndDate", "testEndDate"),
    ("flowTest", "flowTestActualEndTime", "flowTestEndTime"),
    ("flowTestDesign", "flowTestDesignActualFinishTime", "flowTestDesignPlanFinishTime"),
    ("task", "actualfinishtime", "planFinishDate"),
)

# The same result in DuckDB SQL, to test against.
STATUS_TRANSITIONS_SQL = """
SELECT issueId, issueKey, fromStatus, issueStatus AS toStatus, fromUpdated, updated AS toUpdated
FROM (
    SELECT *, lag(issueStatus) OVER w AS fromStatus, lag(updated) OVER w AS fromUpdated, row_number() OVER w AS n
    FROM (SELECT DISTINCT issueId, issueKey, issueStatus, updated FROM issue_history)
    WINDOW w AS (PARTITION BY issueId ORDER BY updated)
)
WHERE n > 1 AND fromStatus IS DISTINCT FROM issueStatus
"""


def status_transitions(history: DataFrame) -> DataFrame:
    """One row per snapshot whose status differs from that of the issue's snapshot before it.

    NULL is a status of its own. A repeated snapshot equals the one before it, so copies add
    nothing. Columns: issueId, issueKey, fromStatus, toStatus, fromUpdated, toUpdated.
    """
    before = F.lag(F.struct("issueStatus", "updated")).over(Window.partitionBy("issueId").orderBy("updated"))
    changed = history.withColumn("_before", before).filter("_before IS NOT NULL AND NOT (_before.issueStatus <=> issueStatus)")
    return changed.selectExpr(
        "issueId", "issueKey", "_before.issueStatus AS fromStatus", "issueStatus AS toStatus", "_before.updated AS fromUpdated", "updated AS toUpdated"
    )


def rule_hits_by_period(issues: DataFrame, status_matrix: DataFrame, windows: list[periods.Window]) -> DataFrame:
    """Credits and effort of every rule in every period, from one scan; rules without credits show 0."""
    hits = effort_credits_by_window(issues, status_matrix, windows).groupBy("periodStart", "rule").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("effort").alias("effort")
    )
    every = issues.sparkSession.createDataFrame(
        [(w.start, w.end, r.rule_id, r.metric) for w in windows for r in RULES], "periodStart date, periodEnd date, rule string, metric string"
    )
    return every.join(hits, ["periodStart", "rule"], "left").select(
        "periodStart", "periodEnd", "rule", "metric", F.coalesce("hits", F.lit(0)).alias("nCredits"), "effort"
    )


def closed_period_restatement(history: DataFrame, status_matrix: DataFrame, windows: list[periods.Window]) -> DataFrame:
    """Effort per period, person and metric as it stood when the period closed, and as it stands now.

    A snapshot holds from its own time to the issue's next one, so one pass over the history
    gives every state: the one in force at midnight UTC after a period's last day, and the last.
    Of repeated snapshots only one has a time in force. ``lateEffort`` is the part of the final
    effort from issues first exported after the close.
    """
    by_time = Window.partitionBy("issueId").orderBy("_from")
    states = history.withColumn("_from", F.unix_micros(F.col("updated").cast("timestamp")))
    states = states.withColumns({"_until": F.lead("_from").over(by_time), "_first": F.min("_from").over(by_time)})
    credits = effort_credits_by_window(states, status_matrix, windows, carried=("_from", "_until", "_first"))
    close = "(unix_date(periodEnd) + 1) * 86400000000L"
    flagged = credits.selectExpr(
        "periodStart", "periodEnd", "person", "metric", "coalesce(effort, 0D) AS effort", "_until IS NULL AS final",
        f"coalesce(_from < {close} AND (_until IS NULL OR _until >= {close}), false) AS atClose", f"NOT coalesce(_first < {close}, false) AS late",
    )
    summed = lambda condition, name: F.expr(f"sum(CASE WHEN {condition} THEN effort ELSE 0D END) AS {name}")
    totals = flagged.filter("final OR atClose").groupBy("periodStart", "periodEnd", "person", "metric").agg(
        summed("atClose", "effortAtClose"), summed("final", "effortFinal"), summed("final AND late", "lateEffort")
    )
    return totals.selectExpr(
        "periodStart", "periodEnd", "person", "metric", "effortAtClose", "effortFinal", "effortFinal - effortAtClose AS change", "lateEffort"
    )


def period_effort_forecast(history: DataFrame, status_matrix: DataFrame, windows: list[periods.Window]) -> DataFrame:
    """How much effort each period will hold once late exports are in, as forecast at the last period's close.

    A period's effort is known at every monthly close from its own on, from the issues' states at
    that time. Earlier periods show how effort grows from one age, in months, to the next; a
    period's known effort times the growth still ahead is what to expect. ``effortFinal`` is what it held
    as many months after its close as the oldest period has behind it.
    """
    n = len(windows)
    closes = [_close_after(windows, j) for j in range(2 * n - 1)]
    states = history.withColumn("_from", F.unix_micros(F.col("updated").cast("timestamp")))
    states = states.withColumn("_until", F.lead("_from").over(Window.partitionBy("issueId").orderBy("_from")))
    credits = effort_credits_by_window(states, status_matrix, windows, carried=("_from", "_until"))
    effort = "CASE WHEN isnan(effort) THEN 0D ELSE coalesce(effort, 0D) END"
    known = [
        F.expr(f"sum(CASE WHEN _from < {micros} AND (_until IS NULL OR _until >= {micros}) THEN {effort} ELSE 0D END)")
        for micros in (f"{(close - dt.date(1970, 1, 1)).days * 86_400_000_000}L" for close in closes)
    ]
    sums = credits.groupBy("periodStart").agg(F.array(*known).alias("known"))
    numbered = history.sparkSession.createDataFrame([(p, w.start, w.end) for p, w in enumerate(windows)], "p int, periodStart date, periodEnd date")
    ages = numbered.join(sums, "periodStart", "left").withColumn("known", F.expr(f"coalesce(slice(known, p + 1, {n}), array_repeat(0D, {n}))"))
    # Growth from each age to the next, over the periods that had reached both by the last close.
    growth = ages.selectExpr("p", "known", f"explode(sequence(0, {n - 2})) AS age").filter(f"p <= {n - 2} - age").groupBy("age").agg(
        F.expr("sum(known[age + 1]) AS later"), F.expr("sum(known[age]) AS sooner")
    )
    steps = growth.selectExpr("struct(age, CASE WHEN sooner = 0 THEN 1D ELSE later / sooner END AS growth) AS step").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    ahead = f"aggregate(slice(steps, {n} - p, p), 1D, (product, s) -> product * s.growth)"
    return ages.join(steps).selectExpr(
        "periodStart", "periodEnd", f"{n - 1} - p AS ageMonths", f"known[{n - 1} - p] AS effortKnown",
        f"known[{n - 1} - p] * {ahead} AS effortExpected", f"known[{n - 1}] AS effortFinal",
    )


def _close_after(windows: list[periods.Window], number: int) -> dt.date:
    """The day after the period ``number`` ends, counting on by months beyond the last of ``windows``."""
    month = windows[0].end.year * 12 + windows[0].end.month - 1 + number
    return periods.accounting_period(month // 12, month % 12 + 1).end + dt.timedelta(days=1)


def release_schedule_slippage(issues: DataFrame) -> DataFrame:
    """Per release, project and phase: issues planned, finished and late, and the mean days late.

    Each issue counts once, in its newest snapshot. Early finishes count as negative days.
    """
    phases = ", ".join(
        f"named_struct('phase', '{phase}', 'actual', {parse_date_sql(quote(actual))}, 'plan', {parse_date_sql(quote(plan))})"
        for phase, actual, plan in PHASE_DATES
    )
    key = [f"coalesce({c}, '{PLACEHOLDER}') AS {c}" for c in ("version", "projNo")]
    dated = latest_snapshot(issues).selectExpr(*key, f"inline(array({phases}))").filter("plan IS NOT NULL")
    return dated.groupBy("version", "projNo", "phase").agg(
        F.count(F.lit(1)).alias("nPlanned"),
        F.count("actual").alias("nFinished"),
        F.count_if(F.col("actual") > F.col("plan")).alias("nLate"),
        F.avg(F.date_diff("actual", "plan")).alias("avgDaysLate"),
    )
