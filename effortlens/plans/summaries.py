"""Summaries built on the effort report and on the credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.dates import quote
from effortlens.functions.values import effort_value_sql, employee_number
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.operators.lookups import DEFAULT_RELEASE, placement_by_number, resolve_org
from effortlens.operators.periods import MONTH_WINDOW, Window, previous_period
from effortlens.operators.rules import RULES
from effortlens.plans.report import workload_report_by_window
from effortlens.schema import METRICS, PLACEHOLDER, REPORT_KEY, ROLES, TOTALS
from effortlens.sources.tables import ReportInputs


def department_workload_summary(report: DataFrame) -> DataFrame:
    """Per (dept, team): nPeople (distinct persons) and the sums of the four totals."""
    return report.groupBy("dept", "team").agg(
        F.countDistinct("person").alias("nPeople"), *[F.sum(t).alias(t) for t in TOTALS]
    )


def project_workload_summary(report: DataFrame) -> DataFrame:
    """Per (projNo, projName, version, projType): nPeople and the sums of the four totals."""
    return report.groupBy("projNo", "projName", "version", "projType").agg(
        F.countDistinct("person").alias("nPeople"), *[F.sum(t).alias(t) for t in TOTALS]
    )


def person_workload_totals(report: DataFrame) -> DataFrame:
    """Per person (with their one dept and team): nProjects and the sums of all 23 measures."""
    return report.groupBy("person", "dept", "team").agg(
        F.countDistinct("projNo").alias("nProjects"), *[F.sum(m).alias(m) for m in METRICS + TOTALS]
    )


def workload_period_over_period(inputs: ReportInputs, current: Window = MONTH_WINDOW, previous: Window | None = None) -> DataFrame:
    """Per report key present in either period: sumAllPrev, sumAllCur (0 where absent) and change.

    Both periods come from one scan (one report over two windows) and one more aggregation.
    """
    previous = previous or previous_period(current)
    both = workload_report_by_window(inputs, [previous, current])
    in_current = F.col("periodStart") == F.lit(current.start)
    pivoted = both.groupBy(*REPORT_KEY).agg(
        F.coalesce(F.sum(F.when(~in_current, F.col("sumAll"))), F.lit(0.0)).alias("sumAllPrev"),
        F.coalesce(F.sum(F.when(in_current, F.col("sumAll"))), F.lit(0.0)).alias("sumAllCur"),
    )
    return pivoted.withColumn("change", F.col("sumAllCur") - F.col("sumAllPrev"))


def workload_report_subtotals(reports: DataFrame) -> DataFrame:
    """Totals by department, team, release and project, per period and for the year, in one table that adds up.

    One aggregation over grouping sets gives all levels. The reports are first added up per person and
    group, so the rows that it multiplies are no more than people times groups. Columns: level, periodStart (NULL
    for the year), dept, team, version, projNo, nPeople (distinct persons) and the four totals.
    """
    dimensions = ("periodStart", "dept", "team", "version", "projNo")
    people = reports.groupBy(*dimensions, "person").agg(*[F.sum(t).alias(t) for t in TOTALS])
    levels = ((), ("dept",), ("dept", "team"), ("version",), ("version", "projNo"))
    sets = [[*period, *level] for level in levels for period in ((), ("periodStart",))]
    used = lambda column: F.grouping(column) == 0
    level = F.when(used("team"), "team").when(used("dept"), "dept").when(used("projNo"), "project").when(used("version"), "release").otherwise("all")
    totals = people.groupingSets([[F.col(c) for c in s] for s in sets], *dimensions).agg(
        level.alias("level"), F.countDistinct("person").alias("nPeople"), *[F.sum(t).alias(t) for t in TOTALS]
    )
    return totals.select("level", *dimensions, "nPeople", *TOTALS)


WORKLOAD_REPORT_SUBTOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {period} AS periodStart, {columns}, count(DISTINCT person) AS nPeople, sum(devWL) AS devWL, "
    "sum(testWL) AS testWL, sum(otherWL) AS otherWL, sum(sumAll) AS sumAll FROM reports GROUP BY ALL"
    for level, columns in (
        ("all", "NULL AS dept, NULL AS team, NULL AS version, NULL AS projNo"),
        ("dept", "dept, NULL AS team, NULL AS version, NULL AS projNo"),
        ("team", "dept, team, NULL AS version, NULL AS projNo"),
        ("release", "NULL AS dept, NULL AS team, version, NULL AS projNo"),
        ("project", "NULL AS dept, NULL AS team, version, projNo"),
    )
    for period in ("CAST(NULL AS DATE)", "reports.periodStart")
)


def person_effort_quantiles_approx(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per dept: nPeople and approximate median and 90th percentile of per-person sumAll totals.

    ``percentile_approx`` keeps a bounded sketch per task, so a large department is never
    gathered in one place; its rank error is at most n / ``accuracy``.
    """
    per_person = report.groupBy("dept", "person").agg(F.sum("sumAll").alias("_total"))
    return per_person.groupBy("dept").agg(
        F.count(F.lit(1)).alias("nPeople"),
        F.percentile_approx("_total", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_total", 0.9, accuracy).alias("p90"),
    )


def distinct_contributors_approx(issues: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per projNo ('[]' for missing): approximate number of distinct people in any role.

    '0' and NULL roles are not people. HyperLogLog sketches are merged across tasks, so a
    hot project costs no more than any other.
    """
    roles = ", ".join(quote(r) for r in ROLES)
    people = issues.selectExpr(f"coalesce(projNo, '{PLACEHOLDER}') AS projNo", f"explode(array({roles})) AS person")
    counted = F.when(F.col("person") != "0", F.col("person"))
    return people.groupBy("projNo").agg(F.approx_count_distinct(counted, relative_error).alias("contributors"))


def rule_hit_summary(credits: DataFrame) -> DataFrame:
    """Per rule of the rule table: metric, nCredits, nPeople (distinct persons) and effort.

    Rules without credits appear with 0 counts and NULL effort.
    """
    hits = credits.groupBy("rule").agg(
        F.count(F.lit(1)).alias("nCredits"), F.countDistinct("person").alias("nPeople"), F.sum("effort").alias("effort")
    )
    table = credits.sparkSession.createDataFrame([(r.rule_id, r.metric) for r in RULES], "rule string, metric string")
    joined = table.join(F.broadcast(hits), "rule", "left")
    return joined.select(
        "rule",
        "metric",
        F.coalesce("nCredits", F.lit(0)).alias("nCredits"),
        F.coalesce("nPeople", F.lit(0)).alias("nPeople"),
        "effort",
    )


def effort_sum(issues: DataFrame) -> DataFrame:
    """General effort (fpd) summed per personInCharge and the six dimensions, no rules or window."""
    filled = fill_missing_keys(issues)
    return filled.groupBy(F.col("personInCharge").alias("person"), "dept", "team", "version", "projName", "projNo", "appShortName").agg(
        F.sum(F.expr(effort_value_sql("fpd"))).alias("effort")
    )


def employee_numbers(issues: DataFrame) -> DataFrame:
    """Each distinct person text of the seven roles ('[]' for NULL) with its staff number."""
    roles = ", ".join(quote(r) for r in ROLES)
    people = fill_missing_keys(issues).selectExpr(f"explode(array({roles})) AS person").distinct()
    return people.withColumn("empNo", employee_number("person"))


def org_resolve(issues: DataFrame, roster: DataFrame, members: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Each distinct person text with empNo and the dept and team the report places them in."""
    people = employee_numbers(issues)
    placed = resolve_org(people, placement_by_number(roster, members, release), F.col("empNo"))
    return placed.select("person", "empNo", F.col("_dept").alias("dept"), F.col("_team").alias("team"))


def unresolved_people(
    credits: DataFrame, roster: DataFrame, members: DataFrame, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Credited people without a department, whom the report drops, with the effort lost."""
    per_person = credits.groupBy("person").agg(F.coalesce(F.sum("effort"), F.lit(0.0)).alias("lostEffort"))
    with_number = per_person.withColumn("empNo", employee_number("person"))
    placed = resolve_org(with_number, placement_by_number(roster, members, release), F.col("empNo"))
    return placed.filter(F.col("_dept").isNull()).select("person", "empNo", "lostEffort")
