"""The effort report: per person, release, project and application, 19 kinds of work and
development, test, other and overall totals for a date window.

Plan: one scan of the issues becomes credits (see ``operators.credits``); one hash
aggregation by the report key sums all 19 metrics at once, with partial aggregation before
the shuffle absorbing hot projects and people. Department, team and project type depend only
on the person and the project, so the lookups are joined after the aggregation, against one
row per key and broadcast when small. The issue's own department and team never reach the
shuffle, which merges rows that differed only in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortlens.functions.values import employee_number
from effortlens.operators.cleaning import fill_missing_measures
from effortlens.operators.credits import effort_credits, effort_credits_by_window
from effortlens.operators.lookups import (
    DEFAULT_RELEASE,
    placement_by_number,
    project_types,
    resolve_org,
)
from effortlens.operators.periods import MONTH_WINDOW, PARSED_DATES, Window
from effortlens.sources.tables import ReportInputs
from effortlens.schema import METRICS, REPORT_COLUMNS, REPORT_DIMENSIONS, REPORT_KEY

# The product department: its detailed design counts as test work, everyone else's as development.
PRODUCT_DEPARTMENT = "杭州产品部"

# Metrics that make up each total; detailed design (DesignWl) goes to development or test by department.
DEVELOPMENT_METRICS = ("CodingWl", "AutoUnitTestWl", "ProModifiWl", "CodeRevWl", "OverDesWl", "ProgramDesWl", "OtherOverDesWl")
TEST_METRICS = ("FuncTestWl", "FloTestWl", "AutoFuncTestWl", "AutoProTestWl", "TestDesWl", "CoordTestWl")
OTHER_METRICS = ("DemaAnalWl", "ProManageWl", "OtherOverManageWl", "ManageSupWl", "ResearchWl")
DESIGN_METRIC = "DesignWl"


def _added(names) -> Column:
    total = F.col(names[0])
    for name in names[1:]:
        total = total + F.col(name)
    return total


def development_total(product_dept: str = PRODUCT_DEPARTMENT) -> Column:
    design = F.when(F.col("dept") == product_dept, F.lit(0.0)).otherwise(F.col(DESIGN_METRIC))
    return _added(DEVELOPMENT_METRICS) + design


def test_total(product_dept: str = PRODUCT_DEPARTMENT) -> Column:
    design = F.when(F.col("dept") == product_dept, F.col(DESIGN_METRIC)).otherwise(F.lit(0.0))
    return _added(TEST_METRICS) + design


def other_total() -> Column:
    return _added(OTHER_METRICS)


def add_totals(df: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    """Add devWL, testWL, otherWL and sumAll to zero-filled metrics with a person's dept."""
    with_parts = df.withColumns(
        {"devWL": development_total(product_dept), "testWL": test_total(product_dept), "otherWL": other_total()}
    )
    return with_parts.withColumn("sumAll", F.col("devWL") + F.col("testWL") + F.col("otherWL"))


def metric_sums(credits: DataFrame, keys, *, zero_filled: bool = False) -> DataFrame:
    """One row per ``keys`` with the 19 metrics summed from credits.

    A metric without credits is NULL, or 0 when ``zero_filled``. Filling inside the
    aggregate gives each metric one expression; a separate fill step re-aliasing every
    metric lets the optimizer's constraint inference grow exponentially once a filter on
    the totals sits below a join.
    """
    def summed(metric: str) -> str:
        total = f"sum(CASE WHEN metric = '{metric}' THEN effort END)"
        return f"coalesce({total}, 0D) AS {metric}" if zero_filled else f"{total} AS {metric}"

    return credits.groupBy(*keys).agg(*[F.expr(summed(metric)) for metric in METRICS])


def with_org_and_type(
    sums: DataFrame, projects: DataFrame, roster: DataFrame, members: DataFrame, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Add the person's dept and team and the project's projType to rows keyed by person and projNo."""
    placement = placement_by_number(roster, members, release)
    placed = resolve_org(sums, placement, employee_number("person"))
    placed = placed.withColumnsRenamed({"_dept": "dept", "_team": "team"})
    return placed.join(project_types(projects), "projNo", "left")


def finish_report(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT, leading=(), *, filled: bool = False) -> DataFrame:
    """Zero-fill (unless ``filled``), drop people without a department, add totals and keep positive totals."""
    rows = rolled if filled else fill_missing_measures(rolled)
    totalled = add_totals(rows.filter(F.col("dept").isNotNull()), product_dept)
    return totalled.filter(F.col("sumAll") > 0).select(*leading, *REPORT_COLUMNS)


def report_from_credits(
    credits: DataFrame,
    projects: DataFrame,
    roster: DataFrame,
    members: DataFrame,
    *,
    leading=(),
    release: str = DEFAULT_RELEASE,
    product_dept: str = PRODUCT_DEPARTMENT,
) -> DataFrame:
    """The report rows for credits; ``leading`` key columns (such as the period) are kept in front."""
    sums = metric_sums(credits, tuple(leading) + REPORT_KEY, zero_filled=True)
    placed = with_org_and_type(sums, projects, roster, members, release)
    return finish_report(placed, product_dept, leading, filled=True)


def workload_report(
    inputs: ReportInputs,
    window: Window = MONTH_WINDOW,
    *,
    scope=None,
    dates=PARSED_DATES,
    release: str = DEFAULT_RELEASE,
    product_dept: str = PRODUCT_DEPARTMENT,
) -> DataFrame:
    """The effort report for one window.

    ``scope`` optionally restricts the issues first (see ``operators.scopes``); it takes
    the issues and the project list. ``dates`` chooses how date cells are tested:
    ``PARSED_DATES`` (calendar dates) or ``TEXT_DATES`` (the original text comparison).
    Columns: person, dept, team, version, projName, projNo, appShortName, projType, the 19
    metrics and devWL, testWL, otherWL, sumAll; one row per person, release, project and
    application with sumAll > 0.
    """
    issues = inputs.issues if scope is None else scope(inputs.issues, inputs.projects)
    credits = effort_credits(issues, inputs.status_matrix, window, dates=dates)
    return report_from_credits(
        credits, inputs.projects, inputs.roster, inputs.members, release=release, product_dept=product_dept
    )


def workload_report_by_window(
    inputs: ReportInputs,
    windows: list[Window],
    *,
    scope=None,
    dates=PARSED_DATES,
    release: str = DEFAULT_RELEASE,
    product_dept: str = PRODUCT_DEPARTMENT,
) -> DataFrame:
    """The report for several disjoint windows from one scan, led by periodStart, periodEnd."""
    issues = inputs.issues if scope is None else scope(inputs.issues, inputs.projects)
    credits = effort_credits_by_window(issues, inputs.status_matrix, windows, dates=dates)
    return report_from_credits(
        credits,
        inputs.projects,
        inputs.roster,
        inputs.members,
        leading=("periodStart", "periodEnd"),
        release=release,
        product_dept=product_dept,
    )


__all__ = [
    "PRODUCT_DEPARTMENT",
    "REPORT_DIMENSIONS",
    "add_totals",
    "finish_report",
    "metric_sums",
    "report_from_credits",
    "with_org_and_type",
    "workload_report",
    "workload_report_by_window",
]
