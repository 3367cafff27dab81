"""Intermediate stages of the effort report, each available on its own.

``metric_merge`` gives every person-index key its 19 metrics; ``org_rollup`` moves the rows
to the person's own department and team; the totals follow from it. Instead of joining
19 metric tables to the index one after another, one scan of the issues gives the index keys
and the credits, which are aggregated once, so each stage costs one scan and one shuffle, of the
issues before they are multiplied by their people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.operators.cleaning import fill_missing_measures
from effortlens.operators.credits import effort_credits
from effortlens.operators.index import gathered
from effortlens.operators.lookups import DEFAULT_RELEASE, project_types
from effortlens.operators.periods import MONTH_WINDOW, PARSED_DATES, Window
from effortlens.plans.report import (
    PRODUCT_DEPARTMENT,
    add_totals,
    metric_sums,
    with_org_and_type,
)
from effortlens.schema import METRICS, PERSON_KEY, REPORT_DIMENSIONS, REPORT_KEY
from effortlens.sources.tables import ReportInputs


def metric_merge(
    issues: DataFrame, status_matrix: DataFrame, projects: DataFrame, window: Window = MONTH_WINDOW, *, dates=PARSED_DATES
) -> DataFrame:
    """One row per person-index key with projType and the 19 metrics (NULL where none).

    A key credited by both test-design rules keeps one row with one TestDesWl.
    """
    merged = metric_sums(effort_credits(gathered(issues), status_matrix, window, dates=dates, with_people=True), PERSON_KEY)
    types = project_types(projects)
    return merged.join(types, "projNo", "left").select(*PERSON_KEY, "projType", *METRICS)


def filled_metric_merge(
    issues: DataFrame, status_matrix: DataFrame, projects: DataFrame, window: Window = MONTH_WINDOW, *, dates=PARSED_DATES
) -> DataFrame:
    """``metric_merge`` with every NULL metric replaced by 0."""
    return fill_missing_measures(metric_merge(issues, status_matrix, projects, window, dates=dates))


def org_rollup(
    inputs: ReportInputs, window: Window = MONTH_WINDOW, *, dates=PARSED_DATES, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """The zero-filled metrics summed per person's dept and team, release, project and application.

    Rows that differed only in the issue's own dept or team merge. People without a
    department are kept here (dept NULL). Columns: the eight report dimensions and the 19
    metrics. Department, team and project type depend only on the person and the project,
    so grouping by the five key columns and looking them up afterwards is the same grouping.
    """
    issues = gathered(inputs.issues, tuple(c for c in REPORT_KEY if c != "person"))
    stacked = effort_credits(issues, inputs.status_matrix, window, dates=dates, with_people=True)
    sums = metric_sums(stacked, REPORT_KEY, zero_filled=True)
    placed = with_org_and_type(sums, inputs.projects, inputs.roster, inputs.members, release)
    return placed.select(*REPORT_DIMENSIONS, *METRICS)


def totals(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    """Rows of ``org_rollup`` with a department, with devWL, testWL, otherWL and sumAll added."""
    return add_totals(rolled.filter(F.col("dept").isNotNull()), product_dept)


def total_development(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    return totals(rolled, product_dept).select(*REPORT_DIMENSIONS, "devWL")


def total_test(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    return totals(rolled, product_dept).select(*REPORT_DIMENSIONS, "testWL")


def total_other(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    return totals(rolled, product_dept).select(*REPORT_DIMENSIONS, "otherWL")


def total_all(rolled: DataFrame, product_dept: str = PRODUCT_DEPARTMENT) -> DataFrame:
    """Keys with a department whose overall total is positive, with sumAll."""
    return totals(rolled, product_dept).filter(F.col("sumAll") > 0).select(*REPORT_DIMENSIONS, "sumAll")
