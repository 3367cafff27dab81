"""Runnable jobs over a folder of Parquet tables: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the issue export and its lookups as ``<name>.parquet`` (issues,
status_matrix, projects, roster, members, dept_order). Every job reads whole tables and
returns a lazy DataFrame; jobs that must write (staging, restartable and streaming jobs)
write under a fresh folder in the session's shared checkpoint folder and return what they
wrote, read back. Parameters keep the defaults of the monthly report.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.functions.dates import normalize_date_text_sql, parse_date_sql, quote
from effortlens.operators import quality, relational, scopes
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.operators.credits import effort_credits as credits_for
from effortlens.operators.index import person_index as index_of
from effortlens.operators.index import project_type_enrich as enrich_index
from effortlens.operators.index import role_attribution_join as attribute_role
from effortlens.operators.lookups import leaver_lookup as leavers_of
from effortlens.operators.lookups import roster_snapshot as snapshot_of
from effortlens.operators.periods import (
    MONTH_WINDOW,
    TEXT_DATES,
    WEEK_WINDOW,
    Window,
    accounting_periods,
    period_filter,
)
from effortlens.operators.rules import rules_for
from effortlens.operators.staging import parse_date_columns as parsed_dates_of
from effortlens.operators.staging import write_typed_stage
from effortlens.operators.status import status_classify as classify_statuses
from effortlens.operators.status import status_coverage as coverage_of
from effortlens.operators.status import status_gate as gate_of
from effortlens.plans import audit, history, people, rollup, summaries
from effortlens.plans.as_shipped import as_shipped_report
from effortlens.plans.export import read_exports, write_report
from effortlens.plans.issue_states import as_states, issues_as_of, state_table, states_over_time
from effortlens.plans.periods_batch import read_period_reports, write_period_reports
from effortlens.plans.report import workload_report
from effortlens.schema import ISSUE_COLUMNS, PERSON_KEY, REPORT_COLUMNS, REQUIRED_ISSUE_COLUMNS
from effortlens.sources.csv import named_table_scan as scan_named
from effortlens.sources.sinks import csv_timestamped_sink as write_timestamped
from effortlens.sources.tables import REPORT_INPUT_COLUMNS, load_report_inputs, read_table
from effortlens.storage import run_dir
from effortlens.streaming.report import read_streamed_report, start_report_stream
from effortlens.streaming.snapshots import current_issues, read_latest_snapshots, start_latest_snapshots
from effortlens.streaming.sources import issue_stream


def _issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "issues")


def _status(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_matrix")


# --- the effort report and its variants -------------------------------------------------


def _report_files(
    spark: SparkSession, base_dir: str, window: Window, output: str | None, file_format: str, scope=None
) -> DataFrame:
    """Compute a report from ``base_dir``, write it as a labelled CSV folder and return the written rows.

    The five tables are Parquet, or header CSV text in GBK for the format ``csv``. An ``output``
    that exists makes the job fail.
    """
    if file_format == "parquet":
        inputs = load_report_inputs(spark, base_dir)
    else:
        inputs = read_exports(spark, dict.fromkeys(REPORT_INPUT_COLUMNS, base_dir), file_format)
    target = output or f"{run_dir(spark, 'report-files')}/report"
    return write_report(workload_report(inputs, window, scope=scope), target, window)


def workload_report_monthly(
    spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW, output: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Monthly effort report per person, release, project and application, written as a labelled CSV folder."""
    return _report_files(spark, base_dir, window, output, file_format)


def workload_report_weekly(spark: SparkSession, base_dir: str, output: str | None = None, file_format: str = "parquet") -> DataFrame:
    """The effort report for the week 2021-07-02..2021-07-08."""
    return _report_files(spark, base_dir, WEEK_WINDOW, output, file_format)


def workload_report_key_projects(spark: SparkSession, base_dir: str, output: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Monthly report over issues of priority projects only."""
    return _report_files(spark, base_dir, MONTH_WINDOW, output, file_format, scopes.scope_key_projects)


def workload_report_listed_projects(spark: SparkSession, base_dir: str, output: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Monthly report over issues of listed projects whose type isn't the exclusion mark."""
    return _report_files(spark, base_dir, MONTH_WINDOW, output, file_format, scopes.scope_listed_projects)


def _monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload_report(load_report_inputs(spark, base_dir), MONTH_WINDOW)


def workload_report_text_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report comparing dates as text, as the original job did."""
    return workload_report(load_report_inputs(spark, base_dir), MONTH_WINDOW, dates=TEXT_DATES)


def workload_report_as_shipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report with the original job's numbers, faults included."""
    return as_shipped_report(load_report_inputs(spark, base_dir))


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the original monthly numbers differ from the repaired ones, fault by fault, over both issue exports."""
    inputs = load_report_inputs(spark, base_dir)
    exports = inputs.issues.unionByName(read_table(spark, base_dir, "issue_history"))
    return audit.report_reconciliation(dataclasses.replace(inputs, issues=exports))


def workload_report_all_periods(spark: SparkSession, base_dir: str, year: int = 2021, output: str | None = None) -> DataFrame:
    """The report for every accounting period ending in ``year``, one folder per period.

    Pass the same ``output`` to a rerun to finish only the periods still missing.
    """
    target = output or f"{run_dir(spark, 'period-reports')}/report"
    write_period_reports(load_report_inputs(spark, base_dir), accounting_periods(year), target)
    return read_period_reports(spark, target)


def workload_report_as_of(
    spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW, day: dt.date | None = None, state: str | None = None
) -> DataFrame:
    """The report as it would have been on ``day`` (by default the one after ``window``), from the stored issue states."""
    states = issue_state_history(spark, base_dir, state)
    issues = issues_as_of(states, day or window.end + dt.timedelta(days=1))
    return workload_report(dataclasses.replace(load_report_inputs(spark, base_dir), issues=issues), window)


def workload_report_subtotals(spark: SparkSession, base_dir: str, year: int = 2021, output: str | None = None) -> DataFrame:
    """A year's reports added up by department, team, release and project, per period and for the year."""
    return summaries.workload_report_subtotals(workload_report_all_periods(spark, base_dir, year, output))


def workload_report_streaming(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """The monthly report kept by a stream over the issue export files, read when caught up."""
    inputs = load_report_inputs(spark, base_dir)
    folder = state or run_dir(spark, "report-stream")
    query = start_report_stream(issue_stream(spark, base_dir), inputs, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_streamed_report(spark, f"{folder}/table")


def department_workload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.department_workload_summary(_monthly_report(spark, base_dir))


def project_workload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.project_workload_summary(_monthly_report(spark, base_dir))


def person_workload_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.person_workload_totals(_monthly_report(spark, base_dir))


def workload_period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.workload_period_over_period(load_report_inputs(spark, base_dir), MONTH_WINDOW)


def person_effort_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.person_effort_quantiles_approx(_monthly_report(spark, base_dir))


def distinct_contributors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.distinct_contributors_approx(_issues(spark, base_dir))


# --- credits and the 19 metrics ---------------------------------------------------------


def effort_credits(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    """One row per issue row and effort rule it meets in ``window``."""
    return credits_for(_issues(spark, base_dir), _status(spark, base_dir), window)


def rule_hit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.rule_hit_summary(effort_credits(spark, base_dir))


def rule_hits_by_period(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """Credits and effort per rule and accounting period of a year, to watch rules whose use drifts."""
    return history.rule_hits_by_period(_issues(spark, base_dir), _status(spark, base_dir), accounting_periods(year))


def closed_period_restatement(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """How far each period's effort has moved since it closed, through issues exported later."""
    return history.closed_period_restatement(read_table(spark, base_dir, "issue_history"), _status(spark, base_dir), accounting_periods(year))


def period_effort_forecast(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """How much effort each period of a year will hold once late exports are in, and how much came."""
    return history.period_effort_forecast(read_table(spark, base_dir, "issue_history"), _status(spark, base_dir), accounting_periods(year))


def application_key_people(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """Applications that depend on few people, or on people who have left, by a year's credits."""
    periods = accounting_periods(year)
    credits = effort_credits(spark, base_dir, Window(periods[0].start, periods[-1].end))
    return people.application_key_people(credits, read_table(spark, base_dir, "members"))


def concurrent_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tasks each person had at the same time at most, and when."""
    return people.concurrent_tasks(read_table(spark, base_dir, "issue_history"))


def staff_number_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff numbers that people without a department may have, from their name and digits."""
    return people.staff_number_repair(org_resolve(spark, base_dir))


def effort_leakage(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """What became of all recorded effort in a year's reports, and what kept the rest out."""
    periods = accounting_periods(year)
    span = Window(periods[0].start, periods[-1].end)
    roster, members = read_table(spark, base_dir, "roster"), read_table(spark, base_dir, "members")
    return audit.effort_leakage(_issues(spark, base_dir), _status(spark, base_dir), roster, members, span)


def workload_metric(spark: SparkSession, base_dir: str, metric: str, window: Window = MONTH_WINDOW) -> DataFrame:
    """One metric per person and the issue's six dimensions: its rules only, summed."""
    credits = credits_for(_issues(spark, base_dir), _status(spark, base_dir), window, rules=rules_for(metric))
    return credits.groupBy(*PERSON_KEY).agg(F.sum("effort").alias(metric))


def wl_requirements(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "DemaAnalWl", window)


def wl_detailed_design(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "DesignWl", window)


def wl_coding(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "CodingWl", window)


def wl_functional_test(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "FuncTestWl", window)


def wl_flow_test(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "FloTestWl", window)


def wl_auto_unit_test(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "AutoUnitTestWl", window)


def wl_auto_functional_test(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "AutoFuncTestWl", window)


def wl_auto_flow_test(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "AutoProTestWl", window)


def wl_defect_fix(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "ProModifiWl", window)


def wl_code_review(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "CodeRevWl", window)


def wl_architecture_design(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "OverDesWl", window)


def wl_test_design(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "TestDesWl", window)


def wl_program_design(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "ProgramDesWl", window)


def wl_test_support(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "CoordTestWl", window)


def wl_other_design(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "OtherOverDesWl", window)


def wl_project_management(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "ProManageWl", window)


def wl_other_management(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "OtherOverManageWl", window)


def wl_management_support(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "ManageSupWl", window)


def wl_research(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return workload_metric(spark, base_dir, "ResearchWl", window)


def union_all(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    """The two test-design rule sums stacked without merging: a key in both appears twice.

    Grouping by the rule as well gives the stack from one scan of the issues.
    """
    credits = credits_for(_issues(spark, base_dir), _status(spark, base_dir), window, rules=rules_for("TestDesWl"))
    return credits.groupBy("rule", *PERSON_KEY).agg(F.sum("effort").alias("TestDesWl")).drop("rule")


# --- intermediate stages of the report --------------------------------------------------


def person_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return index_of(_issues(spark, base_dir))


def project_type_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_index(index_of(_issues(spark, base_dir)), read_table(spark, base_dir, "projects"))


def role_attribution_join(spark: SparkSession, base_dir: str, role: str = "designer") -> DataFrame:
    return attribute_role(_issues(spark, base_dir), role)


def metric_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.metric_merge(_issues(spark, base_dir), _status(spark, base_dir), read_table(spark, base_dir, "projects"))


def fill_missing_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.filled_metric_merge(
        _issues(spark, base_dir), _status(spark, base_dir), read_table(spark, base_dir, "projects")
    )


def org_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.org_rollup(load_report_inputs(spark, base_dir))


def total_development(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.total_development(org_rollup(spark, base_dir))


def total_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.total_test(org_rollup(spark, base_dir))


def total_other(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.total_other(org_rollup(spark, base_dir))


def total_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.total_all(org_rollup(spark, base_dir))


def org_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.org_resolve(
        _issues(spark, base_dir), read_table(spark, base_dir, "roster"), read_table(spark, base_dir, "members")
    )


def employee_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.employee_numbers(_issues(spark, base_dir))


def effort_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.effort_sum(_issues(spark, base_dir))


def unresolved_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.unresolved_people(
        effort_credits(spark, base_dir), read_table(spark, base_dir, "roster"), read_table(spark, base_dir, "members")
    )


# --- lookups, statuses and periods ------------------------------------------------------


def leaver_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return leavers_of(read_table(spark, base_dir, "members"))


def roster_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_of(read_table(spark, base_dir, "roster"))


def status_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_statuses(_status(spark, base_dir))


def status_gate(spark: SparkSession, base_dir: str, phase: str = "design") -> DataFrame:
    return gate_of(_issues(spark, base_dir), _status(spark, base_dir), phase)


def status_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_of(_issues(spark, base_dir), _status(spark, base_dir))


def period_strict(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return period_filter(
        _issues(spark, base_dir), _status(spark, base_dir), "strict", "design", "designActualEndDate", "designEndDate", window
    )


def period_fallback(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return period_filter(
        _issues(spark, base_dir), _status(spark, base_dir), "fallback", "analysis", "actualfinishtime", "planFinishDate", window
    )


def period_swapped(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return period_filter(
        _issues(spark, base_dir),
        _status(spark, base_dir),
        "swapped",
        "analysis",
        "flowTestDesignActualFinishTime",
        "flowTestDesignPlanFinishTime",
        window,
    )


def period_either(spark: SparkSession, base_dir: str, window: Window = MONTH_WINDOW) -> DataFrame:
    return period_filter(
        _issues(spark, base_dir), _status(spark, base_dir), "either", None, "actualfinishtime", "planFinishDate", window
    )


# --- table operators --------------------------------------------------------------------


def filter_expr(spark: SparkSession, base_dir: str, condition: str = "issueType = '缺陷' AND projNo IS NOT NULL") -> DataFrame:
    """Issue rows for which ``condition`` holds (by default: defects with a project number)."""
    return relational.filter_expr(_issues(spark, base_dir), condition)


def department_allowlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return scopes.department_allowlist(_issues(spark, base_dir))


def scope_key_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return scopes.scope_key_projects(_issues(spark, base_dir), read_table(spark, base_dir, "projects"))


def scope_listed_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return scopes.scope_listed_projects(_issues(spark, base_dir), read_table(spark, base_dir, "projects"))


def group_count(spark: SparkSession, base_dir: str, columns=("projNo", "issueType")) -> DataFrame:
    return relational.group_count(_issues(spark, base_dir), *columns)


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.row_count(_issues(spark, base_dir))


def join_using(spark: SparkSession, base_dir: str, columns=("userNo",), how: str = "inner") -> DataFrame:
    """Staff list joined to the roster on staff number."""
    joined = relational.join_using(read_table(spark, base_dir, "members"), read_table(spark, base_dir, "roster"), columns, how)
    # Semi and anti joins have the staff list's columns only.
    return joined.select(*[c for c in ("userNo", "dept", "memberStatus", "dutyDept", "team", "version") if c in joined.columns])


def join_expr(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    """Issues range-joined to the accounting periods that contain their planned finish date."""
    periods = spark.createDataFrame(
        [(w.start, w.end) for w in accounting_periods(year)], "periodStart date, periodEnd date"
    )
    issues = _issues(spark, base_dir).selectExpr("issueId", f"{parse_date_sql(quote('planFinishDate'))} AS _plan")
    joined = relational.range_join(issues, F.col("_plan"), periods, "periodStart", "periodEnd")
    return joined.select("issueId", "periodStart", "periodEnd")


def sort_multi_key(spark: SparkSession, base_dir: str, columns=("dept", "team", "person")) -> DataFrame:
    """The monthly report with its position in the order of ``columns`` (NULLs first), then key."""
    report = _monthly_report(spark, base_dir)
    order = [F.col(c).asc_nulls_first() for c in columns]
    order += [F.col(c).asc_nulls_first() for c in ("version", "projName", "projNo", "appShortName") if c not in columns]
    return relational.with_position(report, order).select(*REPORT_COLUMNS, "position")


def sort_by_department_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly report of listed departments by release (newest first) and display order."""
    report = _monthly_report(spark, base_dir)
    ranks = read_table(spark, base_dir, "dept_order").select(
        F.col("dutyDept").alias("dept"), F.col("deptNo").try_cast("long").alias("_rank")
    )
    ranked = report.join(ranks, "dept", "inner")
    order = [
        F.col("version").desc_nulls_last(),
        F.col("_rank").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("person", "projName", "projNo", "appShortName")],
    ]
    return relational.with_position(ranked, order).select(*REPORT_COLUMNS, "position")


# --- cleaning and typing ----------------------------------------------------------------


def fill_missing_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issue export with NULL roles and dimensions replaced by '[]'."""
    return fill_missing_keys(_issues(spark, base_dir))


def normalize_date_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """issueId with the due date (trimmed) and the two flow-test dates rewritten as y/MM/dd text."""
    return _issues(spark, base_dir).selectExpr(
        "issueId",
        f"{normalize_date_text_sql('trim(dueDate)')} AS dueDate",
        f"{normalize_date_text_sql('flowTestActualEndTime')} AS flowTestActualEndTime",
        f"{normalize_date_text_sql('flowTestEndTime')} AS flowTestEndTime",
    )


def parse_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_dates_of(_issues(spark, base_dir))


def issues_typed_stage(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed issue table once and return it, read back."""
    return write_typed_stage(_issues(spark, base_dir), output or f"{run_dir(spark, 'typed-issues')}/issues")


def date_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_quality_profile(_issues(spark, base_dir))


def effort_text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.effort_text_quality(_issues(spark, base_dir))


def lookup_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.lookup_key_conflicts(
        read_table(spark, base_dir, "projects"),
        read_table(spark, base_dir, "roster"),
        read_table(spark, base_dir, "members"),
        _status(spark, base_dir),
    )


def uncredited_management_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.uncredited_management_tasks(_issues(spark, base_dir))


# --- sources, sinks and snapshots -------------------------------------------------------


def named_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Parquet file of the logical table 'issues' in ``base_dir``, stacked."""
    return scan_named(spark, "issues", {"issues": base_dir}, "parquet")


def issues_export_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Read every issue export file as one table, check each file for the 38 used columns, write it raw."""
    raw = scan_named(spark, "issues", {"issues": base_dir}, "parquet", required=REQUIRED_ISSUE_COLUMNS)
    target = output or f"{run_dir(spark, 'issues-ingest')}/issues"
    raw.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*[c for c in ISSUE_COLUMNS if c in raw.columns], *[c for c in raw.columns if c not in ISSUE_COLUMNS])


def csv_timestamped_sink(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = dt.datetime(2021, 7, 26, 8, 5), folder: str | None = None
) -> DataFrame:
    """Write the department order as CSV to a time-stamped path; return the path and rows read back."""
    target = folder or f"{run_dir(spark, 'timestamped')}/"
    return write_timestamped(read_table(spark, base_dir, "dept_order"), target, "dept", run_time)


def issues_latest_snapshot(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Merge the issue export into the stored table of current issues ``state`` and return that table."""
    table = current_issues(spark, state or run_dir(spark, "current-issues"))
    table.add(_issues(spark, base_dir))
    table.compact()
    return table.read()


def issue_state_history(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Merge the exported history into the stored table of issue states ``state`` and return all states."""
    table = state_table(spark, state or run_dir(spark, "issue-states"))
    table.add(as_states(read_table(spark, base_dir, "issue_history")))
    table.compact()
    return states_over_time(table.read())


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of an issue's status between exported snapshots, to audit late re-exports."""
    return history.status_transitions(read_table(spark, base_dir, "issue_history"))


def release_schedule_slippage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each release's projects finish their work phases."""
    return history.release_schedule_slippage(_issues(spark, base_dir))


def issues_latest_stream(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """The newest snapshot per issue, kept by a stream over the issue export files."""
    folder = state or run_dir(spark, "latest-stream")
    query = start_latest_snapshots(issue_stream(spark, base_dir), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    current_issues(spark, f"{folder}/table").compact()
    return read_latest_snapshots(spark, f"{folder}/table")
