"""Accounting for effort: what keeps recorded effort out of the reports, and what the original job's faults added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.dates import quote
from effortlens.functions.values import effort_value_sql, employee_number, is_assigned_sql
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.operators.credits import effort_credits
from effortlens.operators.lookups import DEFAULT_RELEASE, leaver_lookup, placement_by_number, resolve_org, roster_snapshot
from effortlens.operators.periods import MONTH_WINDOW, PARSED_DATES, TEXT_DATES, StagedDates, Window, policy_test_sql
from effortlens.operators.rules import RULES, EffortRule
from effortlens.operators.status import done_column, open_column, with_status_flags
from effortlens.plans.as_shipped import TEST_DESIGN
from effortlens.schema import EFFORT_COLUMNS, PERSON_KEY, REPORT_KEY
from effortlens.sources.tables import ReportInputs


def _loss_sql(rule: EffortRule, window: Window, dates) -> str:
    """SQL: why ``rule`` gives an issue row no credit in ``window``, or NULL if it gives one."""
    unknown = "" if rule.phase is None else f"WHEN NOT ({done_column(rule.phase)} OR {open_column(rule.phase)}) THEN 'noStatus' "
    counted = policy_test_sql(rule.policy, rule.phase, rule.actual, rule.plan, window, dates)
    return f"CASE WHEN NOT {is_assigned_sql(quote(rule.role))} THEN 'unassigned' {unknown}WHEN NOT {counted} THEN 'notInPeriod' END"


def _cell_sql(column: str, window: Window, dates) -> str:
    """SQL: one effort cell with its number, the person it is meant for and why it earns no credit."""
    rules = [rule for rule in RULES if column in rule.effort]
    losses = " ".join(f"WHEN {rule.predicate} THEN {_loss_sql(rule, window, dates)}" for rule in rules)
    people = " ".join(f"WHEN {rule.predicate} THEN {quote(rule.role)}" for rule in rules)
    return (
        f"named_struct('effortColumn', '{column}', 'value', {effort_value_sql(quote(column))}, "
        f"'loss', CASE {losses} ELSE 'noRule' END, 'person', CASE {people} END)"
    )


def effort_leakage(
    issues: DataFrame, status_matrix: DataFrame, roster: DataFrame, members: DataFrame, window: Window, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Every number in the effort columns, counted and summed by what became of it in ``window``.

    outcome is the first that holds: ``noRule`` (no rule takes this effort from such an issue),
    ``unassigned`` (nobody holds the role), ``noStatus`` (the status says nothing of the phase),
    ``notInPeriod``, ``noDepartment`` (the report drops the person), else ``credited``. For
    adjoining periods, ``window`` runs from the first day of the first to the last day of the last.

    Cells are summed per person before people are looked up, so the lookup join sees few rows.
    Columns: effortColumn, outcome, nCells, effort (NaN counts as a cell and adds nothing).
    """
    staged = StagedDates(PARSED_DATES)
    flagged = with_status_flags(fill_missing_keys(issues), status_matrix)
    dated = staged.stage(flagged, {name: "true" for rule in RULES for name in (rule.actual, rule.plan)})
    cells = dated.selectExpr(f"inline(array({', '.join(_cell_sql(c, window, staged) for c in EFFORT_COLUMNS)}))")
    credited_to = F.when(F.col("loss").isNull(), F.col("person")).alias("person")
    per_person = cells.filter("value IS NOT NULL").groupBy("effortColumn", "loss", credited_to).agg(
        F.count(F.lit(1)).alias("nCells"), F.expr("sum(CASE WHEN isnan(value) THEN 0D ELSE value END) AS effort")
    )
    placed = resolve_org(per_person, placement_by_number(roster, members, release), employee_number("person"))
    outcome = F.expr("coalesce(loss, CASE WHEN _dept IS NULL THEN 'noDepartment' ELSE 'credited' END) AS outcome")
    return placed.groupBy("effortColumn", outcome).agg(F.sum("nCells").alias("nCells"), F.sum("effort").alias("effort"))


def _placement_pairs(roster: DataFrame, members: DataFrame, release: str) -> DataFrame:
    """Per staff number, how many pairs of a roster row and a leaver row name a department.

    Counted from the rows of each side, without forming the pairs; a side without rows stands
    for one row without a department. People whom no pair places are left out.
    """
    sides = roster_snapshot(roster, release).selectExpr("userNo", "dutyDept AS dept", "true AS placed").unionByName(
        leaver_lookup(members).selectExpr("userNo", "dept", "false AS placed")
    )
    counts = sides.groupBy("userNo").agg(
        F.expr("greatest(count_if(placed), 1) AS r"), F.expr("count_if(placed AND dept IS NOT NULL) AS rNamed"),
        F.expr("greatest(count_if(NOT placed), 1) AS l"), F.expr("count_if(NOT placed AND dept IS NOT NULL) AS lNamed"),
    )
    return counts.selectExpr("userNo", "r * l - (r - rNamed) * (l - lNamed) AS pairs").filter("pairs > 0")


def report_reconciliation(inputs: ReportInputs, window: Window = MONTH_WINDOW, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Per report key, the repaired report's effort and what each fault of the original job adds to it.

    The faults are added one after another: dates compared as text (``textDates``), other metrics
    doubled where both test-design rules credit a key (``doubledTestDesign``), and lookups joined
    as listed (``lookupFanOut``). ``monthly`` plus the three is ``asShipped``. A key stays if any of
    the reports has it; effort is 0 in a report without it.
    """
    parsed = effort_credits(inputs.issues, inputs.status_matrix, window).withColumn("_text", F.lit(False))
    as_text = effort_credits(inputs.issues, inputs.status_matrix, window, dates=TEXT_DATES).withColumn("_text", F.lit(True))
    summed = lambda condition, name: F.expr(f"coalesce(sum(CASE WHEN {condition} THEN effort END), 0D) AS {name}")
    per_issue_key = parsed.unionByName(as_text).groupBy(*PERSON_KEY).agg(
        summed("NOT _text", "repaired"),
        summed(f"_text AND metric = '{TEST_DESIGN}'", "design"),
        summed(f"_text AND metric != '{TEST_DESIGN}'", "other"),
        F.expr("CASE WHEN bool_or(_text AND rule = '12a') AND bool_or(_text AND rule = '12b') THEN 2 ELSE 1 END AS times"),
    )
    sums = per_issue_key.groupBy(*REPORT_KEY).agg(
        F.sum("repaired").alias("s0"), F.expr("sum(design + other) AS s1"), F.expr("sum(design + other * times) AS s2")
    )
    reported = sums.selectExpr(*REPORT_KEY, *[f"CASE WHEN {s} > 0 THEN {s} ELSE 0D END AS {s}" for s in ("s0", "s1", "s2")])
    reported = reported.filter("s0 > 0 OR s1 > 0 OR s2 > 0")

    types = inputs.projects.select("projNo", "projType").distinct().groupBy("projNo").agg(F.count(F.lit(1)).alias("types"))
    pairs = _placement_pairs(inputs.roster, inputs.members, release)
    placed = reported.join(pairs, employee_number("person") == pairs["userNo"]).join(types, "projNo", "left")
    shipped = placed.withColumn("s3", F.expr("s2 * coalesce(types * types, 1) * pairs"))
    return shipped.selectExpr(
        *REPORT_KEY, "s0 AS monthly", "s1 - s0 AS textDates", "s2 - s1 AS doubledTestDesign", "s3 - s2 AS lookupFanOut", "s3 AS asShipped"
    )
