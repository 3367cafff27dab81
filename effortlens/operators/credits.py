"""Effort credits: the long table every effort metric and report is aggregated from.

One scan of the issues produces, per issue row, an array with one element per group of alike rules;
exploding it gives one credit row per (issue row, rule[, window]). The status matrix
is joined first as a broadcast of one row per status, so the scan is never shuffled before
the aggregation that follows. The rule table becomes one SQL expression, parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortlens.functions.dates import quote
from effortlens.functions.values import effort_value_sql, is_assigned_sql
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.operators.periods import (
    MONTH_WINDOW,
    PARSED_DATES,
    StagedDates,
    StagedWindowIndexes,
    Window,
    check_disjoint,
    policy_test_sql,
    policy_windows_sql,
)
from effortlens.operators.rules import RULES, EffortRule, alike
from effortlens.operators.status import with_status_flags
from effortlens.schema import DIMENSIONS, ROLES

CREDIT_COLUMNS = ("issueId", "rule", "metric", "person") + DIMENSIONS + ("effort",)


def _candidates(issues: DataFrame, rules: tuple[EffortRule, ...]) -> DataFrame:
    """Issues that may meet one of the rules. Most issues meet some rule, so only a selection of rules is worth a filter."""
    return issues if rules is RULES else issues.filter(" OR ".join(f"({rule.predicate})" for rule in rules))


def _met_column(number: int) -> str:
    """The staged column that names the rule of group ``number`` that an issue meets."""
    return f"_rule_{number}"


def _credit_sql(number: int, group: tuple[EffortRule, ...], window_position: str | None = None) -> str:
    """SQL for the credit of an issue that meets one of the rules of ``group``."""
    parts = [quote(name) for name in group[0].effort] + ["CAST(NULL AS STRING)"]
    fields = {"rule": _met_column(number), "person": quote(group[0].role), "part1": parts[0], "part2": parts[1]}
    if window_position is not None:
        fields = {"window": window_position} | fields
    return f"named_struct({', '.join(f"'{name}', {value}" for name, value in fields.items())})"


def _applies_sql(number: int, group: tuple[EffortRule, ...]) -> str:
    return f"{_met_column(number)} IS NOT NULL AND {is_assigned_sql(quote(group[0].role))}"


def _explode_met(prepared: DataFrame, entries: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL element of the per-row credit array, its fields as columns.

    A plain explode and NULL filter rather than a higher-order ``filter``: lambda functions
    run interpreted, while this stays inside whole-stage code generation.
    """
    keys = ["issueId", *[quote(d) for d in DIMENSIONS + carried]]
    exploded = prepared.selectExpr(*keys, f"explode({entries}) AS _credit").filter("_credit IS NOT NULL")
    # Metric and effort follow from the rule, and are worked out for credits only, not for every issue and rule.
    metric = " ".join(f"WHEN '{rule.rule_id}' THEN '{rule.metric}'" for rule in RULES)
    credits = exploded.selectExpr(*keys, "_credit.*", f"CASE _credit.rule {metric} END AS metric")
    part1, part2 = (effort_value_sql(name) for name in ("part1", "part2"))
    added = ", ".join(f"'{rule.rule_id}'" for rule in RULES if len(rule.effort) > 1)
    return credits.selectExpr("*", f"CASE WHEN rule IN ({added}) THEN coalesce({part1}, 0D) + coalesce({part2}, 0D) ELSE {part1} END AS effort")


def _tested_columns(rules: tuple[EffortRule, ...]) -> list[str]:
    return sorted({name for rule in rules for name in (rule.actual, rule.plan)})


def _prepared(issues: DataFrame, status_matrix: DataFrame, rules: tuple[EffortRule, ...], dates):
    """Issue rows with keys filled, status flags, the rules they meet and date values added.

    Returns the rows and the reader for their staged date values. Each step is staged in columns of its own:
    the JVM compiles only methods of moderate size, and one with all rules written out is not.
    """
    flagged = with_status_flags(fill_missing_keys(issues), status_matrix)
    groups = list(enumerate(alike(rules)))
    met = [
        f"CASE {' '.join(f"WHEN {rule.predicate} THEN '{rule.rule_id}'" for rule in group)} END AS {_met_column(number)}"
        for number, group in groups
    ]
    readers = {
        name: " OR ".join(f"{_met_column(n)} IS NOT NULL" for n, group in groups if name in (group[0].actual, group[0].plan))
        for name in _tested_columns(rules)
    }
    staged = StagedDates(dates)
    return staged.stage(flagged.selectExpr("*", *met), readers), staged


def effort_credits(
    issues: DataFrame,
    status_matrix: DataFrame,
    window: Window = MONTH_WINDOW,
    *,
    rules: tuple[EffortRule, ...] = RULES,
    dates=PARSED_DATES,
    with_people: bool = False,
) -> DataFrame:
    """One row per issue row (copies count) and rule it meets in ``window``.

    Columns: issueId, rule, metric, person (the role's text), the six dimensions and
    effort (double or NULL). NULL roles and dimensions read as '[]'; a role of '0' earns
    nothing. Grouping by metric, person and dimensions and summing effort gives the
    effort metrics. ``with_people`` adds a row without rule, metric and effort for every role of
    every issue, so one scan gives both the credits and the people they may go to.
    """
    prepared, staged = _prepared(issues if with_people else _candidates(issues, rules), status_matrix, rules, dates)
    entries = [
        f"CASE WHEN {_applies_sql(number, group)} AND "
        f"{policy_test_sql(group[0].policy, group[0].phase, group[0].actual, group[0].plan, window, staged)} "
        f"THEN {_credit_sql(number, group)} END"
        for number, group in enumerate(alike(rules))
    ]
    if with_people:
        none = "CAST(NULL AS STRING)"
        entries += [f"named_struct('rule', {none}, 'person', {quote(r)}, 'part1', {none}, 'part2', {none})" for r in ROLES]
    return _explode_met(prepared, f"array({', '.join(entries)})").select(*CREDIT_COLUMNS)


def effort_credits_by_window(
    issues: DataFrame,
    status_matrix: DataFrame,
    windows: list[Window],
    *,
    rules: tuple[EffortRule, ...] = RULES,
    dates=PARSED_DATES,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Credits for several disjoint windows in one pass over the issues.

    Each tested date lies in at most one window, so a rule places an issue row in at most
    two windows (one per tested date); if both are the same, there is one credit. Columns:
    periodStart, periodEnd, then those of ``effort_credits``. For every single window the
    rows equal ``effort_credits`` for that window. Issue columns named in ``carried`` follow.
    """
    ordered = check_disjoint(list(windows))
    prepared, staged = _prepared(_candidates(issues, rules), status_matrix, rules, dates)
    indexes = StagedWindowIndexes(staged, ordered)
    prepared = indexes.stage(prepared, _tested_columns(rules))
    entries = []
    for number, group in enumerate(alike(rules)):
        first, second = policy_windows_sql(group[0].policy, group[0].phase, group[0].actual, group[0].plan, indexes)
        another = f"({second}) IS NOT NULL AND NOT ({second}) <=> ({first})"
        for position, condition in ((first, f"({first}) IS NOT NULL"), (second, another)):
            entries.append(f"CASE WHEN {_applies_sql(number, group)} AND {condition} THEN {_credit_sql(number, group, position)} END")
    exploded = _explode_met(prepared, f"array({', '.join(entries)})", carried)
    starts = ", ".join(f"DATE'{w.start.isoformat()}'" for w in ordered)
    ends = ", ".join(f"DATE'{w.end.isoformat()}'" for w in ordered)
    return exploded.selectExpr(
        f"element_at(array({starts}), window + 1) AS periodStart",
        f"element_at(array({ends}), window + 1) AS periodEnd",
        *CREDIT_COLUMNS,
        *carried,
    )
