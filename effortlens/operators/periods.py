"""Reporting windows and the four policies that decide whether an issue counts in one.

A policy looks at the status flags of one phase and at two date cells, the actual and the
planned finish:

=========  ==============================================================
strict     (done AND in(actual)) OR (open AND in(plan))
fallback   (done AND in(actual, else plan if actual is NULL)) OR (open AND in(plan))
swapped    (done AND in(plan)) OR (open AND in(actual, else plan if NULL))
either     in(actual) OR in(plan), whatever the status
=========  ==============================================================

The fallback takes the plan only when the actual cell is NULL, so an actual ``TBD`` never
falls back. A date that cannot be read is in no window. Policies are produced as Spark SQL
text so that a whole rule table becomes one expression parsed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.dates import normalize_date_text_sql, parse_date_sql, quote
from effortlens.operators.status import done_column, open_column, with_status_flags

POLICIES = ("strict", "fallback", "swapped", "either")


@dataclass(frozen=True)
class Window:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"window starts after it ends: {self.start} > {self.end}")


# The monthly accounting period the report is run for by default, and a week inside it.
MONTH_WINDOW = Window(dt.date(2021, 6, 26), dt.date(2021, 7, 25))
WEEK_WINDOW = Window(dt.date(2021, 7, 2), dt.date(2021, 7, 8))
# Accounting periods run from the 26th of one month to the 25th of the next.
PERIOD_START_DAY = 26


def accounting_period(end_year: int, end_month: int) -> Window:
    """The accounting period ending on the 25th of the given month."""
    start_year, start_month = (end_year, end_month - 1) if end_month > 1 else (end_year - 1, 12)
    return Window(
        dt.date(start_year, start_month, PERIOD_START_DAY), dt.date(end_year, end_month, PERIOD_START_DAY - 1)
    )


def accounting_periods(year: int) -> list[Window]:
    """The twelve accounting periods whose end falls in ``year``."""
    return [accounting_period(year, month) for month in range(1, 13)]


def previous_period(window: Window) -> Window:
    """The accounting period just before an accounting period ``window``."""
    return accounting_period(window.start.year, window.start.month)


def check_disjoint(windows: list[Window]) -> list[Window]:
    """Windows sorted by start; raises if any two overlap, as a date may then count twice."""
    ordered = sorted(windows, key=lambda w: w.start)
    for before, after in zip(ordered, ordered[1:]):
        if after.start <= before.end:
            raise ValueError(f"windows overlap: {before} and {after}")
    return ordered


class ParsedDates:
    """Date cells are read as calendar dates (see ``parse_date_sql``)."""

    same_for_all = True

    def value_sql(self, column: str) -> str:
        return parse_date_sql(quote(column))

    def bound_sql(self, day: dt.date) -> str:
        return f"DATE'{day.isoformat()}'"


class TextDates:
    """Date cells compared as text by code point, the way the original job compared them.

    The due date (trimmed) and the two flow-test dates are first rewritten by
    ``normalize_date_text_sql``; every other cell is taken raw and untrimmed. Bounds are
    written ``yyyy/MM/dd``, so ``2021/7/5`` and ``2021-07-05`` fall outside July and
    ``2021/06/3`` falls inside.
    """

    same_for_all = False
    NORMALIZED = ("dueDate", "flowTestActualEndTime", "flowTestEndTime")
    TRIMMED = ("dueDate",)

    def value_sql(self, column: str) -> str:
        text = quote(column)
        if column in self.TRIMMED:
            text = f"trim({text})"
        if column in self.NORMALIZED:
            return normalize_date_text_sql(text)
        return text

    def bound_sql(self, day: dt.date) -> str:
        return f"'{day.strftime('%Y/%m/%d')}'"


PARSED_DATES = ParsedDates()
TEXT_DATES = TextDates()


class StagedDates:
    """Reads date values that an earlier projection computed once per column.

    Every rule tests one or two of the thirteen date columns and several rules share them;
    reading each cell once keeps the generated code small and the parsing cheap.
    """

    def __init__(self, dates) -> None:
        self.dates = dates
        self.values: dict[str, str] = {}

    def stage(self, df: DataFrame, needed: dict[str, str]) -> DataFrame:
        """Add the read values of the date columns to ``df``.

        ``needed`` gives for each column the condition on which anything reads it; it stays NULL otherwise.
        Columns that are read alike are read by one function over an array, which keeps generated code small.
        """
        cells = {name: f"CASE WHEN {when} THEN {quote(name)} END" for name, when in needed.items()}
        if self.dates.same_for_all:
            self.values = {name: f"_dates[{place}]" for place, name in enumerate(needed)}
            return df.selectExpr("*", f"transform(array({', '.join(cells.values())}), _cell -> {self.dates.value_sql('_cell')}) AS _dates")
        self.values = {name: f"_date_{name}" for name in needed}
        return df.selectExpr("*", *[f"CASE WHEN {when} THEN {self.dates.value_sql(name)} END AS {self.values[name]}" for name, when in needed.items()])

    def value_sql(self, column: str) -> str:
        return self.values[column]

    def bound_sql(self, day: dt.date) -> str:
        return self.dates.bound_sql(day)


class StagedWindowIndexes:
    """Reads, per date column, the position of the window holding its date, staged once.

    With many windows the window lookup is a long CASE; staging it per column keeps each
    rule's expression short, so the generated code stays within the JVM's method size limit.
    """

    def __init__(self, staged: StagedDates, windows: list[Window]) -> None:
        self.staged = staged
        self.windows = windows

    @staticmethod
    def staged_name(column: str) -> str:
        return f"_window_{column}"

    def stage(self, df: DataFrame, columns) -> DataFrame:
        return df.selectExpr(
            "*",
            *[f"{window_index_sql(self.staged.value_sql(c), self.windows, self.staged)} AS {self.staged_name(c)}" for c in columns],
        )

    def value_sql(self, column: str) -> str:
        return self.staged_name(column)


def _within(value: str, window: Window, dates) -> str:
    return f"coalesce({value} BETWEEN {dates.bound_sql(window.start)} AND {dates.bound_sql(window.end)}, false)"


def _fallback_value(actual: str, plan: str, dates) -> str:
    """The actual date, or the planned one when the actual cell is NULL."""
    return f"CASE WHEN {quote(actual)} IS NULL THEN {dates.value_sql(plan)} ELSE {dates.value_sql(actual)} END"


def _tested_dates(policy: str, actual: str, plan: str, dates) -> tuple[str, str]:
    """The date tested when the phase is done and the one tested when it is open."""
    if policy == "strict":
        return dates.value_sql(actual), dates.value_sql(plan)
    if policy == "fallback":
        return _fallback_value(actual, plan, dates), dates.value_sql(plan)
    if policy == "swapped":
        return dates.value_sql(plan), _fallback_value(actual, plan, dates)
    raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")


def policy_test_sql(policy: str, phase: str | None, actual: str, plan: str, window: Window, dates=PARSED_DATES) -> str:
    """SQL boolean: the issue counts in ``window`` under ``policy`` for ``phase``.

    Expects the status flag columns added by ``with_status_flags``.
    """
    if policy == "either":
        return f"({_within(dates.value_sql(actual), window, dates)} OR {_within(dates.value_sql(plan), window, dates)})"
    done_date, open_date = _tested_dates(policy, actual, plan, dates)
    return (
        f"(({done_column(phase)} AND {_within(done_date, window, dates)}) OR "
        f"({open_column(phase)} AND {_within(open_date, window, dates)}))"
    )


def window_index_sql(value: str, windows: list[Window], dates=PARSED_DATES) -> str:
    """SQL: position of the window containing ``value`` among disjoint ``windows``, else NULL."""
    branches = " ".join(
        f"WHEN {value} BETWEEN {dates.bound_sql(w.start)} AND {dates.bound_sql(w.end)} THEN {position}"
        for position, w in enumerate(windows)
    )
    return f"CASE {branches} END"


def policy_windows_sql(policy: str, phase: str | None, actual: str, plan: str, indexes: StagedWindowIndexes) -> list[str]:
    """SQL for the (at most two) window positions an issue counts in; NULL for none.

    ``indexes`` reads each date column's window position. Each date lies in at most one of
    the disjoint windows, so a policy that tests two dates can place an issue in two
    windows; the caller drops the second one if it is the same.
    """
    if policy == "either":
        return [indexes.value_sql(actual), indexes.value_sql(plan)]
    done_window, open_window = _tested_dates(policy, actual, plan, indexes)
    return [
        f"CASE WHEN {done_column(phase)} THEN {done_window} END",
        f"CASE WHEN {open_column(phase)} THEN {open_window} END",
    ]


def period_filter(
    issues: DataFrame,
    status_matrix: DataFrame,
    policy: str,
    phase: str | None,
    actual: str,
    plan: str,
    window: Window = MONTH_WINDOW,
    dates=PARSED_DATES,
) -> DataFrame:
    """issueId and issueKey of every issue row (copies kept) that counts in ``window``."""
    source = issues if policy == "either" else with_status_flags(issues, status_matrix)
    return source.filter(F.expr(policy_test_sql(policy, phase, actual, plan, window, dates))).select(
        "issueId", "issueKey"
    )
