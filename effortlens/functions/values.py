"""Expressions for effort numbers and person strings (SQL text and ``Column`` forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effortlens.functions.dates import quote
from effortlens.schema import NO_ASSIGNEE


def effort_value_sql(text: str) -> str:
    """SQL reading effort text as a double: trimmed, NULL when it is not a number.

    ``' 2 '`` is 2, ``'1e1'`` is 10 and ``'NaN'`` is NaN; ``'tbd'``, ``''``, ``'1,5'`` and
    ``'0.5人天'`` are NULL, and so are ``'2d'`` and ``'2f'``, which a plain cast reads as 2.
    ``try_cast`` keeps junk from failing the job under ANSI mode.
    """
    suffixed = r"[0-9.][dDfF]\\s*\\z"
    return f"CASE WHEN NOT {text} RLIKE '{suffixed}' THEN try_cast(trim({text}) AS DOUBLE) END"


def employee_number_sql(person: str) -> str:
    """SQL for the staff number inside a person display string such as ``Name(123456789)``.

    It is the 9 characters just before the last one; positions before the start of a short
    string are dropped, so ``'[]'`` gives ``'['``.
    """
    return f"substring({person}, -10, 9)"


def employee_number(column: str) -> Column:
    """Staff numbers of the person strings in ``column`` (see ``employee_number_sql``)."""
    return F.expr(employee_number_sql(quote(column)))


def is_assigned_sql(person: str) -> str:
    """SQL: true unless the role holds the no-assignee mark '0'."""
    return f"{person} != '{NO_ASSIGNEE}'"
