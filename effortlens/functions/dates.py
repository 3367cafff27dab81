"""Expressions that read the date texts of the issue export.

Exports write dates as ``2021/07/05``, ``2021/7/5``, ``2021-07-05 18:30``, `` 2021/07/05 `` and
also junk such as ``TBD`` or ``2021/02/30``. Each reader gives Spark SQL text for a SQL expression, made
of built-in functions, so it stays inside whole-stage code generation. Building many of them as
SQL text is much cheaper than composing ``Column`` objects one call at a time.
"""

from __future__ import annotations

# A date: 4-digit year, 1- or 2-digit month and day, split by '-' or '/', nothing else. The
# backslash is doubled for SQL text; \\z, unlike $, does not match before a final line break.
YMD_TEXT = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\\z"
# Three digit groups split by '-' or '/', as the date-text normaliser accepts them.
THREE_GROUPS = r"^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)\\z"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parse_date_sql(text: str) -> str:
    """SQL for the calendar date of a date text, or NULL.

    The text is trimmed, '-' and '/' are read alike, and anything from the first blank on is
    cut off. The rest must be y/M/d with a 4-digit year and form a real date; anything else
    (``2021/02/30``, ``21/7/5``, ``20210705``, ``2021-07-05T08:00``, ``N/A``, empty) is NULL.
    """
    head = f"substring_index(trim({text}), ' ', 1)"
    # The pattern admits only y-M-d digits, so the cast cannot read anything looser; it
    # checks the calendar and gives NULL for days such as 2021-02-30.
    return f"CASE WHEN {head} RLIKE '{YMD_TEXT}' THEN try_cast(replace({head}, '/', '-') AS DATE) END"


def normalize_date_text_sql(text: str) -> str:
    """SQL rewriting a date text as zero-padded ``y/MM/dd`` without checking the calendar.

    A text with neither '-' nor '/' is returned unchanged (NULL stays NULL, ``TBD`` stays).
    Otherwise the text before the first blank must be three digit groups split by '-' or
    '/'; they are joined by '/' with month and day padded to two digits
    (``2021-7-5 10:00`` gives ``2021/07/05``, ``2021/02/30`` stays). Anything else is NULL.
    """
    head = f"substring_index({text}, ' ', 1)"

    def group(index: int) -> str:
        return f"regexp_extract({head}, '{THREE_GROUPS}', {index})"

    def padded(index: int) -> str:
        return f"CASE WHEN length({group(index)}) = 1 THEN concat('0', {group(index)}) ELSE {group(index)} END"

    rewritten = f"CASE WHEN {head} RLIKE '{THREE_GROUPS}' THEN concat_ws('/', {group(1)}, {padded(2)}, {padded(3)}) END"
    keep = f"{text} IS NULL OR NOT (contains({text}, '-') OR contains({text}, '/'))"
    return f"CASE WHEN {keep} THEN {text} ELSE {rewritten} END"
