"""A typed copy of the issue export that later reports can read without re-parsing text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortlens.functions.dates import parse_date_sql, quote
from effortlens.functions.values import effort_value_sql
from effortlens.operators.cleaning import fill_missing_keys
from effortlens.schema import DATE_COLUMNS, EFFORT_COLUMNS


def parse_date_columns(issues: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """issueId and the date columns read as calendar dates (unreadable text is NULL)."""
    return issues.selectExpr("issueId", *[f"{parse_date_sql(quote(c))} AS {quote(c)}" for c in columns])


def typed_issues(issues: DataFrame) -> DataFrame:
    """The issue export with placeholders filled, dates as dates and effort as doubles.

    Column names and order are kept; identifiers, text and classifiers are unchanged.
    """
    filled = fill_missing_keys(issues)
    typed = {c: f"{parse_date_sql(quote(c))} AS {quote(c)}" for c in DATE_COLUMNS}
    typed.update({c: f"{effort_value_sql(quote(c))} AS {quote(c)}" for c in EFFORT_COLUMNS})
    return filled.selectExpr(*[typed.get(c, quote(c)) for c in filled.columns])


def write_typed_stage(issues: DataFrame, path: str) -> DataFrame:
    """Write ``typed_issues`` as Parquet to ``path`` (failing if it exists) and read it back."""
    typed_issues(issues).write.mode("errorifexists").parquet(path)
    return issues.sparkSession.read.parquet(path)
