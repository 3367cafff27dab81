"""Data-quality views of the issue export and its lookups.

Each profile is one aggregation pass over the table (partial aggregates per task, one tiny
result), turned into one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.dates import parse_date_sql, quote
from effortlens.functions.values import effort_value_sql
from effortlens.operators.lookups import DEFAULT_RELEASE, roster_snapshot
from effortlens.operators.rules import MANAGEMENT_TASK
from effortlens.operators.status import PHASE_FLAGS
from effortlens.schema import DATE_COLUMNS, EFFORT_COLUMNS


def _stacked(aggregated: DataFrame, names, fields) -> DataFrame:
    """One row per name from a one-row aggregate with columns ``<field>_<index>``."""
    rows = ", ".join(
        f"'{name}', " + ", ".join(f"`{field}_{i}`" for field in fields) for i, name in enumerate(names)
    )
    return aggregated.selectExpr(f"stack({len(names)}, {rows}) AS (column, {', '.join(fields)})")


def date_quality_profile(issues: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Per date column: nRows, nNull, nValid (parses to a date), nInvalid (other non-NULL text)."""
    aggregates = [F.count(F.lit(1)).alias("nRows")]
    for i, name in enumerate(columns):
        aggregates.append(F.expr(f"count_if({quote(name)} IS NULL) AS nNull_{i}"))
        aggregates.append(F.expr(f"count({parse_date_sql(quote(name))}) AS nValid_{i}"))
    aggregated = issues.agg(*aggregates)
    aggregated = aggregated.selectExpr(
        "*",
        *[f"nRows AS nRows_{i}" for i in range(len(columns))],
        *[f"nRows - nNull_{i} - nValid_{i} AS nInvalid_{i}" for i in range(len(columns))],
    )
    return _stacked(aggregated, columns, ("nRows", "nNull", "nValid", "nInvalid"))


def effort_text_quality(issues: DataFrame, columns=EFFORT_COLUMNS) -> DataFrame:
    """Per effort column: nRows, nNull, nNumeric, nJunk and total (sum of numbers other than NaN)."""
    aggregates = [F.count(F.lit(1)).alias("nRows")]
    for i, name in enumerate(columns):
        number = effort_value_sql(quote(name))
        aggregates.append(F.expr(f"count_if({quote(name)} IS NULL) AS nNull_{i}"))
        aggregates.append(F.expr(f"count({number}) AS nNumeric_{i}"))
        aggregates.append(F.expr(f"sum(CASE WHEN isnan({number}) THEN NULL ELSE {number} END) AS total_{i}"))
    aggregated = issues.agg(*aggregates)
    aggregated = aggregated.selectExpr(
        "*",
        *[f"nRows AS nRows_{i}" for i in range(len(columns))],
        *[f"nRows - nNull_{i} - nNumeric_{i} AS nJunk_{i}" for i in range(len(columns))],
    )
    return _stacked(aggregated, columns, ("nRows", "nNull", "nNumeric", "nJunk", "total"))


def _conflicts(table: DataFrame, lookup: str, key: str, values) -> DataFrame:
    tuple_ = F.struct(*[F.col(v) for v in values])
    grouped = table.groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("nRows"), F.countDistinct(tuple_).alias("nValues")
    )
    return grouped.filter(F.col("nValues") >= 2).select(F.lit(lookup).alias("lookup"), "key", "nRows", "nValues")


def lookup_key_conflicts(
    projects: DataFrame, roster: DataFrame, members: DataFrame, status_matrix: DataFrame, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Lookup keys listed with at least two distinct value tuples (NULL equal to NULL).

    Such keys would multiply effort if joined as they are; the report takes one row per key.
    """
    parts = [
        _conflicts(projects, "projects", "projNo", ("projName", "projType")),
        _conflicts(roster_snapshot(roster, release), "roster", "userNo", ("dutyDept", "team")),
        _conflicts(members, "members", "userNo", ("dept", "memberStatus")),
        _conflicts(status_matrix, "status_matrix", "status", tuple(PHASE_FLAGS.values())),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Automated-test classes that have a rule of their own.
CREDITED_AUTO_TEST_CLASSES = ("单元测试", "功能测试", "流程测试")


def uncredited_management_tasks(issues: DataFrame) -> DataFrame:
    """Management tasks whose class combination matches no effort rule, whatever their dates.

    That is a NULL class; overall design (整体设计) with workType NULL or test design
    (测试设计); or automated test (自动化测试) with no or another automated-test class.
    """
    auto = ", ".join(f"'{c}'" for c in CREDITED_AUTO_TEST_CLASSES)
    condition = (
        f"issueType = '{MANAGEMENT_TASK}' AND ("
        "entireManageTaskClass IS NULL"
        " OR (entireManageTaskClass = '整体设计' AND (workType IS NULL OR workType = '测试设计'))"
        f" OR (entireManageTaskClass = '自动化测试' AND (AutoTestClass IS NULL OR AutoTestClass NOT IN ({auto}))))"
    )
    return issues.filter(condition).select(
        "issueId", "issueKey", "entireManageTaskClass", "AutoTestClass", "workType", "personInCharge", "fpd"
    )
