"""Restricting issues to a scope of projects or departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# projType words marking priority projects: bank-wide, business-line and architecture change.
KEY_PROJECT_MARKS = ("全行重点", "专业重点", "IT架构转型")
# projType value that excludes a listed project.
EXCLUDED_TYPE = "否"

# The 25 internal development departments, in five site groups.
INTERNAL_DEPARTMENTS = (
    "杭州开发一部",
    "杭州开发二部",
    "杭州开发三部",
    "杭州开发四部",
    "杭州技术部",
    "云计算实验室",
    "上海开发一部",
    "上海开发二部",
    "上海开发三部",
    "上海开发四部",
    "广州开发一部",
    "广州开发二部",
    "广州开发三部",
    "广州开发四部",
    "海外支持部",
    "珠海开发一部",
    "珠海开发二部",
    "珠海开发三部",
    "系统一部",
    "系统二部",
    "北京开发一部",
    "北京开发二部",
    "北京开发三部",
    "北京开发四部",
    "北京开发五部",
)


def _projects_semi_join(issues: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Issues whose projNo is among ``qualifying`` project numbers; rows never multiply."""
    numbers = qualifying.select("projNo").distinct()
    return issues.join(numbers, "projNo", "left_semi").select(*issues.columns)


def scope_key_projects(issues: DataFrame, projects: DataFrame, marks=KEY_PROJECT_MARKS) -> DataFrame:
    """Issues of projects with some listing whose projType contains one of ``marks``."""
    condition = None
    for mark in marks:
        hit = F.col("projType").contains(mark)
        condition = hit if condition is None else condition | hit
    return _projects_semi_join(issues, projects.filter(condition))


def scope_listed_projects(issues: DataFrame, projects: DataFrame, excluded: str = EXCLUDED_TYPE) -> DataFrame:
    """Issues of projects with some listing whose projType is not NULL and not ``excluded``."""
    return _projects_semi_join(issues, projects.filter(F.col("projType") != excluded))


def department_allowlist(df: DataFrame, departments=INTERNAL_DEPARTMENTS, column: str = "dept") -> DataFrame:
    """Rows whose department equals one of ``departments`` exactly; NULL is excluded."""
    return df.filter(F.col(column).isin(list(departments)))
