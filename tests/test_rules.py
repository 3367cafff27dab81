"""One made-up issue for each management and support rule: who is credited, for what, and when not."""

from __future__ import annotations

import pytest

from effortlens.operators.credits import effort_credits, effort_credits_by_window
from effortlens.operators.periods import MONTH_WINDOW, accounting_periods
from effortlens.operators.rules import RULES, alike
from effortlens.schema import ISSUE_COLUMNS

TASK = "整体管理任务"
# (issueType, entireManageTaskClass, AutoTestClass, workType) and the rule that credits it.
CASES = [
    ((TASK, "自动化测试", "单元测试", None), ("6", "AutoUnitTestWl")),
    ((TASK, "自动化测试", "功能测试", None), ("7", "AutoFuncTestWl")),
    ((TASK, "自动化测试", "流程测试", None), ("8", "AutoProTestWl")),
    ((TASK, "自动化测试", None, None), None),
    ((TASK, "问题修改", None, None), ("9", "ProModifiWl")),
    ((TASK, "代码复核", None, None), ("10", "CodeRevWl")),
    ((TASK, "整体设计", None, "总体设计"), ("11", "OverDesWl")),
    ((TASK, "整体设计", None, "程序设计"), ("13", "ProgramDesWl")),
    ((TASK, "整体设计", None, "测试设计"), None),
    ((TASK, "整体设计", None, "接口设计"), ("15", "OtherOverDesWl")),
    ((TASK, "整体设计", None, None), None),
    ((TASK, "测试设计", None, None), ("12b", "TestDesWl")),
    ((TASK, "配合测试", None, None), ("14", "CoordTestWl")),
    ((TASK, "性能测试", None, None), ("14", "CoordTestWl")),
    ((TASK, "项目管理", None, None), ("16", "ProManageWl")),
    ((TASK, "培训", None, None), ("17", "OtherOverManageWl")),
    ((TASK, "代码复核 ", None, None), ("17", "OtherOverManageWl")),
    ((TASK, None, None, None), None),
    (("管理支持任务", None, None, None), ("18", "ManageSupWl")),
    (("研究任务", None, None, None), ("19", "ResearchWl")),
]
# Status, actual and planned finish, and whether July's period holds the issue.
DATES = [
    ("closed", "2021/07/01", "2021/01/01", True), ("closed", "2021/01/01", "2021/07/01", False), ("closed", None, "2021/07/01", True),
    ("closed", "TBD", "2021/07/01", False), ("open", "2021/07/01", "2021/01/01", False), ("open", None, "2021-7-25 10:00", True), ("new", "2021/07/01", "2021/07/01", False),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for case, ((kind, task, auto, work), _) in enumerate(CASES):
        for date, (status, actual, plan, _) in enumerate(DATES):
            fields = dict(issueId=100 * case + date, issueType=kind, entireManageTaskClass=task, AutoTestClass=auto, workType=work,
                          issueStatus=status, actualfinishtime=actual, planFinishDate=plan, personInCharge="A(000000001)", fpd="1.5")
            rows.append(tuple(fields.get(c) for c in ISSUE_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'issueId' else 'timestamp' if c == 'updated' else 'string'}" for c in ISSUE_COLUMNS)
    flags = "status string, analysisFlag string, designFlag string, codingFlag string, funcTestFlag string, flowTestFlag string"
    return spark.createDataFrame(rows, schema), spark.createDataFrame([("closed", *["是"] * 5), ("open", *["否"] * 5)], flags)


def test_each_class_has_its_rule(tables):
    expected = {(100 * c + d, *rule, 1.5) for c, (_, rule) in enumerate(CASES) for d, date in enumerate(DATES) if rule and date[3]}
    credits = effort_credits(*tables, MONTH_WINDOW)
    assert {(r.issueId, r.rule, r.metric, r.effort) for r in credits.collect()} == expected
    by_window = effort_credits_by_window(*tables, accounting_periods(2021)).filter("periodStart = '2021-06-26'")
    assert sorted(map(tuple, by_window.select(*credits.columns).collect())) == sorted(map(tuple, credits.collect()))


def test_no_issue_meets_two_alike_rules(tables):
    for group in alike(RULES):
        met = " + ".join(f"coalesce(cast({rule.predicate} AS int), 0)" for rule in group)
        assert tables[0].filter(f"{met} > 1").isEmpty()
