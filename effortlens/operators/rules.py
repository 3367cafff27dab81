"""The 21 effort rules: which issue credits which effort to whom, and when.

A rule credits its effort column(s) to the person in its role when its predicate holds, the
role is not '0', and its period policy passes using the flags of its phase. One issue row
can meet several rules (for example detailed design, coding, functional and flow test of a
test task), each crediting a different role. Effort is credited whole.

Literals are the exact values of the source system: issue types, management-task classes,
automated-test classes and work types are Chinese text and compare exactly, so a trailing
blank makes another value.
"""

from __future__ import annotations

from dataclasses import dataclass

from effortlens.schema import METRICS

# issueType of an overall management task; its kind of work is in entireManageTaskClass.
MANAGEMENT_TASK = "整体管理任务"
# Any issueType containing this word ("test") is a test task.
TEST_WORD = "测试"

_MGMT = f"issueType = '{MANAGEMENT_TASK}'"
_TEST_TASK = f"issueType LIKE '%{TEST_WORD}%'"
_ANALYSIS = ("analysis", "fallback", "actualfinishtime", "planFinishDate")

# Management-task classes with a rule of their own; rule 17 credits every other class.
NAMED_MANAGEMENT_CLASSES = (
    "问题修改",
    "性能测试",
    "专项测试",
    "项目管理",
    "整体设计",
    "需求分析",
    "自动化测试",
    "代码复核",
    "配合测试",
    "测试设计",
)


@dataclass(frozen=True)
class EffortRule:
    """One row of the rule table."""

    rule_id: str
    metric: str
    predicate: str  # Spark SQL condition over issue columns
    role: str
    effort: tuple[str, ...]  # summed with a NULL part as 0 when there are several
    phase: str | None  # whose done/open flags the policy reads; None for 'either'
    policy: str
    actual: str
    plan: str


def _mgmt(condition: str) -> str:
    return f"{_MGMT} AND {condition}"


RULES: tuple[EffortRule, ...] = (
    EffortRule("1a", "DemaAnalWl", "issueType = '需求项'", "designer", ("fpd",),
               "analysis", "fallback", "actualfinishtime", "dueDate"),
    EffortRule("1b", "DemaAnalWl", _mgmt("entireManageTaskClass = '需求分析'"), "personInCharge", ("fpd",),
               None, "either", "actualfinishtime", "planFinishDate"),
    EffortRule("2", "DesignWl", _TEST_TASK, "designer", ("designFpd",),
               "design", "strict", "designActualEndDate", "designEndDate"),
    EffortRule("3", "CodingWl", _TEST_TASK, "programer", ("programFpd", "InterFunctionFpd"),
               "coding", "strict", "programActualEndDate", "programEndDate"),
    EffortRule("4", "FuncTestWl", _TEST_TASK, "tester", ("testFpd",),
               "funcTest", "strict", "testActualEndDate", "testEndDate"),
    EffortRule("5", "FloTestWl", f"({_TEST_TASK} OR issueType = '业务场景任务')", "flowTester", ("flowTestFpd",),
               "flowTest", "strict", "flowTestActualEndTime", "flowTestEndTime"),
    EffortRule("6", "AutoUnitTestWl", _mgmt("entireManageTaskClass = '自动化测试' AND AutoTestClass = '单元测试'"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("7", "AutoFuncTestWl", _mgmt("entireManageTaskClass = '自动化测试' AND AutoTestClass = '功能测试'"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("8", "AutoProTestWl", _mgmt("entireManageTaskClass = '自动化测试' AND AutoTestClass = '流程测试'"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("9", "ProModifiWl", _mgmt("entireManageTaskClass = '问题修改'"), "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("10", "CodeRevWl", _mgmt("entireManageTaskClass = '代码复核'"), "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("11", "OverDesWl", _mgmt("entireManageTaskClass = '整体设计' AND workType = '总体设计'"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("12a", "TestDesWl", "issueType = '流程测试设计任务'", "personInCharge", ("flowTestDesignFpd",),
               "analysis", "swapped", "flowTestDesignActualFinishTime", "flowTestDesignPlanFinishTime"),
    EffortRule("12b", "TestDesWl", _mgmt("entireManageTaskClass = '测试设计'"), "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("13", "ProgramDesWl", _mgmt("entireManageTaskClass = '整体设计' AND workType = '程序设计'"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("14", "CoordTestWl", _mgmt("entireManageTaskClass IN ('配合测试', '性能测试', '专项测试')"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("15", "OtherOverDesWl",
               _mgmt("entireManageTaskClass = '整体设计' AND workType NOT IN ('程序设计', '总体设计', '测试设计')"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("16", "ProManageWl", _mgmt("entireManageTaskClass = '项目管理'"), "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("17", "OtherOverManageWl",
               _mgmt("entireManageTaskClass NOT IN (" + ", ".join(f"'{c}'" for c in NAMED_MANAGEMENT_CLASSES) + ")"),
               "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("18", "ManageSupWl", "issueType = '管理支持任务'", "personInCharge", ("fpd",), *_ANALYSIS),
    EffortRule("19", "ResearchWl", "issueType = '研究任务'", "personInCharge", ("fpd",), *_ANALYSIS),
)


def alike(rules: tuple[EffortRule, ...]) -> list[tuple[EffortRule, ...]]:
    """The rules in groups that differ only in their predicate and metric.

    No issue meets two rules of a group, as their predicates ask for different values of the same
    classifiers. So a group gives an issue at most one credit for each window.
    """
    groups: dict[tuple, list[EffortRule]] = {}
    for rule in rules:
        groups.setdefault((rule.role, rule.effort, rule.phase, rule.policy, rule.actual, rule.plan), []).append(rule)
    return [tuple(group) for group in groups.values()]


def rules_for(metric: str) -> tuple[EffortRule, ...]:
    """The rules that feed one metric (two for requirements and test design)."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return tuple(rule for rule in RULES if rule.metric == metric)
