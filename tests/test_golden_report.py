"""A hand-worked case: thirteen issues whose credits were worked out on paper.

People and departments here are made up for the test. A is on the roster in a development
department, B in the product department (whose detailed design counts as test work), C has
left, and D is in neither lookup, so D's effort is dropped from the report.
"""

from __future__ import annotations

import pytest

from effortlens.operators.periods import TEXT_DATES
from effortlens.plans.as_shipped import as_shipped_report
from effortlens.plans.report import workload_report
from effortlens.schema import ISSUE_COLUMNS
from effortlens.sources.tables import ReportInputs

A, B, C, D = "Ann(000000001)", "Bo(000000002)", "Cy(000000003)", "Di(000000004)"
TEST_TASK, MGMT = "功能测试任务", "整体管理任务"

GOLDEN = [
    dict(issueType=TEST_TASK, issueStatus="closed", designer=A, designFpd="2", designActualEndDate="2021/07/01",
         programer=A, programFpd="3", InterFunctionFpd="0.5", programActualEndDate="2021/07/25",
         tester=B, testFpd="1", testActualEndDate="2021/06/26"),
    dict(issueType=TEST_TASK, issueStatus="coding", designer=B, designFpd="4", designActualEndDate="2021/07/02",
         programer=A, programFpd="1", programEndDate="2021/07/10"),
    dict(issueType=TEST_TASK, issueStatus="closed", designer=A, designFpd="9", designEndDate="2021/07/01"),
    dict(issueType="业务场景任务", issueStatus="closed", flowTester=B, flowTestFpd="1.5",
         flowTestActualEndTime="2021-7-25 18:00"),
    dict(issueType="需求项", issueStatus="closed", designer=C, fpd="2", dueDate="2021-7-3"),
    dict(issueType=MGMT, issueStatus="unknown", entireManageTaskClass="需求分析", personInCharge=C, fpd="1",
         actualfinishtime="2021/08/01", planFinishDate="2021/07/01"),
    dict(issueType="流程测试设计任务", issueStatus="closed", personInCharge=B, flowTestDesigner=A,
         flowTestDesignFpd="2", flowTestDesignActualFinishTime="2021/08/01", flowTestDesignPlanFinishTime="2021/07/01"),
    dict(issueType=MGMT, issueStatus="open", entireManageTaskClass="测试设计", personInCharge=B, fpd="1",
         planFinishDate="2021/07/01"),
    dict(issueType="研究任务", issueStatus="closed", personInCharge=A, fpd="5", actualfinishtime="2021/7/5"),
    dict(issueType="管理支持任务", issueStatus="open", personInCharge=D, fpd="7", planFinishDate="2021/07/01"),
    dict(issueType="管理支持任务", issueStatus="open", personInCharge="0", fpd="7", planFinishDate="2021/07/01"),
    dict(issueType=MGMT, issueStatus="closed", entireManageTaskClass="整体设计", workType="测试设计",
         personInCharge=A, fpd="6", actualfinishtime="2021/07/01"),
    dict(issueType=MGMT, issueStatus="closed", entireManageTaskClass="代码复核", personInCharge=A, fpd="tbd",
         actualfinishtime="2021/07/01"),
]

SCHEMA = ", ".join(f"{c} {'bigint' if c == 'issueId' else 'timestamp' if c == 'updated' else 'string'}" for c in ISSUE_COLUMNS)


def golden_inputs(spark) -> ReportInputs:
    rows = []
    for number, fields in enumerate(GOLDEN, start=1):
        base = {c: None for c in ISSUE_COLUMNS}
        base.update(issueId=number, issueKey=f"G-{number}", dept="D", team="T", version="V", projName="Alpha",
                    projNo="P1", appShortName="APP")
        base.update(fields)
        rows.append(tuple(base[c] for c in ISSUE_COLUMNS))
    done, opened = "是", "否"
    statuses = spark.createDataFrame(
        [("closed", done, done, done, done, done), ("open", opened, opened, opened, opened, opened),
         ("coding", done, done, opened, opened, opened)],
        "status string, analysisFlag string, designFlag string, codingFlag string, funcTestFlag string, flowTestFlag string",
    )
    return ReportInputs(
        issues=spark.createDataFrame(rows, SCHEMA),
        status_matrix=statuses,
        projects=spark.createDataFrame([("P1", "Alpha", "全行重点")], "projNo string, projName string, projType string"),
        roster=spark.createDataFrame(
            [("000000001", "杭州开发一部", "T1", "2020年9月份版本"), ("000000002", "杭州产品部", "T2", "2020年9月份版本")],
            "userNo string, dutyDept string, team string, version string",
        ),
        members=spark.createDataFrame([("000000003", "上海开发一部", "离职")], "userNo string, dept string, memberStatus string"),
    )


def _by_person(report):
    return {row.person: row.asDict() for row in report.collect()}


def test_golden_report(spark):
    rows = _by_person(workload_report(golden_inputs(spark)))
    assert set(rows) == {A, B, C}
    a, b, c = rows[A], rows[B], rows[C]
    assert (a["DesignWl"], a["CodingWl"], a["ResearchWl"], a["CodeRevWl"]) == (2.0, 4.5, 5.0, 0.0)
    assert (a["devWL"], a["testWL"], a["otherWL"], a["sumAll"], a["team"]) == (6.5, 0.0, 5.0, 11.5, "T1")
    assert (b["DesignWl"], b["FuncTestWl"], b["FloTestWl"], b["TestDesWl"]) == (4.0, 1.0, 1.5, 3.0)
    assert (b["devWL"], b["testWL"], b["otherWL"], b["sumAll"], b["dept"]) == (0.0, 9.5, 0.0, 9.5, "杭州产品部")
    assert (c["DemaAnalWl"], c["sumAll"], c["dept"], c["team"]) == (3.0, 3.0, "上海开发一部", None)
    assert all(row["projType"] == "全行重点" for row in rows.values())


def test_golden_text_dates_lose_unpadded_dates(spark):
    rows = _by_person(workload_report(golden_inputs(spark), dates=TEXT_DATES))
    assert rows[A]["sumAll"] == 6.5 and rows[A]["ResearchWl"] == 0.0
    assert rows[B]["sumAll"] == 9.5
    assert rows[C]["sumAll"] == 3.0


def test_golden_as_shipped_doubles_test_design_keys(spark):
    rows = _by_person(as_shipped_report(golden_inputs(spark)))
    assert rows[A]["sumAll"] == 6.5
    assert rows[B]["sumAll"] == 16.0 and rows[B]["TestDesWl"] == 3.0 and rows[B]["DesignWl"] == 8.0
    assert rows[C]["sumAll"] == 3.0


@pytest.mark.parametrize("copies", [2, 3])
def test_repeated_rows_each_count(spark, copies):
    inputs = golden_inputs(spark)
    repeated = inputs.issues
    for _ in range(copies - 1):
        repeated = repeated.unionByName(inputs.issues)
    doubled = ReportInputs(repeated, inputs.status_matrix, inputs.projects, inputs.roster, inputs.members)
    once, many = _by_person(workload_report(inputs)), _by_person(workload_report(doubled))
    assert {p: r["sumAll"] * copies for p, r in once.items()} == {p: r["sumAll"] for p, r in many.items()}


def test_repeated_lookup_rows_change_nothing(spark):
    inputs = golden_inputs(spark)
    noisy = ReportInputs(
        inputs.issues,
        inputs.status_matrix.unionByName(inputs.status_matrix),
        inputs.projects.unionByName(inputs.projects),
        inputs.roster.unionByName(inputs.roster),
        inputs.members.unionByName(inputs.members),
    )
    assert _by_person(workload_report(noisy)) == _by_person(workload_report(inputs))


def test_project_listed_with_two_types_takes_the_smallest(spark):
    inputs = golden_inputs(spark)
    relisted = inputs.projects.unionByName(spark.createDataFrame([("P1", "Alpha", "一般")], inputs.projects.schema))
    rows = _by_person(workload_report(ReportInputs(inputs.issues, inputs.status_matrix, relisted, inputs.roster, inputs.members)))
    once = _by_person(workload_report(inputs))
    assert {r["projType"] for r in rows.values()} == {"一般"}
    assert {p: r["sumAll"] for p, r in rows.items()} == {p: r["sumAll"] for p, r in once.items()}
