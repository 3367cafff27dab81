"""Column names of the issue export, its lookups and the effort report.

All names are the data contract of the exports, so they keep their original spelling
(including ``programer``).
"""

from __future__ import annotations

# The issue's own organisational and product dimensions.
DIMENSIONS = ("dept", "team", "version", "projName", "projNo", "appShortName")

# People columns of an issue; a value of '0' means nobody is assigned.
ROLES = (
    "handleUser",
    "designer",
    "programer",
    "tester",
    "flowTester",
    "personInCharge",
    "flowTestDesigner",
)

CLASSIFIERS = ("issueType", "issueStatus", "entireManageTaskClass", "AutoTestClass", "workType")

# Effort in person-days, delivered as text.
EFFORT_COLUMNS = (
    "fpd",
    "designFpd",
    "programFpd",
    "InterFunctionFpd",
    "testFpd",
    "flowTestFpd",
    "flowTestDesignFpd",
)

# Actual and planned finish dates, delivered as text in several layouts.
DATE_COLUMNS = (
    "actualfinishtime",
    "planFinishDate",
    "dueDate",
    "designActualEndDate",
    "designEndDate",
    "programActualEndDate",
    "programEndDate",
    "testActualEndDate",
    "testEndDate",
    "flowTestActualEndTime",
    "flowTestEndTime",
    "flowTestDesignActualFinishTime",
    "flowTestDesignPlanFinishTime",
)

# Every column the effort report reads from the issue export (38).
REQUIRED_ISSUE_COLUMNS = DIMENSIONS + ROLES + CLASSIFIERS + EFFORT_COLUMNS + DATE_COLUMNS

# Full column order of the issue export.
ISSUE_COLUMNS = (
    ("issueId", "issueKey", "summary")
    + CLASSIFIERS
    + DIMENSIONS
    + ROLES
    + EFFORT_COLUMNS
    + DATE_COLUMNS
    + ("updated",)
)

# Placeholder that replaces a missing role or dimension so that equality joins match.
PLACEHOLDER = "[]"
# Role value meaning that nobody is assigned; such a role earns no credit.
NO_ASSIGNEE = "0"

# The 19 effort metrics in report column order.
METRICS = (
    "DemaAnalWl",
    "DesignWl",
    "CodingWl",
    "FuncTestWl",
    "FloTestWl",
    "AutoUnitTestWl",
    "AutoFuncTestWl",
    "AutoProTestWl",
    "ProModifiWl",
    "CodeRevWl",
    "OverDesWl",
    "TestDesWl",
    "ProgramDesWl",
    "CoordTestWl",
    "OtherOverDesWl",
    "ProManageWl",
    "OtherOverManageWl",
    "ManageSupWl",
    "ResearchWl",
)

TOTALS = ("devWL", "testWL", "otherWL", "sumAll")

# A person plus the issue's six dimensions: the grain of every metric.
PERSON_KEY = ("person",) + DIMENSIONS

# Report rows are keyed by person, release, project and application; dept, team and
# projType are looked up from the person and the project.
REPORT_KEY = ("person", "version", "projName", "projNo", "appShortName")
REPORT_DIMENSIONS = ("person", "dept", "team", "version", "projName", "projNo", "appShortName", "projType")
REPORT_COLUMNS = REPORT_DIMENSIONS + METRICS + TOTALS

# Lookup tables and the columns the report reads from them.
STATUS_MATRIX_COLUMNS = ("status", "analysisFlag", "designFlag", "codingFlag", "funcTestFlag", "flowTestFlag")
PROJECT_COLUMNS = ("projNo", "projName", "projType")
ROSTER_COLUMNS = ("userNo", "dutyDept", "team", "version")
MEMBER_COLUMNS = ("userNo", "dept", "memberStatus")
DEPT_ORDER_COLUMNS = ("dutyDept", "deptNo")
