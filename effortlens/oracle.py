"""Reference SQL for DuckDB, stating what each job returns, to test the Spark jobs against.

The SQL reads the tables as views named issues, status_matrix, projects, roster, members and
dept_order. The effort rules are written out by hand, one SELECT per rule, in
``operators/effort_credits.sql``; the report's lookups and totals are in
``plans/workload_report.sql``. Jobs whose result is approximate, written to a location
chosen at run time, or defined only by a round trip have no entry.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

from effortlens.operators.periods import MONTH_WINDOW, WEEK_WINDOW, Window, accounting_periods, previous_period
from effortlens.plans import people
from effortlens.plans.history import PHASE_DATES, STATUS_TRANSITIONS_SQL
from effortlens.plans.issue_states import ISSUE_STATES_SQL
from effortlens.plans.summaries import WORKLOAD_REPORT_SUBTOTALS_SQL
from effortlens.schema import ISSUE_COLUMNS, METRICS

_DIMS = "dept, team, version, projName, projNo, appShortName"
_KEY = "person, " + _DIMS
_ROLES = ("handleUser", "designer", "programer", "tester", "flowTester", "personInCharge", "flowTestDesigner")
_REPORT = (
    "person, dept, team, version, projName, projNo, appShortName, projType, "
    + ", ".join(METRICS)
    + ", devWL, testWL, otherWL, sumAll"
)
_METRIC_OF = {
    "wl_requirements": "DemaAnalWl",
    "wl_detailed_design": "DesignWl",
    "wl_coding": "CodingWl",
    "wl_functional_test": "FuncTestWl",
    "wl_flow_test": "FloTestWl",
    "wl_auto_unit_test": "AutoUnitTestWl",
    "wl_auto_functional_test": "AutoFuncTestWl",
    "wl_auto_flow_test": "AutoProTestWl",
    "wl_defect_fix": "ProModifiWl",
    "wl_code_review": "CodeRevWl",
    "wl_architecture_design": "OverDesWl",
    "wl_test_design": "TestDesWl",
    "wl_program_design": "ProgramDesWl",
    "wl_test_support": "CoordTestWl",
    "wl_other_design": "OtherOverDesWl",
    "wl_project_management": "ProManageWl",
    "wl_other_management": "OtherOverManageWl",
    "wl_management_support": "ManageSupWl",
    "wl_research": "ResearchWl",
}
_KEY_PROJECTS = (
    "(SELECT * FROM issues WHERE projNo IN (SELECT projNo FROM projects WHERE contains(projType, '全行重点') "
    "OR contains(projType, '专业重点') OR contains(projType, 'IT架构转型')))"
)
_LISTED_PROJECTS = "(SELECT * FROM issues WHERE projNo IN (SELECT projNo FROM projects WHERE projType <> '否'))"


def _text(package: str, name: str) -> str:
    return files(package).joinpath(name).read_text(encoding="utf-8")


def credits_ctes(window: Window = MONTH_WINDOW, issue_source: str = "issues", text_dates: bool = False) -> str:
    """The common table expressions ending in effort_credits, for one window."""
    if text_dates:
        dates = _text("effortlens.operators", "text_dates.sql")
        lo, hi = (f"'{d.strftime('%Y/%m/%d')}'" for d in (window.start, window.end))
    else:
        dates = _text("effortlens.operators", "parsed_dates.sql")
        lo, hi = (f"DATE '{d.isoformat()}'" for d in (window.start, window.end))
    dates = Template(dates).substitute(issue_source=issue_source)
    credits = Template(_text("effortlens.operators", "effort_credits.sql")).substitute(lo=lo, hi=hi)
    return dates + ",\n" + credits


def report_ctes(window: Window = MONTH_WINDOW, issue_source: str = "issues", text_dates: bool = False) -> str:
    """The common table expressions ending in workload_report, for one window."""
    return credits_ctes(window, issue_source, text_dates) + ",\n" + _text("effortlens.plans", "workload_report.sql")


def _report(window: Window = MONTH_WINDOW, issue_source: str = "issues", text_dates: bool = False) -> str:
    return f"WITH {report_ctes(window, issue_source, text_dates)}\nSELECT {_REPORT} FROM workload_report"


def _credits(select: str, window: Window = MONTH_WINDOW) -> str:
    return f"WITH {credits_ctes(window)}\n{select}"


def _period_block(window: Window) -> str:
    return (
        f"SELECT DATE '{window.start.isoformat()}' AS periodStart, DATE '{window.end.isoformat()}' AS periodEnd, "
        f"{_REPORT} FROM ({_report(window)})"
    )


def _rule_hits_block(window: Window, rules: str) -> str:
    hits = _credits("SELECT rule, count(*) AS nCredits, sum(effort) AS effort FROM effort_credits GROUP BY rule", window)
    return (
        f"SELECT DATE '{window.start}' AS periodStart, DATE '{window.end}' AS periodEnd, t.rule, t.metric, "
        f"coalesce(h.nCredits, 0) AS nCredits, h.effort FROM (VALUES {rules}) AS t(rule, metric) LEFT JOIN ({hits}) AS h USING (rule)"
    )


def _restatement_block(window: Window) -> str:
    """Credits of the issue states at the period's close and of the final ones, each picked on its own."""
    newest = "QUALIFY row_number() OVER (PARTITION BY issueId ORDER BY updated DESC) = 1"
    known = f"FROM issue_history WHERE updated < DATE '{window.end}' + INTERVAL 1 DAY"
    at_close = credits_ctes(window, f"(SELECT * {known} {newest})")
    final = credits_ctes(window, f"(SELECT * FROM issue_history {newest})")
    return (
        f"SELECT DATE '{window.start}' AS periodStart, DATE '{window.end}' AS periodEnd, person, metric, sum(a) AS effortAtClose, "
        "sum(f) AS effortFinal, sum(f) - sum(a) AS change, sum(l) AS lateEffort FROM ("
        f"SELECT person, metric, coalesce(effort, 0) AS a, 0 AS f, 0 AS l FROM (WITH {at_close} SELECT * FROM effort_credits) "
        "UNION ALL SELECT person, metric, 0, coalesce(effort, 0), "
        f"CASE WHEN issueId IN (SELECT issueId {known}) THEN 0 ELSE coalesce(effort, 0) END "
        f"FROM (WITH {final} SELECT * FROM effort_credits)) GROUP BY person, metric"
    )


_PERSON_INDEX = (
    "person_index AS (SELECT DISTINCT person, dept, team, version, projName, projNo, appShortName FROM ("
    "SELECT unnest([" + ", ".join(f"coalesce({r}, '[]')" for r in _ROLES) + "]) AS person, "
    "coalesce(dept, '[]') AS dept, coalesce(team, '[]') AS team, coalesce(version, '[]') AS version, "
    "coalesce(projName, '[]') AS projName, coalesce(projNo, '[]') AS projNo, "
    "coalesce(appShortName, '[]') AS appShortName FROM issues))"
)
_PEOPLE = (
    "people AS (SELECT DISTINCT unnest([" + ", ".join(f"coalesce({r}, '[]')" for r in _ROLES) + "]) AS person FROM issues)"
)
_ORG = (
    "roster_pick AS (SELECT userNo, dutyDept, team FROM (SELECT userNo, dutyDept, team, row_number() OVER "
    "(PARTITION BY userNo ORDER BY dutyDept ASC NULLS LAST, team ASC NULLS LAST) AS rn FROM roster "
    "WHERE starts_with(version, '2020年9月份版本')) WHERE rn = 1), "
    "leaver_pick AS (SELECT userNo, min(dept) AS dept FROM members WHERE memberStatus = '离职' GROUP BY userNo)"
)
_METRIC_SUMS = ", ".join(f"sum(CASE WHEN metric = '{m}' THEN effort END) AS {m}" for m in METRICS)
_METRIC_MERGE = (
    f"metric_merge AS (SELECT i.person, i.dept, i.team, i.version, i.projName, i.projNo, i.appShortName, p.projType, "
    + ", ".join(f"m.{x}" for x in METRICS)
    + f" FROM person_index AS i LEFT JOIN (SELECT {_KEY}, {_METRIC_SUMS} FROM effort_credits GROUP BY {_KEY}) AS m "
    "USING (person, dept, team, version, projName, projNo, appShortName) "
    "LEFT JOIN (SELECT projNo, min(projType) AS projType FROM projects GROUP BY projNo) AS p ON i.projNo = p.projNo)"
)
_ORG_ROLLUP = (
    "org_rollup AS (SELECT m.person, coalesce(r.dutyDept, l.dept) AS dept, r.team AS team, m.version, m.projName, "
    "m.projNo, m.appShortName, m.projType, "
    + ", ".join(f"sum(coalesce(m.{x}, 0)) AS {x}" for x in METRICS)
    + " FROM metric_merge AS m LEFT JOIN roster_pick AS r ON substring(m.person, -10, 9) = r.userNo "
    "LEFT JOIN leaver_pick AS l ON substring(m.person, -10, 9) = l.userNo "
    "GROUP BY m.person, coalesce(r.dutyDept, l.dept), r.team, m.version, m.projName, m.projNo, m.appShortName, m.projType)"
)
_TOTALS = (
    "totals AS (SELECT *, CodingWl + AutoUnitTestWl + ProModifiWl + CodeRevWl + OverDesWl + ProgramDesWl + OtherOverDesWl "
    "+ CASE WHEN dept = '杭州产品部' THEN 0 ELSE DesignWl END AS devWL, "
    "FuncTestWl + FloTestWl + AutoFuncTestWl + AutoProTestWl + TestDesWl + CoordTestWl "
    "+ CASE WHEN dept = '杭州产品部' THEN DesignWl ELSE 0 END AS testWL, "
    "DemaAnalWl + ProManageWl + OtherOverManageWl + ManageSupWl + ResearchWl AS otherWL "
    "FROM org_rollup WHERE dept IS NOT NULL)"
)
_ROLLUP_CHAIN = f"WITH {credits_ctes()},\n{_PERSON_INDEX}, {_METRIC_MERGE}, {_ORG}, {_ORG_ROLLUP}, {_TOTALS}\n"
_REPORT_DIMS = "person, dept, team, version, projName, projNo, appShortName, projType"
_DATE_COLUMNS = (
    "actualfinishtime", "planFinishDate", "dueDate", "designActualEndDate", "designEndDate", "programActualEndDate",
    "programEndDate", "testActualEndDate", "testEndDate", "flowTestActualEndTime", "flowTestEndTime",
    "flowTestDesignActualFinishTime", "flowTestDesignPlanFinishTime",
)
_EFFORT_COLUMNS = ("fpd", "designFpd", "programFpd", "InterFunctionFpd", "testFpd", "flowTestFpd", "flowTestDesignFpd")


def _parsed(column: str) -> str:
    head = f"split_part(replace(trim({column}), '-', '/'), ' ', 1)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({head}, '%Y/%m/%d') AS DATE) END"
    )


def _normalized(column: str) -> str:
    head = f"split_part({column}, ' ', 1)"
    pattern = "'^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$'"

    def group(i: int) -> str:
        return f"regexp_extract({head}, {pattern}, {i})"

    def padded(i: int) -> str:
        return f"lpad({group(i)}, CAST(greatest(2, length({group(i)})) AS INTEGER), '0')"

    return (
        f"CASE WHEN {column} IS NULL OR NOT (contains({column}, '-') OR contains({column}, '/')) THEN {column} "
        f"WHEN regexp_full_match({head}, '[0-9]+[-/][0-9]+[-/][0-9]+') THEN {group(1)} || '/' || {padded(2)} || '/' || {padded(3)} END"
    )


def _period_policy(policy: str, phase: str, actual: str, plan: str, window: Window = MONTH_WINDOW) -> str:
    lo, hi = f"DATE '{window.start.isoformat()}'", f"DATE '{window.end.isoformat()}'"

    def inside(value: str) -> str:
        return f"coalesce({value} BETWEEN {lo} AND {hi}, false)"

    a, p = _parsed(actual), _parsed(plan)
    a_or_p = f"CASE WHEN {actual} IS NULL THEN {p} ELSE {a} END"
    flags = (
        f"LEFT JOIN (SELECT status, bool_or(coalesce(contains({phase}Flag, '是'), false)) AS done, "
        f"bool_or(coalesce(contains({phase}Flag, '否'), false)) AS open FROM status_matrix GROUP BY status) AS f "
        "ON i.issueStatus = f.status"
    )
    tests = {
        "strict": f"(coalesce(done, false) AND {inside(a)}) OR (coalesce(open, false) AND {inside(p)})",
        "fallback": f"(coalesce(done, false) AND {inside(a_or_p)}) OR (coalesce(open, false) AND {inside(p)})",
        "swapped": f"(coalesce(done, false) AND {inside(p)}) OR (coalesce(open, false) AND {inside(a_or_p)})",
        "either": f"{inside(a)} OR {inside(p)}",
    }
    return f"SELECT issueId, issueKey FROM issues AS i {flags} WHERE {tests[policy]}"


def _ordered(order: str, source: str) -> str:
    return f"SELECT {_REPORT}, row_number() OVER (ORDER BY {order}) AS position FROM ({source})"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL returning the same rows and columns as the job."""
    sql: dict[str, str] = {}
    monthly = _report(MONTH_WINDOW)
    sql["workload_report_monthly"] = monthly
    sql["workload_report_streaming"] = monthly
    sql["workload_report_weekly"] = _report(WEEK_WINDOW)
    sql["workload_report_key_projects"] = _report(MONTH_WINDOW, _KEY_PROJECTS)
    sql["workload_report_listed_projects"] = _report(MONTH_WINDOW, _LISTED_PROJECTS)
    sql["workload_report_text_dates"] = _report(MONTH_WINDOW, text_dates=True)
    sql["workload_report_all_periods"] = "\nUNION ALL\n".join(_period_block(w) for w in accounting_periods(2021))
    sql["effort_credits"] = _credits(f"SELECT issueId, rule, metric, person, {_DIMS}, effort FROM effort_credits")
    for name, metric in _METRIC_OF.items():
        sql[name] = _credits(
            f"SELECT {_KEY}, sum(effort) AS {metric} FROM effort_credits WHERE metric = '{metric}' GROUP BY {_KEY}"
        )
    sql["union_all"] = _credits(
        f"SELECT {_KEY}, sum(effort) AS TestDesWl FROM effort_credits WHERE rule = '12a' GROUP BY {_KEY} "
        f"UNION ALL SELECT {_KEY}, sum(effort) AS TestDesWl FROM effort_credits WHERE rule = '12b' GROUP BY {_KEY}"
    )
    rules = ", ".join(
        f"('{r}', '{m}')"
        for r, m in (
            ("1a", "DemaAnalWl"), ("1b", "DemaAnalWl"), ("2", "DesignWl"), ("3", "CodingWl"), ("4", "FuncTestWl"),
            ("5", "FloTestWl"), ("6", "AutoUnitTestWl"), ("7", "AutoFuncTestWl"), ("8", "AutoProTestWl"),
            ("9", "ProModifiWl"), ("10", "CodeRevWl"), ("11", "OverDesWl"), ("12a", "TestDesWl"),
            ("12b", "TestDesWl"), ("13", "ProgramDesWl"), ("14", "CoordTestWl"), ("15", "OtherOverDesWl"),
            ("16", "ProManageWl"), ("17", "OtherOverManageWl"), ("18", "ManageSupWl"), ("19", "ResearchWl"),
        )
    )
    sql["rule_hit_summary"] = _credits(
        f"SELECT t.rule, t.metric, coalesce(h.nCredits, 0) AS nCredits, coalesce(h.nPeople, 0) AS nPeople, h.effort "
        f"FROM (VALUES {rules}) AS t(rule, metric) LEFT JOIN (SELECT rule, count(*) AS nCredits, "
        "count(DISTINCT person) AS nPeople, sum(effort) AS effort FROM effort_credits GROUP BY rule) AS h USING (rule)"
    )
    sql["rule_hits_by_period"] = "\nUNION ALL\n".join(_rule_hits_block(w, rules) for w in accounting_periods(2021))
    sql["closed_period_restatement"] = "\nUNION ALL\n".join(_restatement_block(w) for w in accounting_periods(2021))
    sql["status_transitions"] = STATUS_TRANSITIONS_SQL
    year = accounting_periods(2021)
    snapshots = "(SELECT * REPLACE (issueId || ' ' || updated AS issueId) FROM issues)"
    sql["effort_leakage"] = Template(_text("effortlens.plans", "effort_leakage.sql")).substitute(
        credits=credits_ctes(Window(year[0].start, year[-1].end), snapshots), org=_ORG
    )
    exports = "(SELECT * FROM issues UNION ALL BY NAME SELECT * FROM issue_history)"
    sql["report_reconciliation"] = Template(_text("effortlens.plans", "report_reconciliation.sql")).substitute(
        monthly=_report(MONTH_WINDOW, exports),
        text_dates=_report(MONTH_WINDOW, exports, text_dates=True),
        text_credits=credits_ctes(MONTH_WINDOW, exports, text_dates=True),
    )
    sql["workload_report_subtotals"] = f"WITH reports AS ({sql['workload_report_all_periods']})\n{WORKLOAD_REPORT_SUBTOTALS_SQL}"
    content = [c for c in ISSUE_COLUMNS if c not in ("issueId", "updated")]
    sql["issue_state_history"] = ISSUE_STATES_SQL.format(columns=", ".join(content), packed=", ".join(f"{c} := {c}" for c in content))
    sql["concurrent_tasks"] = people.CONCURRENT_TASKS_SQL.format(actual=_parsed("actualfinishtime"), plan=_parsed("planFinishDate"))
    sql["application_key_people"] = people.APPLICATION_KEY_PEOPLE_SQL.format(credits=credits_ctes(Window(year[0].start, year[-1].end)))
    at_close = (
        f"(SELECT * FROM issue_history WHERE updated < DATE '{MONTH_WINDOW.end}' + INTERVAL 1 DAY "
        "QUALIFY row_number() OVER (PARTITION BY issueId ORDER BY updated DESC) = 1)"
    )
    sql["workload_report_as_of"] = _report(MONTH_WINDOW, at_close)
    sql["person_index"] = f"WITH {_PERSON_INDEX} SELECT {_KEY} FROM person_index"
    sql["project_type_enrich"] = (
        f"WITH {_PERSON_INDEX} SELECT i.person, i.dept, i.team, i.version, i.projName, i.projNo, i.appShortName, "
        "p.projType FROM person_index AS i LEFT JOIN (SELECT projNo, min(projType) AS projType FROM projects "
        "GROUP BY projNo) AS p ON i.projNo = p.projNo"
    )
    sql["metric_merge"] = f"WITH {credits_ctes()},\n{_PERSON_INDEX}, {_METRIC_MERGE}\nSELECT * FROM metric_merge"
    sql["fill_missing_measures"] = (
        f"WITH {credits_ctes()},\n{_PERSON_INDEX}, {_METRIC_MERGE}\nSELECT {_KEY}, projType, "
        + ", ".join(f"coalesce({m}, 0) AS {m}" for m in METRICS)
        + " FROM metric_merge"
    )
    sql["org_rollup"] = _ROLLUP_CHAIN + f"SELECT {_REPORT_DIMS}, {', '.join(METRICS)} FROM org_rollup"
    sql["total_development"] = _ROLLUP_CHAIN + f"SELECT {_REPORT_DIMS}, devWL FROM totals"
    sql["total_test"] = _ROLLUP_CHAIN + f"SELECT {_REPORT_DIMS}, testWL FROM totals"
    sql["total_other"] = _ROLLUP_CHAIN + f"SELECT {_REPORT_DIMS}, otherWL FROM totals"
    sql["total_all"] = (
        _ROLLUP_CHAIN + f"SELECT {_REPORT_DIMS}, devWL + testWL + otherWL AS sumAll FROM totals "
        "WHERE devWL + testWL + otherWL > 0"
    )
    sql["role_attribution_join"] = (
        "SELECT issueId, coalesce(designer, '[]') AS person, "
        + ", ".join(f"coalesce({d}, '[]') AS {d}" for d in _DIMS.split(", "))
        + " FROM issues"
    )
    sql["employee_number"] = f"WITH {_PEOPLE} SELECT person, substring(person, -10, 9) AS empNo FROM people"
    sql["org_resolve"] = (
        f"WITH {_PEOPLE}, {_ORG} SELECT p.person, substring(p.person, -10, 9) AS empNo, "
        "coalesce(r.dutyDept, l.dept) AS dept, r.team AS team FROM people AS p "
        "LEFT JOIN roster_pick AS r ON substring(p.person, -10, 9) = r.userNo "
        "LEFT JOIN leaver_pick AS l ON substring(p.person, -10, 9) = l.userNo"
    )
    sql["staff_number_repair"] = people.STAFF_NUMBER_REPAIR_SQL.format(org_resolve=sql["org_resolve"])
    sql["unresolved_people"] = (
        f"WITH {credits_ctes()},\n{_ORG}\nSELECT c.person, substring(c.person, -10, 9) AS empNo, "
        "coalesce(sum(c.effort), 0) AS lostEffort FROM effort_credits AS c "
        "LEFT JOIN roster_pick AS r ON substring(c.person, -10, 9) = r.userNo "
        "LEFT JOIN leaver_pick AS l ON substring(c.person, -10, 9) = l.userNo "
        "WHERE coalesce(r.dutyDept, l.dept) IS NULL GROUP BY c.person"
    )
    sql["effort_sum"] = (
        "SELECT coalesce(personInCharge, '[]') AS person, "
        + ", ".join(f"coalesce({d}, '[]') AS {d}" for d in _DIMS.split(", "))
        + ", sum(TRY_CAST(trim(fpd) AS DOUBLE)) AS effort FROM issues GROUP BY ALL"
    )
    sql["department_workload_summary"] = (
        f"SELECT dept, team, count(DISTINCT person) AS nPeople, sum(devWL) AS devWL, sum(testWL) AS testWL, "
        f"sum(otherWL) AS otherWL, sum(sumAll) AS sumAll FROM ({monthly}) GROUP BY dept, team"
    )
    sql["project_workload_summary"] = (
        f"SELECT projNo, projName, version, projType, count(DISTINCT person) AS nPeople, sum(devWL) AS devWL, "
        f"sum(testWL) AS testWL, sum(otherWL) AS otherWL, sum(sumAll) AS sumAll FROM ({monthly}) "
        "GROUP BY projNo, projName, version, projType"
    )
    sql["person_workload_totals"] = (
        "SELECT person, dept, team, count(DISTINCT projNo) AS nProjects, "
        + ", ".join(f"sum({m}) AS {m}" for m in METRICS + ("devWL", "testWL", "otherWL", "sumAll"))
        + f" FROM ({monthly}) GROUP BY person, dept, team"
    )
    previous = previous_period(MONTH_WINDOW)
    sql["workload_period_over_period"] = (
        f"SELECT person, version, projName, projNo, appShortName, coalesce(p.sumAll, 0) AS sumAllPrev, "
        f"coalesce(c.sumAll, 0) AS sumAllCur, coalesce(c.sumAll, 0) - coalesce(p.sumAll, 0) AS change "
        f"FROM ({_report(previous)}) AS p FULL OUTER JOIN ({monthly}) AS c "
        "USING (person, version, projName, projNo, appShortName)"
    )
    sql["sort_multi_key"] = _ordered(
        "dept ASC NULLS FIRST, team ASC NULLS FIRST, person ASC NULLS FIRST, version, projName, projNo, appShortName",
        monthly,
    )
    sql["sort_by_department_rank"] = (
        f"SELECT {_REPORT}, row_number() OVER (ORDER BY version DESC, TRY_CAST(o.deptNo AS BIGINT), person, projName, "
        f"projNo, appShortName) AS position FROM ({monthly}) AS r JOIN dept_order AS o ON r.dept = o.dutyDept"
    )
    # Table operators.
    sql["group_count"] = "SELECT projNo, issueType, count(*) AS count FROM issues GROUP BY projNo, issueType"
    sql["row_count"] = "SELECT count(*) AS count FROM issues"
    sql["filter_expr"] = "SELECT * FROM issues WHERE issueType = '缺陷' AND projNo IS NOT NULL"
    departments = ", ".join(
        f"'{d}'"
        for d in (
            "杭州开发一部", "杭州开发二部", "杭州开发三部", "杭州开发四部", "杭州技术部", "云计算实验室",
            "上海开发一部", "上海开发二部", "上海开发三部", "上海开发四部", "广州开发一部", "广州开发二部",
            "广州开发三部", "广州开发四部", "海外支持部", "珠海开发一部", "珠海开发二部", "珠海开发三部",
            "系统一部", "系统二部", "北京开发一部", "北京开发二部", "北京开发三部", "北京开发四部", "北京开发五部",
        )
    )
    sql["department_allowlist"] = f"SELECT * FROM issues WHERE dept IN ({departments})"
    sql["leaver_lookup"] = "SELECT userNo, dept FROM members WHERE memberStatus = '离职'"
    sql["roster_snapshot"] = "SELECT userNo, dutyDept, team FROM roster WHERE starts_with(version, '2020年9月份版本')"
    phases = ("analysis", "design", "coding", "funcTest", "flowTest")
    sql["status_classify"] = (
        "SELECT status, "
        + ", ".join(
            f"bool_or(coalesce(contains({p}Flag, '是'), false)) AS {p}Done, "
            f"bool_or(coalesce(contains({p}Flag, '否'), false)) AS {p}Open"
            for p in phases
        )
        + " FROM status_matrix GROUP BY status"
    )
    sql["status_gate"] = (
        "SELECT issueId, issueKey, issueStatus FROM issues WHERE issueStatus IN (SELECT status FROM status_matrix "
        "GROUP BY status HAVING bool_or(coalesce(contains(designFlag, '是'), false)) "
        "OR bool_or(coalesce(contains(designFlag, '否'), false)))"
    )
    sql["status_coverage"] = (
        "SELECT issueStatus AS status, count(*) AS nRows, coalesce(issueStatus IN (SELECT status FROM status_matrix), false) "
        "AS listed FROM issues GROUP BY issueStatus"
    )
    sql["period_strict"] = _period_policy("strict", "design", "designActualEndDate", "designEndDate")
    sql["period_fallback"] = _period_policy("fallback", "analysis", "actualfinishtime", "planFinishDate")
    sql["period_swapped"] = _period_policy(
        "swapped", "analysis", "flowTestDesignActualFinishTime", "flowTestDesignPlanFinishTime"
    )
    sql["period_either"] = _period_policy("either", "analysis", "actualfinishtime", "planFinishDate")
    sql["normalize_date_text"] = (
        f"SELECT issueId, {_normalized('trim(dueDate)')} AS dueDate, "
        f"{_normalized('flowTestActualEndTime')} AS flowTestActualEndTime, "
        f"{_normalized('flowTestEndTime')} AS flowTestEndTime FROM issues"
    )
    sql["parse_date_columns"] = (
        "SELECT issueId, " + ", ".join(f"{_parsed(c)} AS {c}" for c in _DATE_COLUMNS) + " FROM issues"
    )
    keyed = _ROLES + tuple(_DIMS.split(", "))
    sql["fill_missing_keys"] = (
        "SELECT * REPLACE (" + ", ".join(f"coalesce({c}, '[]') AS {c}" for c in keyed) + ") FROM issues"
    )
    typed = [f"coalesce({c}, '[]') AS {c}" for c in keyed]
    typed += [f"{_parsed(c)} AS {c}" for c in _DATE_COLUMNS]
    typed += [f"TRY_CAST(trim({c}) AS DOUBLE) AS {c}" for c in _EFFORT_COLUMNS]
    sql["issues_typed_stage"] = f"SELECT * REPLACE ({', '.join(typed)}) FROM issues"
    latest = "SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY issueId ORDER BY updated DESC) = 1"
    sql["issues_latest_snapshot"] = latest
    sql["release_schedule_slippage"] = (
        "SELECT version, projNo, phase, count(*) AS nPlanned, count(actual) AS nFinished, count(*) FILTER (actual > plan) AS nLate, "
        "avg(actual - plan) AS avgDaysLate FROM ("
        + " UNION ALL ".join(
            f"SELECT coalesce(version, '[]') AS version, coalesce(projNo, '[]') AS projNo, '{phase}' AS phase, "
            f"{_parsed(actual)} AS actual, {_parsed(plan)} AS plan FROM ({latest})"
            for phase, actual, plan in PHASE_DATES
        )
        + ") WHERE plan IS NOT NULL GROUP BY version, projNo, phase"
    )
    sql["issues_latest_stream"] = latest
    sql["named_table_scan"] = "SELECT * FROM issues"
    sql["issues_export_ingest"] = "SELECT * FROM issues"
    sql["uncredited_management_tasks"] = (
        "SELECT issueId, issueKey, entireManageTaskClass, AutoTestClass, workType, personInCharge, fpd FROM issues "
        "WHERE issueType = '整体管理任务' AND (entireManageTaskClass IS NULL "
        "OR (entireManageTaskClass = '整体设计' AND (workType IS NULL OR workType = '测试设计')) "
        "OR (entireManageTaskClass = '自动化测试' AND (AutoTestClass IS NULL "
        "OR AutoTestClass NOT IN ('单元测试', '功能测试', '流程测试'))))"
    )
    sql["lookup_key_conflicts"] = " UNION ALL ".join(
        f"SELECT '{name}' AS lookup, {key} AS key, count(*) AS nRows, count(DISTINCT ({values})) AS nValues "
        f"FROM {source} GROUP BY {key} HAVING count(DISTINCT ({values})) >= 2"
        for name, key, values, source in (
            ("projects", "projNo", "projName, projType", "projects"),
            ("roster", "userNo", "dutyDept, team", "(SELECT * FROM roster WHERE starts_with(version, '2020年9月份版本'))"),
            ("members", "userNo", "dept, memberStatus", "members"),
            ("status_matrix", "status", "analysisFlag, designFlag, codingFlag, funcTestFlag, flowTestFlag", "status_matrix"),
        )
    )
    sql["date_quality_profile"] = " UNION ALL ".join(
        f"SELECT '{c}' AS column, count(*) AS nRows, count(*) - count({c}) AS nNull, count({_parsed(c)}) AS nValid, "
        f"count({c}) - count({_parsed(c)}) AS nInvalid FROM issues"
        for c in _DATE_COLUMNS
    )
    sql["effort_text_quality"] = " UNION ALL ".join(
        f"SELECT '{c}' AS column, count(*) AS nRows, count(*) - count({c}) AS nNull, "
        f"count(TRY_CAST(trim({c}) AS DOUBLE)) AS nNumeric, count({c}) - count(TRY_CAST(trim({c}) AS DOUBLE)) AS nJunk, "
        f"sum(CASE WHEN isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END) AS total "
        "FROM issues"
        for c in _EFFORT_COLUMNS
    )
    sql["join_using"] = (
        "SELECT m.userNo, m.dept, m.memberStatus, r.dutyDept, r.team, r.version FROM members AS m "
        "JOIN roster AS r ON m.userNo = r.userNo"
    )
    periods = ", ".join(f"(DATE '{w.start.isoformat()}', DATE '{w.end.isoformat()}')" for w in accounting_periods(2021))
    sql["join_expr"] = (
        f"SELECT i.issueId, p.periodStart, p.periodEnd FROM issues AS i JOIN (VALUES {periods}) AS p(periodStart, periodEnd) "
        f"ON {_parsed('i.planFinishDate')} BETWEEN p.periodStart AND p.periodEnd"
    )
    sql["scope_key_projects"] = f"SELECT * FROM {_KEY_PROJECTS}"
    sql["scope_listed_projects"] = f"SELECT * FROM {_LISTED_PROJECTS}"
    return sql


__all__ = ["credits_ctes", "reference_sql", "report_ctes"]
