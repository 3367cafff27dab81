-- The effort report in DuckDB SQL, from the effort_credits expression of
-- operators/effort_credits.sql: the reference the Spark report is tested against. A list of
-- common table expressions to follow that one: roster_pick, leaver_pick, project_pick,
-- report_sums, report_rows and workload_report.
roster_pick AS (
    SELECT userNo, dutyDept, team
    FROM (
        SELECT userNo, dutyDept, team,
            row_number() OVER (PARTITION BY userNo ORDER BY dutyDept ASC NULLS LAST, team ASC NULLS LAST) AS rn
        FROM roster
        WHERE starts_with(version, '2020年9月份版本')
    )
    WHERE rn = 1
),
leaver_pick AS (
    SELECT userNo, min(dept) AS dept FROM members WHERE memberStatus = '离职' GROUP BY userNo
),
project_pick AS (
    SELECT projNo, min(projType) AS projType FROM projects GROUP BY projNo
),
report_sums AS (
    SELECT person, version, projName, projNo, appShortName,
        coalesce(sum(CASE WHEN metric = 'DemaAnalWl' THEN effort END), 0) AS DemaAnalWl,
        coalesce(sum(CASE WHEN metric = 'DesignWl' THEN effort END), 0) AS DesignWl,
        coalesce(sum(CASE WHEN metric = 'CodingWl' THEN effort END), 0) AS CodingWl,
        coalesce(sum(CASE WHEN metric = 'FuncTestWl' THEN effort END), 0) AS FuncTestWl,
        coalesce(sum(CASE WHEN metric = 'FloTestWl' THEN effort END), 0) AS FloTestWl,
        coalesce(sum(CASE WHEN metric = 'AutoUnitTestWl' THEN effort END), 0) AS AutoUnitTestWl,
        coalesce(sum(CASE WHEN metric = 'AutoFuncTestWl' THEN effort END), 0) AS AutoFuncTestWl,
        coalesce(sum(CASE WHEN metric = 'AutoProTestWl' THEN effort END), 0) AS AutoProTestWl,
        coalesce(sum(CASE WHEN metric = 'ProModifiWl' THEN effort END), 0) AS ProModifiWl,
        coalesce(sum(CASE WHEN metric = 'CodeRevWl' THEN effort END), 0) AS CodeRevWl,
        coalesce(sum(CASE WHEN metric = 'OverDesWl' THEN effort END), 0) AS OverDesWl,
        coalesce(sum(CASE WHEN metric = 'TestDesWl' THEN effort END), 0) AS TestDesWl,
        coalesce(sum(CASE WHEN metric = 'ProgramDesWl' THEN effort END), 0) AS ProgramDesWl,
        coalesce(sum(CASE WHEN metric = 'CoordTestWl' THEN effort END), 0) AS CoordTestWl,
        coalesce(sum(CASE WHEN metric = 'OtherOverDesWl' THEN effort END), 0) AS OtherOverDesWl,
        coalesce(sum(CASE WHEN metric = 'ProManageWl' THEN effort END), 0) AS ProManageWl,
        coalesce(sum(CASE WHEN metric = 'OtherOverManageWl' THEN effort END), 0) AS OtherOverManageWl,
        coalesce(sum(CASE WHEN metric = 'ManageSupWl' THEN effort END), 0) AS ManageSupWl,
        coalesce(sum(CASE WHEN metric = 'ResearchWl' THEN effort END), 0) AS ResearchWl
    FROM effort_credits
    GROUP BY person, version, projName, projNo, appShortName
),
report_rows AS (
    SELECT s.person, coalesce(r.dutyDept, l.dept) AS dept, r.team AS team,
        s.version, s.projName, s.projNo, s.appShortName, p.projType,
        s.DemaAnalWl, s.DesignWl, s.CodingWl, s.FuncTestWl, s.FloTestWl, s.AutoUnitTestWl, s.AutoFuncTestWl,
        s.AutoProTestWl, s.ProModifiWl, s.CodeRevWl, s.OverDesWl, s.TestDesWl, s.ProgramDesWl, s.CoordTestWl,
        s.OtherOverDesWl, s.ProManageWl, s.OtherOverManageWl, s.ManageSupWl, s.ResearchWl
    FROM report_sums AS s
    LEFT JOIN roster_pick AS r ON substring(s.person, -10, 9) = r.userNo
    LEFT JOIN leaver_pick AS l ON substring(s.person, -10, 9) = l.userNo
    LEFT JOIN project_pick AS p ON s.projNo = p.projNo
),
report_parts AS (
    SELECT *,
        CodingWl + AutoUnitTestWl + ProModifiWl + CodeRevWl + OverDesWl + ProgramDesWl + OtherOverDesWl
            + CASE WHEN dept = '杭州产品部' THEN 0 ELSE DesignWl END AS devWL,
        FuncTestWl + FloTestWl + AutoFuncTestWl + AutoProTestWl + TestDesWl + CoordTestWl
            + CASE WHEN dept = '杭州产品部' THEN DesignWl ELSE 0 END AS testWL,
        DemaAnalWl + ProManageWl + OtherOverManageWl + ManageSupWl + ResearchWl AS otherWL
    FROM report_rows
    WHERE dept IS NOT NULL
),
workload_report AS (
    SELECT person, dept, team, version, projName, projNo, appShortName, projType,
        DemaAnalWl, DesignWl, CodingWl, FuncTestWl, FloTestWl, AutoUnitTestWl, AutoFuncTestWl, AutoProTestWl,
        ProModifiWl, CodeRevWl, OverDesWl, TestDesWl, ProgramDesWl, CoordTestWl, OtherOverDesWl, ProManageWl,
        OtherOverManageWl, ManageSupWl, ResearchWl, devWL, testWL, otherWL, devWL + testWL + otherWL AS sumAll
    FROM report_parts
    WHERE devWL + testWL + otherWL > 0
)
