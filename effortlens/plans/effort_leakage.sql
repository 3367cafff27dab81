-- What became of every number in the effort columns, in DuckDB SQL: the reference the Spark job
-- is tested against. <credits> are the common table expressions ending in effort_credits, over
-- issues whose issueId tells snapshots apart; <org> are roster_pick and leaver_pick.
WITH $credits,
$org,
cells AS (
    SELECT issueId, 'fpd' AS effortColumn, fpd AS value,
        CASE WHEN issueType = '需求项' THEN designer
            WHEN issueType IN ('管理支持任务', '研究任务') THEN personInCharge
            WHEN issueType = '整体管理任务' AND entireManageTaskClass IS NOT NULL
                AND (entireManageTaskClass <> '整体设计' OR coalesce(workType, '测试设计') <> '测试设计')
                AND (entireManageTaskClass <> '自动化测试' OR coalesce(AutoTestClass, '') IN ('单元测试', '功能测试', '流程测试'))
                THEN personInCharge
        END AS person,
        analysisDone OR analysisOpen OR (issueType = '整体管理任务' AND coalesce(entireManageTaskClass, '') = '需求分析') AS known
    FROM issue_rows
    UNION ALL
    SELECT issueId, 'designFpd', designFpd, CASE WHEN issueType LIKE '%测试%' THEN designer END, designDone OR designOpen FROM issue_rows
    UNION ALL
    SELECT issueId, 'programFpd', programFpd, CASE WHEN issueType LIKE '%测试%' THEN programer END, codingDone OR codingOpen FROM issue_rows
    UNION ALL
    SELECT issueId, 'InterFunctionFpd', InterFunctionFpd, CASE WHEN issueType LIKE '%测试%' THEN programer END, codingDone OR codingOpen FROM issue_rows
    UNION ALL
    SELECT issueId, 'testFpd', testFpd, CASE WHEN issueType LIKE '%测试%' THEN tester END, funcTestDone OR funcTestOpen FROM issue_rows
    UNION ALL
    SELECT issueId, 'flowTestFpd', flowTestFpd,
        CASE WHEN issueType LIKE '%测试%' OR issueType = '业务场景任务' THEN flowTester END, flowTestDone OR flowTestOpen FROM issue_rows
    UNION ALL
    SELECT issueId, 'flowTestDesignFpd', flowTestDesignFpd,
        CASE WHEN issueType = '流程测试设计任务' THEN personInCharge END, analysisDone OR analysisOpen FROM issue_rows
),
credited AS (
    SELECT DISTINCT issueId, unnest(CASE rule WHEN '2' THEN ['designFpd'] WHEN '3' THEN ['programFpd', 'InterFunctionFpd']
        WHEN '4' THEN ['testFpd'] WHEN '5' THEN ['flowTestFpd'] WHEN '12a' THEN ['flowTestDesignFpd'] ELSE ['fpd'] END) AS effortColumn
    FROM effort_credits
)
SELECT effortColumn,
    CASE WHEN person IS NULL THEN 'noRule' WHEN person = '0' THEN 'unassigned' WHEN NOT known THEN 'noStatus'
        WHEN c.issueId IS NULL THEN 'notInPeriod' WHEN coalesce(r.dutyDept, l.dept) IS NULL THEN 'noDepartment' ELSE 'credited' END AS outcome,
    count(*) AS nCells, coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS effort
FROM cells LEFT JOIN credited AS c USING (issueId, effortColumn)
LEFT JOIN roster_pick AS r ON substring(person, -10, 9) = r.userNo
LEFT JOIN leaver_pick AS l ON substring(person, -10, 9) = l.userNo
WHERE value IS NOT NULL
GROUP BY ALL
