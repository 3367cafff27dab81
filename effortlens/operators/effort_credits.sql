-- Effort credits in DuckDB SQL, written rule by rule: the reference the Spark credits are
-- tested against. A list of common table expressions (status_flags, issue_rows, mgmt_rows,
-- effort_credits) to follow the issue_dates expression of parsed_dates.sql or
-- text_dates.sql, which holds the issue rows with each date cell read as d_<column>.
-- $lo and $hi are the window bounds (inclusive) as literals of the same type.
status_flags AS (
    SELECT status,
        bool_or(coalesce(contains(analysisFlag, '是'), false)) AS analysisDone,
        bool_or(coalesce(contains(analysisFlag, '否'), false)) AS analysisOpen,
        bool_or(coalesce(contains(designFlag, '是'), false)) AS designDone,
        bool_or(coalesce(contains(designFlag, '否'), false)) AS designOpen,
        bool_or(coalesce(contains(codingFlag, '是'), false)) AS codingDone,
        bool_or(coalesce(contains(codingFlag, '否'), false)) AS codingOpen,
        bool_or(coalesce(contains(funcTestFlag, '是'), false)) AS funcTestDone,
        bool_or(coalesce(contains(funcTestFlag, '否'), false)) AS funcTestOpen,
        bool_or(coalesce(contains(flowTestFlag, '是'), false)) AS flowTestDone,
        bool_or(coalesce(contains(flowTestFlag, '否'), false)) AS flowTestOpen
    FROM status_matrix
    GROUP BY status
),
issue_rows AS (
    SELECT
        d.issueId, d.issueType, d.entireManageTaskClass, d.AutoTestClass, d.workType,
        coalesce(d.dept, '[]') AS dept, coalesce(d.team, '[]') AS team, coalesce(d.version, '[]') AS version,
        coalesce(d.projName, '[]') AS projName, coalesce(d.projNo, '[]') AS projNo,
        coalesce(d.appShortName, '[]') AS appShortName,
        coalesce(d.designer, '[]') AS designer, coalesce(d.programer, '[]') AS programer,
        coalesce(d.tester, '[]') AS tester, coalesce(d.flowTester, '[]') AS flowTester,
        coalesce(d.personInCharge, '[]') AS personInCharge,
        TRY_CAST(trim(d.fpd) AS DOUBLE) AS fpd,
        TRY_CAST(trim(d.designFpd) AS DOUBLE) AS designFpd,
        TRY_CAST(trim(d.programFpd) AS DOUBLE) AS programFpd,
        TRY_CAST(trim(d.InterFunctionFpd) AS DOUBLE) AS InterFunctionFpd,
        TRY_CAST(trim(d.testFpd) AS DOUBLE) AS testFpd,
        TRY_CAST(trim(d.flowTestFpd) AS DOUBLE) AS flowTestFpd,
        TRY_CAST(trim(d.flowTestDesignFpd) AS DOUBLE) AS flowTestDesignFpd,
        d.actualfinishtime IS NULL AS no_actualfinishtime,
        d.flowTestDesignActualFinishTime IS NULL AS no_flowTestDesignActualFinishTime,
        d.d_actualfinishtime AS actualfinishtime,
        d.d_planFinishDate AS planFinishDate,
        d.d_dueDate AS dueDate,
        d.d_designActualEndDate AS designActualEndDate,
        d.d_designEndDate AS designEndDate,
        d.d_programActualEndDate AS programActualEndDate,
        d.d_programEndDate AS programEndDate,
        d.d_testActualEndDate AS testActualEndDate,
        d.d_testEndDate AS testEndDate,
        d.d_flowTestActualEndTime AS flowTestActualEndTime,
        d.d_flowTestEndTime AS flowTestEndTime,
        d.d_flowTestDesignActualFinishTime AS flowTestDesignActualFinishTime,
        d.d_flowTestDesignPlanFinishTime AS flowTestDesignPlanFinishTime,
        coalesce(f.analysisDone, false) AS analysisDone, coalesce(f.analysisOpen, false) AS analysisOpen,
        coalesce(f.designDone, false) AS designDone, coalesce(f.designOpen, false) AS designOpen,
        coalesce(f.codingDone, false) AS codingDone, coalesce(f.codingOpen, false) AS codingOpen,
        coalesce(f.funcTestDone, false) AS funcTestDone, coalesce(f.funcTestOpen, false) AS funcTestOpen,
        coalesce(f.flowTestDone, false) AS flowTestDone, coalesce(f.flowTestOpen, false) AS flowTestOpen
    FROM issue_dates AS d
    LEFT JOIN status_flags AS f ON d.issueStatus = f.status
),
mgmt_rows AS (
    -- Rows credited to the person in charge under the fallback policy with the general dates.
    SELECT *,
        (analysisDone AND coalesce(CASE WHEN no_actualfinishtime THEN planFinishDate ELSE actualfinishtime END BETWEEN $lo AND $hi, false))
        OR (analysisOpen AND coalesce(planFinishDate BETWEEN $lo AND $hi, false)) AS counts
    FROM issue_rows
    WHERE personInCharge <> '0'
),
effort_credits AS (
    SELECT issueId, '1a' AS rule, 'DemaAnalWl' AS metric, designer AS person, dept, team, version, projName, projNo, appShortName, fpd AS effort
    FROM issue_rows
    WHERE issueType = '需求项' AND designer <> '0'
      AND ((analysisDone AND coalesce(CASE WHEN no_actualfinishtime THEN dueDate ELSE actualfinishtime END BETWEEN $lo AND $hi, false))
        OR (analysisOpen AND coalesce(dueDate BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '1b', 'DemaAnalWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM issue_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '需求分析' AND personInCharge <> '0'
      AND (coalesce(actualfinishtime BETWEEN $lo AND $hi, false)
        OR coalesce(planFinishDate BETWEEN $lo AND $hi, false))
    UNION ALL
    SELECT issueId, '2', 'DesignWl', designer, dept, team, version, projName, projNo, appShortName, designFpd
    FROM issue_rows
    WHERE issueType LIKE '%测试%' AND designer <> '0'
      AND ((designDone AND coalesce(designActualEndDate BETWEEN $lo AND $hi, false))
        OR (designOpen AND coalesce(designEndDate BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '3', 'CodingWl', programer, dept, team, version, projName, projNo, appShortName,
        coalesce(programFpd, 0) + coalesce(InterFunctionFpd, 0)
    FROM issue_rows
    WHERE issueType LIKE '%测试%' AND programer <> '0'
      AND ((codingDone AND coalesce(programActualEndDate BETWEEN $lo AND $hi, false))
        OR (codingOpen AND coalesce(programEndDate BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '4', 'FuncTestWl', tester, dept, team, version, projName, projNo, appShortName, testFpd
    FROM issue_rows
    WHERE issueType LIKE '%测试%' AND tester <> '0'
      AND ((funcTestDone AND coalesce(testActualEndDate BETWEEN $lo AND $hi, false))
        OR (funcTestOpen AND coalesce(testEndDate BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '5', 'FloTestWl', flowTester, dept, team, version, projName, projNo, appShortName, flowTestFpd
    FROM issue_rows
    WHERE (issueType LIKE '%测试%' OR issueType = '业务场景任务') AND flowTester <> '0'
      AND ((flowTestDone AND coalesce(flowTestActualEndTime BETWEEN $lo AND $hi, false))
        OR (flowTestOpen AND coalesce(flowTestEndTime BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '6', 'AutoUnitTestWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '自动化测试' AND AutoTestClass = '单元测试' AND counts
    UNION ALL
    SELECT issueId, '7', 'AutoFuncTestWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '自动化测试' AND AutoTestClass = '功能测试' AND counts
    UNION ALL
    SELECT issueId, '8', 'AutoProTestWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '自动化测试' AND AutoTestClass = '流程测试' AND counts
    UNION ALL
    SELECT issueId, '9', 'ProModifiWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '问题修改' AND counts
    UNION ALL
    SELECT issueId, '10', 'CodeRevWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '代码复核' AND counts
    UNION ALL
    SELECT issueId, '11', 'OverDesWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '整体设计' AND workType = '总体设计' AND counts
    UNION ALL
    SELECT issueId, '12a', 'TestDesWl', personInCharge, dept, team, version, projName, projNo, appShortName, flowTestDesignFpd
    FROM issue_rows
    WHERE issueType = '流程测试设计任务' AND personInCharge <> '0'
      AND ((analysisDone AND coalesce(flowTestDesignPlanFinishTime BETWEEN $lo AND $hi, false))
        OR (analysisOpen AND coalesce(CASE WHEN no_flowTestDesignActualFinishTime THEN flowTestDesignPlanFinishTime ELSE flowTestDesignActualFinishTime END BETWEEN $lo AND $hi, false)))
    UNION ALL
    SELECT issueId, '12b', 'TestDesWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '测试设计' AND counts
    UNION ALL
    SELECT issueId, '13', 'ProgramDesWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '整体设计' AND workType = '程序设计' AND counts
    UNION ALL
    SELECT issueId, '14', 'CoordTestWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass IN ('配合测试', '性能测试', '专项测试') AND counts
    UNION ALL
    SELECT issueId, '15', 'OtherOverDesWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '整体设计'
      AND workType NOT IN ('程序设计', '总体设计', '测试设计') AND counts
    UNION ALL
    SELECT issueId, '16', 'ProManageWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务' AND entireManageTaskClass = '项目管理' AND counts
    UNION ALL
    SELECT issueId, '17', 'OtherOverManageWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '整体管理任务'
      AND entireManageTaskClass NOT IN ('问题修改', '性能测试', '专项测试', '项目管理', '整体设计', '需求分析', '自动化测试', '代码复核', '配合测试', '测试设计')
      AND counts
    UNION ALL
    SELECT issueId, '18', 'ManageSupWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '管理支持任务' AND counts
    UNION ALL
    SELECT issueId, '19', 'ResearchWl', personInCharge, dept, team, version, projName, projNo, appShortName, fpd
    FROM mgmt_rows
    WHERE issueType = '研究任务' AND counts
)
