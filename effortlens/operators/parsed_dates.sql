-- Issue rows with each date cell read as a calendar date, in DuckDB SQL: trimmed, '-' read
-- as '/', cut at the first blank, then y/M/d with a 4-digit year forming a real date, else
-- NULL. The common table expression issue_dates; $issue_source is the issue table or a
-- subquery over it.
date_heads AS (
    SELECT i.*,
        split_part(replace(trim(actualfinishtime), '-', '/'), ' ', 1) AS h_actualfinishtime,
        split_part(replace(trim(planFinishDate), '-', '/'), ' ', 1) AS h_planFinishDate,
        split_part(replace(trim(dueDate), '-', '/'), ' ', 1) AS h_dueDate,
        split_part(replace(trim(designActualEndDate), '-', '/'), ' ', 1) AS h_designActualEndDate,
        split_part(replace(trim(designEndDate), '-', '/'), ' ', 1) AS h_designEndDate,
        split_part(replace(trim(programActualEndDate), '-', '/'), ' ', 1) AS h_programActualEndDate,
        split_part(replace(trim(programEndDate), '-', '/'), ' ', 1) AS h_programEndDate,
        split_part(replace(trim(testActualEndDate), '-', '/'), ' ', 1) AS h_testActualEndDate,
        split_part(replace(trim(testEndDate), '-', '/'), ' ', 1) AS h_testEndDate,
        split_part(replace(trim(flowTestActualEndTime), '-', '/'), ' ', 1) AS h_flowTestActualEndTime,
        split_part(replace(trim(flowTestEndTime), '-', '/'), ' ', 1) AS h_flowTestEndTime,
        split_part(replace(trim(flowTestDesignActualFinishTime), '-', '/'), ' ', 1) AS h_flowTestDesignActualFinishTime,
        split_part(replace(trim(flowTestDesignPlanFinishTime), '-', '/'), ' ', 1) AS h_flowTestDesignPlanFinishTime
    FROM $issue_source AS i
),
issue_dates AS (
    SELECT *,
        CASE WHEN regexp_full_match(h_actualfinishtime, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_actualfinishtime, '%Y/%m/%d') AS DATE) END AS d_actualfinishtime,
        CASE WHEN regexp_full_match(h_planFinishDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_planFinishDate, '%Y/%m/%d') AS DATE) END AS d_planFinishDate,
        CASE WHEN regexp_full_match(h_dueDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_dueDate, '%Y/%m/%d') AS DATE) END AS d_dueDate,
        CASE WHEN regexp_full_match(h_designActualEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_designActualEndDate, '%Y/%m/%d') AS DATE) END AS d_designActualEndDate,
        CASE WHEN regexp_full_match(h_designEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_designEndDate, '%Y/%m/%d') AS DATE) END AS d_designEndDate,
        CASE WHEN regexp_full_match(h_programActualEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_programActualEndDate, '%Y/%m/%d') AS DATE) END AS d_programActualEndDate,
        CASE WHEN regexp_full_match(h_programEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_programEndDate, '%Y/%m/%d') AS DATE) END AS d_programEndDate,
        CASE WHEN regexp_full_match(h_testActualEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_testActualEndDate, '%Y/%m/%d') AS DATE) END AS d_testActualEndDate,
        CASE WHEN regexp_full_match(h_testEndDate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_testEndDate, '%Y/%m/%d') AS DATE) END AS d_testEndDate,
        CASE WHEN regexp_full_match(h_flowTestActualEndTime, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_flowTestActualEndTime, '%Y/%m/%d') AS DATE) END AS d_flowTestActualEndTime,
        CASE WHEN regexp_full_match(h_flowTestEndTime, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_flowTestEndTime, '%Y/%m/%d') AS DATE) END AS d_flowTestEndTime,
        CASE WHEN regexp_full_match(h_flowTestDesignActualFinishTime, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_flowTestDesignActualFinishTime, '%Y/%m/%d') AS DATE) END AS d_flowTestDesignActualFinishTime,
        CASE WHEN regexp_full_match(h_flowTestDesignPlanFinishTime, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(h_flowTestDesignPlanFinishTime, '%Y/%m/%d') AS DATE) END AS d_flowTestDesignPlanFinishTime
    FROM date_heads
)
