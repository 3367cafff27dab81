-- Issue rows with each date cell kept as text for comparison by code point, in DuckDB SQL:
-- the due date (trimmed) and the two flow-test dates rewritten as zero-padded y/MM/dd
-- (text without '-' or '/' unchanged; before the first blank, three digit groups split by
-- '-' or '/', else NULL), every other cell raw ($$ is a literal dollar sign). The common
-- table expression issue_dates;
-- $issue_source is the issue table or a subquery over it.
date_texts AS (
    SELECT i.*, trim(dueDate) AS t_dueDate,
        split_part(trim(dueDate), ' ', 1) AS h_dueDate,
        split_part(flowTestActualEndTime, ' ', 1) AS h_flowTestActualEndTime,
        split_part(flowTestEndTime, ' ', 1) AS h_flowTestEndTime
    FROM $issue_source AS i
),
issue_dates AS (
    SELECT *,
        actualfinishtime AS d_actualfinishtime,
        planFinishDate AS d_planFinishDate,
        CASE
            WHEN t_dueDate IS NULL OR NOT (contains(t_dueDate, '-') OR contains(t_dueDate, '/')) THEN t_dueDate
            WHEN regexp_full_match(h_dueDate, '[0-9]+[-/][0-9]+[-/][0-9]+') THEN
                regexp_extract(h_dueDate, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 1) || '/'
                || lpad(regexp_extract(h_dueDate, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2), CAST(greatest(2, length(regexp_extract(h_dueDate, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2))) AS INTEGER), '0') || '/'
                || lpad(regexp_extract(h_dueDate, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3), CAST(greatest(2, length(regexp_extract(h_dueDate, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3))) AS INTEGER), '0')
        END AS d_dueDate,
        designActualEndDate AS d_designActualEndDate,
        designEndDate AS d_designEndDate,
        programActualEndDate AS d_programActualEndDate,
        programEndDate AS d_programEndDate,
        testActualEndDate AS d_testActualEndDate,
        testEndDate AS d_testEndDate,
        CASE
            WHEN flowTestActualEndTime IS NULL OR NOT (contains(flowTestActualEndTime, '-') OR contains(flowTestActualEndTime, '/')) THEN flowTestActualEndTime
            WHEN regexp_full_match(h_flowTestActualEndTime, '[0-9]+[-/][0-9]+[-/][0-9]+') THEN
                regexp_extract(h_flowTestActualEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 1) || '/'
                || lpad(regexp_extract(h_flowTestActualEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2), CAST(greatest(2, length(regexp_extract(h_flowTestActualEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2))) AS INTEGER), '0') || '/'
                || lpad(regexp_extract(h_flowTestActualEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3), CAST(greatest(2, length(regexp_extract(h_flowTestActualEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3))) AS INTEGER), '0')
        END AS d_flowTestActualEndTime,
        CASE
            WHEN flowTestEndTime IS NULL OR NOT (contains(flowTestEndTime, '-') OR contains(flowTestEndTime, '/')) THEN flowTestEndTime
            WHEN regexp_full_match(h_flowTestEndTime, '[0-9]+[-/][0-9]+[-/][0-9]+') THEN
                regexp_extract(h_flowTestEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 1) || '/'
                || lpad(regexp_extract(h_flowTestEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2), CAST(greatest(2, length(regexp_extract(h_flowTestEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 2))) AS INTEGER), '0') || '/'
                || lpad(regexp_extract(h_flowTestEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3), CAST(greatest(2, length(regexp_extract(h_flowTestEndTime, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$$', 3))) AS INTEGER), '0')
        END AS d_flowTestEndTime,
        flowTestDesignActualFinishTime AS d_flowTestDesignActualFinishTime,
        flowTestDesignPlanFinishTime AS d_flowTestDesignPlanFinishTime
    FROM date_texts
)
