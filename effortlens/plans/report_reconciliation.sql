-- The repaired report against the original numbers, fault by fault, in DuckDB SQL: the reference
-- the Spark job is tested against. <monthly> and <text_dates> are whole reports, <text_credits> the
-- common table expressions ending in effort_credits with dates compared as text.
WITH people AS (
    SELECT userNo, count(*) AS pairs
    FROM (SELECT userNo FROM roster UNION SELECT userNo FROM members)
    LEFT JOIN (SELECT userNo, dutyDept FROM roster WHERE starts_with(version, '2020年9月份版本')) USING (userNo)
    LEFT JOIN (SELECT userNo, dept FROM members WHERE memberStatus = '离职') USING (userNo)
    WHERE dutyDept IS NOT NULL OR dept IS NOT NULL
    GROUP BY userNo
),
types AS (
    SELECT projNo, count(*) AS types FROM (SELECT DISTINCT projNo, projType FROM projects) GROUP BY projNo
),
issue_keys AS (
    SELECT person, dept, team, version, projName, projNo, appShortName,
        coalesce(sum(effort) FILTER (metric = 'TestDesWl'), 0) + coalesce(sum(effort) FILTER (metric <> 'TestDesWl'), 0)
            * CASE WHEN count(DISTINCT rule) FILTER (metric = 'TestDesWl') = 2 THEN 2 ELSE 1 END AS effort
    FROM (WITH $text_credits SELECT * FROM effort_credits)
    GROUP BY ALL
),
doubled AS (
    SELECT person, version, projName, projNo, appShortName, sum(effort) AS s2
    FROM issue_keys WHERE substring(person, -10, 9) IN (SELECT userNo FROM people)
    GROUP BY ALL HAVING sum(effort) > 0
),
sums AS (
    SELECT person, version, projName, projNo, appShortName, coalesce(m.sumAll, 0) AS s0, coalesce(t.sumAll, 0) AS s1, coalesce(d.s2, 0) AS s2
    FROM ($monthly) AS m
    FULL JOIN ($text_dates) AS t USING (person, version, projName, projNo, appShortName)
    FULL JOIN doubled AS d USING (person, version, projName, projNo, appShortName)
)
SELECT person, version, projName, s.projNo, appShortName, s0 AS monthly, s1 - s0 AS textDates, s2 - s1 AS doubledTestDesign,
    s2 * coalesce(types * types, 1) * pairs - s2 AS lookupFanOut, s2 * coalesce(types * types, 1) * pairs AS asShipped
FROM sums AS s LEFT JOIN types AS k ON s.projNo = k.projNo LEFT JOIN people AS p ON substring(person, -10, 9) = p.userNo
