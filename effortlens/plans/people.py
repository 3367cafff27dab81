"""Who is overloaded, who is indispensable, and who the reports can't place because of a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.functions.dates import parse_date_sql
from effortlens.functions.values import employee_number
from effortlens.operators.lookups import leaver_lookup
from effortlens.schema import NO_ASSIGNEE, PLACEHOLDER


def concurrent_tasks(history: DataFrame) -> DataFrame:
    """Per person: nTasks, busyDays, peakTasks (the most tasks on one day) and peakDay (the first such day).

    An issue is a task of the person in charge, from its first export to its finish date, or its
    planned one. Starts and ends are added up per person and day first, so a person with very many
    tasks is a few rows per calendar day; a running sum over these days gives the open tasks.
    """
    day = "date_from_unix_date(unix_micros(cast(first AS timestamp)) div 86400000000)"
    newest = F.max(F.struct("updated", "personInCharge", "actualfinishtime", "planFinishDate")).alias("last")
    tasks = history.groupBy("issueId").agg(F.min("updated").alias("first"), newest).selectExpr(
        "last.personInCharge AS person", f"{day} AS begin",
        f"coalesce({parse_date_sql('last.actualfinishtime')}, {parse_date_sql('last.planFinishDate')}) AS finish",
    )
    tasks = tasks.filter(f"begin <= finish AND person NOT IN ('{NO_ASSIGNEE}', '{PLACEHOLDER}')")
    events = tasks.selectExpr("person", "inline(array(struct(begin AS day, 1L AS begun, 1L AS change), struct(date_add(finish, 1) AS day, 0L AS begun, -1L AS change)))")
    by_day = Window.partitionBy("person").orderBy("day")
    changes = events.groupBy("person", "day").agg(F.sum("begun").alias("begun"), F.sum("change").alias("change"))
    days = changes.withColumn("open", F.sum("change").over(by_day)).withColumn("until", F.lead("day").over(by_day))
    return days.groupBy("person").agg(
        F.sum("begun").alias("nTasks"),
        F.sum(F.expr("CASE WHEN open > 0 THEN cast(date_diff(until, day) AS long) ELSE 0L END")).alias("busyDays"),
        F.max("open").alias("peakTasks"),
        F.expr("max_by(day, struct(open, -unix_date(day)))").alias("peakDay"),
    )


CONCURRENT_TASKS_SQL = """
WITH newest AS (SELECT * FROM issue_history QUALIFY row_number() OVER (PARTITION BY issueId ORDER BY updated DESC) = 1),
tasks AS (
    SELECT personInCharge AS person, coalesce({actual}, {plan}) AS finish,
        (SELECT CAST(min(h.updated) AS DATE) FROM issue_history AS h WHERE h.issueId = newest.issueId) AS begin
    FROM newest
),
days AS (
    SELECT person, CAST(unnest(generate_series(begin, finish, INTERVAL 1 DAY)) AS DATE) AS day
    FROM tasks WHERE begin <= finish AND person NOT IN ('0', '[]')
),
counts AS (SELECT person, day, count(*) AS n FROM days GROUP BY person, day)
SELECT person, (SELECT count(*) FROM tasks AS t WHERE t.person = c.person AND begin <= finish) AS nTasks, count(*) AS busyDays,
    max(n) AS peakTasks, min(day) FILTER (n = (SELECT max(n) FROM counts AS m WHERE m.person = c.person)) AS peakDay
FROM counts AS c GROUP BY person
"""


def _with_one_left_out(text: str) -> str:
    """SQL for ``text`` and all texts that lack one of its characters."""
    return f"array_distinct(concat(array({text}), transform(sequence(1, greatest(length({text}), 1)), i -> concat(substr({text}, 1, i - 1), substr({text}, i + 1)))))"


def staff_number_repair(people: DataFrame) -> DataFrame:
    """For each person without a department, the staff numbers that may be meant.

    ``people`` are the rows of ``org_resolve``. A candidate has a department and the same letters in
    its text. Digits in the text must be its number but for one character added, left out or replaced.
    Two such numbers agree once at most one character is left out of each, so these shorter forms
    are joined, not all people of a name with each other. Columns: person, candidates, and newEmpNo, dept
    and team if there is exactly one candidate.
    """
    read = people.selectExpr("*", r"regexp_replace(person, '[^\\p{L}]', '') AS letters", "regexp_replace(person, '[^0-9]', '') AS digits")
    lost = read.filter("dept IS NULL AND letters <> ''").select("person", "letters", "digits")
    placed = read.filter("dept IS NOT NULL").select(F.col("letters").alias("_letters"), "empNo", "dept", "team").distinct()
    # People without digits meet all of their name, under the empty form.
    forms = placed.selectExpr("*", f"explode(array_union(array(''), {_with_one_left_out('empNo')})) AS _form")
    wanted = lost.selectExpr("*", f"explode({_with_one_left_out('digits')}) AS form")
    met = wanted.join(forms, (F.col("letters") == F.col("_letters")) & (F.col("form") == F.col("_form")))
    found = met.filter("digits = '' OR levenshtein(digits, empNo) <= 1").groupBy(F.col("person").alias("_person")).agg(
        F.sort_array(F.collect_set("empNo")).alias("found"), F.first(F.struct("dept", "team")).alias("org")
    )
    only = lambda value: F.when(F.size("found") == 1, value)
    return lost.join(found, F.col("person") == F.col("_person"), "left").select(
        "person",
        F.coalesce("found", F.array().cast("array<string>")).alias("candidates"),
        only(F.element_at("found", 1)).alias("newEmpNo"),
        only(F.col("org.dept")).alias("dept"),
        only(F.col("org.team")).alias("team"),
    )


STAFF_NUMBER_REPAIR_SQL = r"""
WITH read AS (
    SELECT *, regexp_replace(person, '[^\p{{L}}]', '', 'g') AS letters, regexp_replace(person, '[^0-9]', '', 'g') AS digits
    FROM ({org_resolve})
),
pairs AS (
    SELECT DISTINCT a.person, b.empNo, b.dept, b.team FROM read AS a JOIN read AS b ON a.letters = b.letters
    WHERE a.dept IS NULL AND b.dept IS NOT NULL AND (a.digits = '' OR levenshtein(a.digits, b.empNo) <= 1)
)
SELECT r.person, coalesce(list(p.empNo ORDER BY p.empNo) FILTER (p.empNo IS NOT NULL), []) AS candidates,
    CASE WHEN count(p.empNo) = 1 THEN max(p.empNo) END AS newEmpNo, CASE WHEN count(p.empNo) = 1 THEN max(p.dept) END AS dept,
    CASE WHEN count(p.empNo) = 1 THEN max(p.team) END AS team
FROM read AS r LEFT JOIN pairs AS p ON r.person = p.person WHERE r.dept IS NULL AND r.letters <> '' GROUP BY r.person
"""


def application_key_people(credits: DataFrame, members: DataFrame) -> DataFrame:
    """Per application: nPeople, their effort, nKeyPeople (the fewest who hold half of it) and leaverShare.

    People count with the sum of their credits, if it is positive. ``leaverShare`` is the part of the
    effort held by people who have left.
    """
    number = "CASE WHEN isnan(effort) THEN 0D ELSE coalesce(effort, 0D) END"
    held = credits.filter(F.col("person") != PLACEHOLDER).groupBy("appShortName", "person").agg(F.expr(f"sum({number}) AS held")).filter("held > 0")
    left = leaver_lookup(members).select(F.col("userNo").alias("_left")).distinct()
    held = held.join(left, employee_number("person") == F.col("_left"), "left")
    largest_first = Window.partitionBy("appShortName").orderBy(F.desc("held"), "person").rowsBetween(Window.unboundedPreceding, -1)
    ranked = held.withColumn("before", F.coalesce(F.sum("held").over(largest_first), F.lit(0.0)))
    ranked = ranked.withColumn("total", F.sum("held").over(Window.partitionBy("appShortName")))
    return ranked.groupBy("appShortName").agg(
        F.count(F.lit(1)).alias("nPeople"),
        F.sum("held").alias("effort"),
        F.count_if(F.col("before") < F.col("total") / 2).alias("nKeyPeople"),
        (F.sum(F.when(F.col("_left").isNotNull(), F.col("held")).otherwise(0.0)) / F.sum("held")).alias("leaverShare"),
    )


APPLICATION_KEY_PEOPLE_SQL = """
WITH {credits},
held AS (
    SELECT appShortName, person, sum(CASE WHEN isnan(effort) THEN 0 ELSE coalesce(effort, 0) END) AS held
    FROM effort_credits WHERE person <> '[]' GROUP BY ALL HAVING held > 0
),
ranked AS (
    SELECT *, sum(held) OVER (PARTITION BY appShortName ORDER BY held DESC, person ROWS UNBOUNDED PRECEDING) AS upto,
        sum(held) OVER (PARTITION BY appShortName) AS total,
        substring(person, -10, 9) IN (SELECT userNo FROM members WHERE memberStatus = '离职') AS gone
    FROM held
)
SELECT appShortName, count(*) AS nPeople, sum(held) AS effort, 1 + count(*) FILTER (upto < total / 2) AS nKeyPeople,
    sum(CASE WHEN gone THEN held ELSE 0 END) / sum(held) AS leaverShare
FROM ranked GROUP BY appShortName
"""
