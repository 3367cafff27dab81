"""Operators checked against brute-force versions on small rows built here, and plan shape."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from conftest import data_dir
from effortlens import jobs
from effortlens.operators.relational import join_expr, range_join, union_all, with_position
from effortlens.plans.report import workload_report
from effortlens.plans.summaries import distinct_contributors_approx, person_effort_quantiles_approx
from effortlens.schema import ROLES
from effortlens.sources.tables import load_report_inputs


def test_with_position_equals_a_sorted_enumeration(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, "a", "b", "c"]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position(df, order, partitions=4).collect()}
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1], r[2]))
    assert got == {row[2]: position for position, row in enumerate(expected, start=1)}


def test_range_join_equals_nested_loop(spark):
    import datetime as dt

    days = [dt.date(2021, 1, 1) + dt.timedelta(days=d) for d in range(0, 400, 3)] + [None]
    points = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, d date")
    ranges = [(dt.date(2021, 1, 20), dt.date(2021, 3, 2)), (dt.date(2021, 3, 3), dt.date(2021, 3, 3)),
              (dt.date(2021, 6, 1), dt.date(2022, 1, 31)), (dt.date(2021, 2, 1), dt.date(2021, 2, 10))]
    table = spark.createDataFrame(ranges, "s date, e date")
    got = sorted((r.id, r.s, r.e) for r in range_join(points, F.col("d"), table, "s", "e").collect())
    expected = sorted((i, s, e) for i, d in enumerate(days) if d for s, e in ranges if s <= d <= e)
    assert got == expected


def test_distinct_contributors_within_five_percent(spark):
    issues = spark.read.parquet(f"{data_dir('sf0.01')}/issues.parquet")
    approx = {r.projNo: r.contributors for r in distinct_contributors_approx(issues).collect()}
    roles = ", ".join(ROLES)
    exact = {
        r.projNo: r.n
        for r in issues.selectExpr("coalesce(projNo, '[]') AS projNo", f"explode(array({roles})) AS person")
        .groupBy("projNo").agg(F.countDistinct(F.when(F.col("person") != "0", F.col("person"))).alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for project, n in exact.items():
        assert abs(approx[project] - n) <= math.ceil(0.05 * n)


def test_effort_quantiles_within_rank_tolerance(spark):
    report = workload_report(load_report_inputs(spark, data_dir("sf0.01")))
    got = {r.dept: r for r in person_effort_quantiles_approx(report).collect()}
    totals = {}
    for row in report.groupBy("dept", "person").agg(F.sum("sumAll").alias("t")).collect():
        totals.setdefault(row.dept, []).append(row.t)
    assert got.keys() == totals.keys()
    for dept, values in totals.items():
        values.sort()
        n = len(values)
        assert got[dept].nPeople == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, got[dept].p50), (0.9, got[dept].p90)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - rank) <= slack for r in ranks), (dept, q, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_scans_issues_once_without_python_or_cartesian_products(spark):
    report = workload_report(load_report_inputs(spark, data_dir("sf0.01")))
    physical = _plan(report)
    assert physical.count("issues.parquet") == 1
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in physical


def test_intermediate_stages_scan_issues_once(spark):
    for job in (jobs.metric_merge, jobs.org_rollup, jobs.union_all):
        assert _plan(job(spark, data_dir("sf0.01"))).count("issues.parquet") == 1, job.__name__


def test_join_on_a_condition_keeps_unmatched_and_repeated_rows(spark):
    left = spark.createDataFrame([(1,), (5,), (5,), (None,)], "a int")
    right = spark.createDataFrame([(3,), (4,), (None,)], "b int")
    joined = join_expr(left, right, F.col("a") > F.col("b"), "left")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted([(1, None), (5, 3), (5, 4), (5, 3), (5, 4), (None, None)], key=str)


def test_union_all_matches_columns_by_name_and_keeps_copies(spark):
    first = spark.createDataFrame([(1, "x")], "a int, b string")
    second = spark.createDataFrame([("x", 1), ("y", 2)], "b string, a int")
    assert sorted(map(tuple, union_all(first, second).collect())) == [(1, "x"), (1, "x"), (2, "y")]


def test_lookup_above_the_bound_is_shuffle_joined(spark):
    report_small = jobs.workload_report_monthly(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        report_shuffled = jobs.workload_report_monthly(spark, data_dir("sf0.001"))
        assert "BroadcastHashJoin" not in _plan(report_shuffled)
        assert sorted(map(tuple, report_shuffled.collect())) == sorted(map(tuple, report_small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
