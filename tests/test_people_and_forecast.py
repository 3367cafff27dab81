"""Overload, repaired staff numbers, subtotals and forecasts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from effortlens.operators.credits import effort_credits
from effortlens.operators.periods import accounting_periods
from effortlens.operators.snapshots import latest_snapshot
from effortlens.plans.history import period_effort_forecast
from effortlens.plans.people import application_key_people, concurrent_tasks, staff_number_repair
from effortlens.plans.summaries import effort_sum, workload_report_subtotals
from effortlens.sources.tables import read_table


def test_most_tasks_on_one_day(spark):
    day = lambda n: dt.datetime(2021, 5, n, 23, 30)
    rows = [
        (1, "A", "2021/05/04", None, day(1)), (2, "A", None, "2021-5-3", day(3)), (3, "A", "TBD", "2021/05/03 10:00", day(2)),
        (3, "A", "TBD", "2021/05/03 10:00", day(2)), (4, "A", "2021/05/11", None, day(10)), (5, "A", "2021/05/01", None, day(2)),
        (6, "0", "2021/05/04", None, day(1)), (7, "B", "2021/05/04", None, day(1)), (7, "C", "2021/05/02", None, day(2)),
    ]
    history = spark.createDataFrame(rows, "issueId long, personInCharge string, actualfinishtime string, planFinishDate string, updated timestamp")
    assert sorted(map(tuple, concurrent_tasks(history).collect())) == [("A", 4, 6, 3, dt.date(2021, 5, 3)), ("C", 1, 2, 1, dt.date(2021, 5, 1))]


def test_numbers_one_digit_off(spark):
    rows = [
        ("Ann(123456789)", "123456789", "D1", "T"), ("Bo(222222222)", "222222222", "D2", None), ("Bo(222222223)", "222222223", "D3", "U"),
        ("Ann 123456789", "12345678", None, None), ("Ann(12345679)", "n(1234567", None, None), ("Ann", "An", None, None),
        ("Ann(123456700)", "123456700", None, None), ("ann", "an", None, None), ("[]", "[", None, None),
        ("Bo(222222224)", "222222224", None, None), ("Bo(2222222223)", "222222223", None, None),
    ]
    people = spark.createDataFrame(rows, "person string, empNo string, dept string, team string")
    found = {r.person: (r.candidates, r.newEmpNo, r.dept, r.team) for r in staff_number_repair(people).collect()}
    ann, nobody = (["123456789"], "123456789", "D1", "T"), ([], None, None, None)
    both = (["222222222", "222222223"], None, None, None)
    assert found == {
        "Ann 123456789": ann, "Ann(12345679)": ann, "Ann": ann, "Ann(123456700)": nobody, "ann": nobody, "Bo(222222224)": both, "Bo(2222222223)": both,
    }


def test_fewest_people_with_half_of_the_effort(spark):
    rows = [("X", "A(000000001)", 4.0), ("X", "B(000000002)", 1.5), ("X", "B(000000002)", 1.5), ("X", "C(000000003)", 2.0), ("X", "[]", 99.0),
            ("X", "D(000000004)", None), ("Y", "A(000000001)", float("nan")), ("Z", "C(000000003)", 1.0)]
    credits = spark.createDataFrame(rows, "appShortName string, person string, effort double")
    members = spark.createDataFrame([("000000002", "D", "离职"), ("000000002", "E", "离职"), ("000000003", "D", "在职")], "userNo string, dept string, memberStatus string")
    got = sorted(map(tuple, application_key_people(credits, members).collect()))
    assert got == [("X", 3, 9.0, 2, pytest.approx(1 / 3)), ("Z", 1, 1.0, 1, 0.0)]


def test_subtotals_add_up(spark):
    first, second = dt.date(2021, 1, 26), dt.date(2021, 2, 26)
    rows = [(first, "A", "D", None, "V1", "P", 1.0), (first, "B", "D", "T", "V1", "Q", 2.0), (second, "A", "D", None, "V2", "P", 4.0)]
    reports = spark.createDataFrame(rows, "periodStart date, person string, dept string, team string, version string, projNo string, devWL double")
    reports = reports.selectExpr("*", "0D AS testWL", "0D AS otherWL", "devWL AS sumAll")
    totals = {tuple(r)[:7]: r.sumAll for r in workload_report_subtotals(reports).collect()}
    assert totals["all", None, None, None, None, None, 2] == 7
    assert totals["team", None, "D", None, None, None, 1] == 5 and totals["dept", None, "D", None, None, None, 2] == 7
    assert totals["project", second, None, None, "V2", "P", 1] == 4
    for level in ("all", "dept", "team", "release", "project"):
        for period, total in ((None, 7), (first, 3), (second, 4)):
            assert sum(v for k, v in totals.items() if k[:2] == (level, period)) == total


def test_forecast_from_the_growth_of_earlier_periods(spark):
    history, status = (read_table(spark, data_dir("sf0.001"), name) for name in ("issue_history", "status_matrix"))
    periods = accounting_periods(2021)[:3]
    closes = [p.end + dt.timedelta(days=1) for p in accounting_periods(2021)[:5]]

    def known(period, close):
        states = latest_snapshot(history.filter(F.col("updated") < F.lit(closes[close]).cast("timestamp")))
        return effort_credits(states, status, periods[period]).filter(~F.isnan("effort")).agg(F.coalesce(F.sum("effort"), F.lit(0.0))).first()[0]

    e = {(p, p + a): known(p, p + a) for p in range(3) for a in range(3)}
    growth = [(e[0, 1] + e[1, 2]) / (e[0, 0] + e[1, 1]), e[0, 2] / e[0, 1]]
    rows = period_effort_forecast(history, status, periods).orderBy("periodStart").collect()
    for p, row in enumerate(rows):
        expected = e[p, 2] * [1, growth[1], growth[0] * growth[1]][p]
        assert tuple(row)[2:] == (2 - p, pytest.approx(e[p, 2]), pytest.approx(expected), pytest.approx(e[p, p + 2]))


def test_numbers_with_a_suffix_are_no_effort(spark):
    columns = "personInCharge string, dept string, team string, version string, projName string, projNo string, appShortName string, fpd string"
    issues = spark.createDataFrame([(p, *["x"] * 6, v) for p, v in (("A", "2d"), ("A", "2f"), ("B", "2d"), ("B", " 2 "))], columns)
    columns = [f"'x' AS {c}" for c in ("handleUser", "designer", "programer", "tester", "flowTester", "flowTestDesigner")]
    assert {r.person: r.effort for r in effort_sum(issues.selectExpr("*", *columns)).collect()} == {"A": None, "B": 2.0}
