"""Date and effort readers on hand-built cells, including malformed ones."""

from __future__ import annotations

import datetime as dt

from effortlens.functions.dates import normalize_date_text_sql, parse_date_sql
from effortlens.functions.values import effort_value_sql, employee_number_sql

DATE_CASES = {
    "2021/07/05": dt.date(2021, 7, 5),
    "2021/7/5": dt.date(2021, 7, 5),
    "2021-07-05": dt.date(2021, 7, 5),
    "2021-07-05 18:30": dt.date(2021, 7, 5),
    "2021/07/05 09:00:00": dt.date(2021, 7, 5),
    " 2021/07/05 ": dt.date(2021, 7, 5),
    "2021-7-5 10:00": dt.date(2021, 7, 5),
    "2020/02/29": dt.date(2020, 2, 29),
    "2021-07-05T08:00": None,
    "TBD": None,
    "N/A": None,
    "2021/02/30": None,
    "2021-07": None,
    "20210705": None,
    "21/7/5": None,
    "待定": None,
    "": None,
    "2021/13/01": None,
    "2021/07/5x": None,
    None: None,
}

NORMALIZED_CASES = {
    "2021-7-5 10:00": "2021/07/05",
    "2021/02/30": "2021/02/30",
    "21/7/5": "21/07/05",
    "2021/007/5": "2021/007/05",
    "TBD": "TBD",
    "20210705": "20210705",
    "": "",
    "N/A": None,
    "2021-07": None,
    "2021-07-05T08:00": None,
    " 2021/07/05": None,
    None: None,
}

EFFORT_CASES = {
    "2.5": 2.5,
    "2.50": 2.5,
    " 2 ": 2.0,
    "1e1": 10.0,
    "-1": -1.0,
    "tbd": None,
    "": None,
    "1,5": None,
    "约3": None,
    "0.5人天": None,
    None: None,
}


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_date(spark):
    rows = _one_column(spark, DATE_CASES).selectExpr("v", f"{parse_date_sql('v')} AS d").collect()
    assert {r.v: r.d for r in rows} == DATE_CASES


def test_normalize_date_text(spark):
    rows = _one_column(spark, NORMALIZED_CASES).selectExpr("v", f"{normalize_date_text_sql('v')} AS n").collect()
    assert {r.v: r.n for r in rows} == NORMALIZED_CASES


def test_effort_value(spark):
    rows = _one_column(spark, EFFORT_CASES).selectExpr("v", f"{effort_value_sql('v')} AS e").collect()
    assert {r.v: r.e for r in rows} == EFFORT_CASES
    nan = spark.sql(f"SELECT {effort_value_sql(chr(39) + 'NaN' + chr(39))} AS e").first().e
    assert nan != nan


def test_employee_number(spark):
    cases = {"Name(123456789)": "123456789", "[]": "[", "张三(100000001) ": "00000001)", "0": "", "李四": "李"}
    rows = _one_column(spark, cases).selectExpr("v", f"{employee_number_sql('v')} AS n").collect()
    assert {r.v: r.n for r in rows} == cases


def test_line_breaks_and_number_suffixes_are_junk(spark):
    from effortlens.functions.dates import normalize_date_text_sql, parse_date_sql
    from effortlens.functions.values import effort_value_sql

    dates = spark.createDataFrame([("2021/07/05\n",), ("2021-7-5",)], "t string")
    rows = dates.selectExpr(f"{parse_date_sql('t')} AS day", f"{normalize_date_text_sql('t')} AS text").collect()
    assert [(str(r.day), r.text) for r in rows] == [("None", None), ("2021-07-05", "2021/07/05")]
    efforts = spark.createDataFrame([("2d",), ("2f",), ("2.D ",), ("1e1",), (" 2 ",), (None,)], "t string")
    assert [r.v for r in efforts.selectExpr(f"{effort_value_sql('t')} AS v").collect()] == [None, None, None, 10.0, 2.0, None]
