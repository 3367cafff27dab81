"""CSV sources and sinks: encodings, logical-name scans, the labelled export and file names."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalised
from effortlens.plans.export import run_report_export
from effortlens.sources.csv import csv_scan, csv_scan_gbk, named_table_scan, write_csv
from effortlens.sources.sinks import REPORT_LABELS, csv_timestamped_sink, timestamped_path
from effortlens.sources.tables import MissingColumnsError, read_table
from effortlens.operators.periods import MONTH_WINDOW
from effortlens.plans.report import workload_report
from conftest import data_dir
from test_golden_report import golden_inputs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def export_files(df, folder: str, name: str, encoding: str = "GBK") -> None:
    """Write ``df`` as CSV files named ``<name>-<n>.csv`` in ``folder``, as an export delivers them."""
    staging = os.path.join(folder, f"_{name}")
    write_csv(df, staging, encoding=encoding)
    parts = sorted(f for f in os.listdir(staging) if f.endswith(".csv"))
    for number, part in enumerate(parts):
        os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}-{number}.csv"))


def test_gbk_round_trip(spark, scratch_dir):
    table = spark.createDataFrame(
        [("100000001", "杭州开发一部", "账户组", "2020年9月份版本"), ("100000001", "杭州开发一部", "账户组", "2020年9月份版本"),
         ("100000002", None, "测试, 一组", '带"引号"的版本'), ("100000003", "多行\n文本", None, "2020年8月份版本")],
        "userNo string, dutyDept string, team string, version string",
    )
    path = os.path.join(scratch_dir, "roster")
    write_csv(table, path, encoding="GBK")
    assert _rows(csv_scan_gbk(spark, path)) == _rows(table)
    written = b""
    for part in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        with open(os.path.join(path, part), "rb") as handle:
            written += handle.read()
    assert "杭州开发一部".encode("gbk") in written


def test_csv_scan_keeps_text_exactly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dept_order.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("dutyDept,deptNo\n杭州产品部,10\n 云计算实验室 ,02\n杭州产品部,10\n,3\n")
    df = csv_scan(spark, path)
    assert df.columns == ["dutyDept", "deptNo"]
    assert dict(df.dtypes) == {"dutyDept": "string", "deptNo": "string"}
    assert _rows(df.fillna("<null>")) == sorted(
        [("杭州产品部", "10"), (" 云计算实验室 ", "02"), ("杭州产品部", "10"), ("<null>", "3")]
    )


def test_named_table_scan_reads_every_file_of_a_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    for name, rows in (("issues_a.csv", "k,v\n1,x\n2,y\n"), ("issues_b.csv", "k,v\n2,y\n"), ("projects.csv", "k,v\n9,z\n")):
        with open(os.path.join(folder, name), "w", encoding="gbk") as handle:
            handle.write(rows)
    df = named_table_scan(spark, "issues", {"issues": folder}, "csv")
    assert _rows(df) == [("1", "x"), ("2", "y"), ("2", "y")]
    by_path = named_table_scan(spark, os.path.join(folder, "projects.csv"), {}, "csv")
    assert _rows(by_path) == [("9", "z")]


def test_timestamped_sink(spark, scratch_dir):
    folder = scratch_dir.rstrip("/") + "/"
    run_time = dt.datetime(2021, 7, 26, 8, 5)
    assert timestamped_path("/out/", "dept", run_time) == "/out/202107260805_dept.csv"
    table = read_table(spark, data_dir("sf0.001"), "dept_order")
    result = csv_timestamped_sink(table, folder, "dept", run_time).collect()
    assert [(r.path, r.nRows) for r in result] == [(folder + "202107260805_dept.csv", table.count())]
    with pytest.raises(Exception):
        csv_timestamped_sink(table, folder, "dept", run_time)


def test_report_export_job(spark, scratch_dir):
    inputs = golden_inputs(spark)
    exports = os.path.join(scratch_dir, "exports")
    for name in ("issues", "status_matrix", "projects", "roster", "members"):
        table = getattr(inputs, name)
        export_files(table.drop("updated") if name == "issues" else table, exports, name)
    locations = {name: exports for name in ("issues", "status_matrix", "projects", "roster", "members")}
    output = os.path.join(scratch_dir, "report")
    computed = run_report_export(spark, locations, output)
    written = csv_scan(spark, output)
    labels = [REPORT_LABELS[c] for c in computed.columns]
    assert written.columns == labels + ["开始时间2021/06/26", "结束时间2021/07/25"]
    assert written.count() == workload_report(inputs, MONTH_WINDOW).count() == 3
    assert written.filter(written["开始时间2021/06/26"].isNotNull()).count() == 0
    assert normalised(computed.collect()) == normalised(workload_report(inputs, MONTH_WINDOW).collect())
    with pytest.raises(Exception):
        run_report_export(spark, locations, output)


def test_csv_without_line_breaks_in_cells_is_read_by_several_tasks(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("cast(id AS string) AS k", "'杭州\"开发\"一部, x' AS v", "if(id % 2 = 0, '', NULL) AS e")
    write_csv(rows.coalesce(1), f"{scratch_dir}/plain", "GBK")
    write_csv(rows.withColumn("v", F.lit("two\nlines")).coalesce(1), f"{scratch_dir}/broken", "GBK")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        plain, broken = csv_scan_gbk(spark, f"{scratch_dir}/plain"), csv_scan_gbk(spark, f"{scratch_dir}/broken")
        assert plain.select(F.spark_partition_id()).distinct().count() > 1
        assert normalised(plain.collect()) == normalised(rows.collect())
        assert broken.count() == 20_000 and broken.filter("v = 'two\nlines'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_every_parquet_file_must_have_the_required_columns(spark, scratch_dir):
    spark.range(2).selectExpr("id", "id AS fpd").write.parquet(f"{scratch_dir}/issues-1.parquet")
    spark.range(2).write.parquet(f"{scratch_dir}/issues-2.parquet")
    with pytest.raises(MissingColumnsError, match="issues-2.*fpd"):
        named_table_scan(spark, "issues", {"issues": scratch_dir}, required=["id", "fpd"])


def test_missing_columns_are_named(spark, scratch_dir):
    inputs = golden_inputs(spark)
    folder = os.path.join(scratch_dir, "bad")
    export_files(inputs.issues.drop("designFpd", "testEndDate", "updated"), folder, "issues")
    for name in ("status_matrix", "projects", "roster", "members"):
        export_files(getattr(inputs, name), folder, name)
    locations = {name: folder for name in ("issues", "status_matrix", "projects", "roster", "members")}
    with pytest.raises(MissingColumnsError, match="designFpd, testEndDate"):
        run_report_export(spark, locations, os.path.join(scratch_dir, "never"))


def test_csv_keeps_blanks_at_the_edges(spark, scratch_dir):
    from effortlens.sources.csv import csv_scan_gbk, write_csv

    rows = [(" 否", "x "), ("是 ", " ")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch_dir}/padded", "GBK")
    assert sorted(map(tuple, csv_scan_gbk(spark, f"{scratch_dir}/padded").collect())) == sorted(rows)


def test_csv_files_of_one_table_are_read_by_column_name(spark, scratch_dir):
    from effortlens.sources.csv import named_table_scan, write_csv

    write_csv(spark.createDataFrame([("1", "a")], "k string, v string").coalesce(1), f"{scratch_dir}/t_1.csv")
    write_csv(spark.createDataFrame([("b", "2", "new")], "v string, k string, extra string").coalesce(1), f"{scratch_dir}/t_2.csv")
    scan = named_table_scan(spark, "t", {"t": scratch_dir}, "csv", "UTF-8", required=["k", "v"])
    assert sorted((r.k, r.v, r.extra) for r in scan.collect()) == [("1", "a", None), ("2", "b", "new")]
    with pytest.raises(ValueError, match="extra"):
        named_table_scan(spark, "t", {"t": scratch_dir}, "csv", "UTF-8", required=["extra"])


def test_each_parquet_export_file_is_looked_at_once(spark, scratch_dir, monkeypatch):
    spark.range(4).repartition(4).selectExpr("id", "id AS a", "id AS b", "id AS c").write.parquet(f"{scratch_dir}/t.parquet")
    reads, read = [], type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths, **options: reads.append(paths) or read(self, *paths, **options))
    assert named_table_scan(spark, "t", {"t": scratch_dir}, required=("id", "a", "b", "c")).count() == 4
    files = [paths for paths in reads if paths[0].endswith("parquet") and "part-" in paths[0]]
    assert files and len(files) == len(set(files))
