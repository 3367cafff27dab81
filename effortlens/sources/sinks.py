"""Writing reports: labelled CSV export and time-stamped CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.functions.dates import quote
from effortlens.operators.periods import Window
from effortlens.schema import METRICS, TOTALS
from effortlens.sources.csv import csv_scan, write_csv

# Display labels of the report columns, in report column order.
REPORT_LABELS = {
    "person": "姓名",
    "dept": "所属部门",
    "team": "所属团队",
    "version": "所属版本",
    "projName": "项目名称",
    "projNo": "项目编号",
    "appShortName": "所属应用",
    "projType": "项目类型",
    "DemaAnalWl": "需求分析工作量",
    "DesignWl": "详细设计工作量",
    "CodingWl": "编码工作量",
    "FuncTestWl": "功能测试工作量",
    "FloTestWl": "流程测试工作量",
    "AutoUnitTestWl": "自动化单元测试工作量",
    "AutoFuncTestWl": "自动化功能测试工作量",
    "AutoProTestWl": "自动化流程测试工作量",
    "ProModifiWl": "问题修改工作量",
    "CodeRevWl": "代码复核工作量",
    "OverDesWl": "总体设计工作量",
    "TestDesWl": "测试设计工作量",
    "ProgramDesWl": "程序设计工作量",
    "CoordTestWl": "配合测试工作量",
    "OtherOverDesWl": "其他整体设计工作量",
    "ProManageWl": "项目管理工作量",
    "OtherOverManageWl": "其他整体管理工作量",
    "ManageSupWl": "管理支持工作量",
    "ResearchWl": "研究任务工作量",
    "devWL": "开发工作量",
    "testWL": "测试工作量",
    "otherWL": "其他工作量",
    "sumAll": "总工作量",
}
# Prefixes of the two empty columns whose names carry the window bounds ("start time", "end time").
START_MARKER = "开始时间"
END_MARKER = "结束时间"


def report_labels(report: DataFrame) -> DataFrame:
    """Rename report columns to their display labels; other columns keep their names."""
    return report.withColumnsRenamed({k: v for k, v in REPORT_LABELS.items() if k in report.columns})


def period_markers(report: DataFrame, window: Window, date_format: str = "%Y/%m/%d") -> DataFrame:
    """Add two empty (NULL) double columns named by the window's start and end."""
    return report.withColumns(
        {
            START_MARKER + window.start.strftime(date_format): F.lit(None).cast("double"),
            END_MARKER + window.end.strftime(date_format): F.lit(None).cast("double"),
        }
    )


def csv_report_sink(report: DataFrame, path: str, window: Window, encoding: str = "UTF-8") -> None:
    """Write the report as one CSV folder with a header, display labels and period markers.

    Fails if ``path`` exists. The folder holds one part per task; nothing is funnelled
    through a single task.
    """
    write_csv(period_markers(report_labels(report), window), path, encoding=encoding)


def read_report(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A folder written by ``csv_report_sink`` as the report it was: own column names, measures as numbers."""
    # Every task has written a file of its own, so reading whole files is as parallel as the report was.
    written = csv_scan(spark, path, encoding, multi_line=True)
    names = {label: name for name, label in REPORT_LABELS.items()}
    measures = METRICS + TOTALS
    return written.select(
        *[F.col(quote(c)).cast("double" if names[c] in measures else "string").alias(names[c]) for c in written.columns if c in names]
    )


def timestamped_path(folder: str, name: str, run_time: dt.datetime) -> str:
    """``folder`` + yyyyMMddHHmm of ``run_time`` + '_' + ``name`` + '.csv', with no separator added."""
    return f"{folder}{run_time.strftime('%Y%m%d%H%M')}_{name}.csv"


def csv_timestamped_sink(df: DataFrame, folder: str, name: str, run_time: dt.datetime) -> DataFrame:
    """Write ``df`` as header CSV to ``timestamped_path``; the scheme comes from ``folder``.

    Returns one row: path (the written location) and nRows (data rows read back).
    """
    path = timestamped_path(folder, name, run_time)
    write_csv(df, path)
    read_back = csv_scan(df.sparkSession, path)
    return read_back.agg(F.count(F.lit(1)).alias("nRows")).select(F.lit(path).alias("path"), "nRows")
