"""The effort report for many accounting periods, written one folder per period, restartable.

Missing periods are computed in groups, each from one scan of the issues (see
``effort_credits_by_window``), and written as partitions ``periodStart=<date>`` of one output
folder with dynamic partition overwrite. After a group's commit its periods are marked as
finished, those without rows too. A rerun computes only unmarked periods, so a stop part way
through costs one group at most and duplicates nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.operators.periods import PARSED_DATES, Window, check_disjoint
from effortlens.plans.report import workload_report_by_window
from effortlens.schema import REPORT_COLUMNS
from effortlens.sources.stored import hadoop_path
from effortlens.sources.tables import ReportInputs

PERIOD_COLUMN = "periodStart"
# Folder of marks, one per finished period; a period without rows has no folder of its own.
FINISHED = "_finished"
# Periods computed from one scan and committed together: a year.
PERIODS_PER_COMMIT = 12


def _finished_periods(spark: SparkSession, output: str) -> set[dt.date]:
    """Start dates of the periods marked as finished under ``output``."""
    marks, fs = hadoop_path(spark, f"{output}/{FINISHED}")
    return {dt.date.fromisoformat(s.getPath().getName()) for s in fs.listStatus(marks)} if fs.exists(marks) else set()


def write_period_reports(
    inputs: ReportInputs, windows: list[Window], output: str, *, dates=PARSED_DATES, per_commit: int = PERIODS_PER_COMMIT
) -> list[Window]:
    """Write the report of every unfinished period of ``windows``; return those written."""
    spark = inputs.issues.sparkSession
    ordered = check_disjoint(list(windows))
    done = _finished_periods(spark, output)
    missing = [w for w in ordered if w.start not in done]
    for first in range(0, len(missing), per_commit):
        group = missing[first : first + per_commit]
        report = workload_report_by_window(inputs, group, dates=dates)
        writer = report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PERIOD_COLUMN).parquet(output)
        for window in group:
            mark, fs = hadoop_path(spark, f"{output}/{FINISHED}/{window.start.isoformat()}")
            fs.mkdirs(mark)
    return missing


def read_period_reports(spark: SparkSession, output: str) -> DataFrame:
    """All written periods as one table: periodStart, periodEnd, then the report columns."""
    stored = spark.read.option("basePath", output).parquet(output)
    return stored.select(F.col(PERIOD_COLUMN).cast("date").alias(PERIOD_COLUMN), "periodEnd", *REPORT_COLUMNS)
