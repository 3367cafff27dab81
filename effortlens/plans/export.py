"""The effort report as a batch job from delivered CSV exports to a labelled CSV folder.

The five inputs arrive as GBK header CSV files in which every column is text. The job
checks that every column it reads is present (naming any that are missing), computes the
report and writes one CSV folder with a header, display labels and the two period-marker
columns; it fails if the output folder already exists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from effortlens.operators.periods import MONTH_WINDOW, PARSED_DATES, Window
from effortlens.plans.report import workload_report
from effortlens.sources.csv import EXPORT_ENCODING, named_table_scan
from effortlens.sources.sinks import csv_report_sink, read_report
from effortlens.sources.tables import REPORT_INPUT_COLUMNS, ReportInputs


def read_exports(
    spark: SparkSession, locations: Mapping[str, str], file_format: str = "csv", encoding: str = EXPORT_ENCODING
) -> ReportInputs:
    """The five report inputs, each read from every file of its logical name; each file's columns are checked by name."""
    scan = lambda name: named_table_scan(spark, name, locations, file_format, encoding, REPORT_INPUT_COLUMNS[name])
    return ReportInputs(**{name: scan(name) for name in REPORT_INPUT_COLUMNS})


def run_report_export(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    window: Window = MONTH_WINDOW,
    *,
    scope=None,
    dates=PARSED_DATES,
    file_format: str = "csv",
    encoding: str = EXPORT_ENCODING,
    output_encoding: str = "UTF-8",
) -> DataFrame:
    """Read the exports, compute the report for ``window``, write it to ``output`` and return the written rows."""
    inputs = read_exports(spark, locations, file_format, encoding)
    return write_report(workload_report(inputs, window, scope=scope, dates=dates), output, window, encoding=output_encoding)


def write_report(report: DataFrame, output: str, window: Window, *, encoding: str = "UTF-8") -> DataFrame:
    """Write a report as the labelled CSV folder ``output``, which must not exist, and return the written rows."""
    csv_report_sink(report, output, window, encoding=encoding)
    return read_report(report.sparkSession, output, encoding)
