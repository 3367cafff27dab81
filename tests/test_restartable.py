"""Streaming and restartable jobs: arrival order, late and repeated rows, and restarts."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalised
from conftest import data_dir
from effortlens import jobs
from effortlens.operators.periods import accounting_periods
from effortlens.plans.issue_states import as_states, state_table, states_over_time
from effortlens.plans.periods_batch import read_period_reports, write_period_reports
from effortlens.plans.report import workload_report, workload_report_by_window
from effortlens.sources.tables import load_report_inputs
from test_golden_report import golden_inputs


def _split_export(spark, folder: str, parts: int = 3) -> list[str]:
    """Write the sf0.001 issues as ``parts`` files: newest snapshots first, copies repeated.

    Later files hold older snapshots (late arrivals) and copies of earlier rows.
    """
    issues = spark.read.parquet(os.path.join(data_dir("sf0.001"), "issues.parquet"))
    ranked = issues.withColumn("_part", (F.dense_rank().over(
        __import__("pyspark.sql").sql.Window.partitionBy("issueId").orderBy(F.col("updated").desc())) - 1) % parts)
    paths = []
    for part in range(parts):
        chunk = ranked.filter(F.col("_part") == part).drop("_part")
        if part > 0:
            chunk = chunk.unionByName(ranked.filter(F.col("_part") == 0).drop("_part").limit(50))
        path = os.path.join(folder, f"issues-{part}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage_file(source: str, folder: str, number: int) -> None:
    part = next(f for f in os.listdir(source) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(source, part), os.path.join(folder, f"issues-{number}.parquet"))


def test_late_snapshots_split_stored_states(spark, scratch_dir):
    # Three exports of one made-up issue; the second arrives last.
    day = lambda n: dt.datetime(2021, 3, n)
    snapshots = [(1, "open", None, day(1)), (1, "done", None, day(5)), (1, "open", None, day(9)), (2, None, "x", day(2)), (2, None, "x", day(3))]
    frame = lambda rows: spark.createDataFrame(rows, "issueId long, issueStatus string, fpd string, updated timestamp")
    table = state_table(spark, scratch_dir)
    table.add(as_states(frame([snapshots[0], snapshots[2], snapshots[3], snapshots[4]])))
    states = lambda: sorted(((r.issueId, r.issueStatus, r.validFrom, r.validTo) for r in states_over_time(table.read()).collect()), key=str)
    assert states() == [(1, "open", day(1), None), (2, None, day(2), None)]
    for _ in range(2):
        table.add(as_states(frame([snapshots[1], snapshots[4]])))
        assert states() == [(1, "done", day(5), day(9)), (1, "open", day(1), day(5)), (1, "open", day(9), None), (2, None, day(2), None)]


def test_latest_stream_takes_an_export_that_is_a_folder_of_part_files(spark, scratch_dir):
    # Made-up snapshots of two issues; the newest of each comes first.
    day = lambda n: dt.datetime(2021, 3, n)
    rows = [(1, "new", day(9)), (2, "only", day(2)), (1, "old", day(1)), (2, "only", day(2))]
    spark.createDataFrame(rows, "issueId long, summary string, updated timestamp").repartition(3).write.parquet(f"{scratch_dir}/issues.parquet")
    latest = jobs.issues_latest_stream(spark, scratch_dir)
    assert sorted(map(tuple, latest.collect())) == [(1, "new", day(9)), (2, "only", day(2))]


def test_streamed_report_takes_exports_that_are_folders_of_part_files(spark, scratch_dir):
    inputs = golden_inputs(spark)
    for table in dataclasses.fields(inputs):
        getattr(inputs, table.name).repartition(3).write.parquet(f"{scratch_dir}/{table.name}.parquet")
    streamed = jobs.workload_report_streaming(spark, scratch_dir).collect()
    assert streamed and normalised(streamed) == normalised(workload_report(inputs).collect())


def test_period_reports_restart_without_redoing(spark, scratch_dir):
    inputs = load_report_inputs(spark, data_dir("sf0.001"))
    periods = accounting_periods(2021)
    output = os.path.join(scratch_dir, "periods")
    assert write_period_reports(inputs, periods[:5], output) == periods[:5]
    first = normalised(read_period_reports(spark, output).collect())
    assert write_period_reports(inputs, periods, output) == periods[5:]
    assert write_period_reports(inputs, periods, output) == []
    full = read_period_reports(spark, output)
    assert normalised(full.filter(F.col("periodStart") < periods[5].start).collect()) == first
    assert normalised(full.collect()) == normalised(workload_report_by_window(inputs, periods).collect())


def test_each_window_of_a_multi_window_report_equals_its_own_report(spark):
    inputs = load_report_inputs(spark, data_dir("odd"))
    periods = accounting_periods(2021)[4:8]
    together = workload_report_by_window(inputs, periods)
    for window in periods:
        one = together.filter(F.col("periodStart") == window.start).drop("periodStart", "periodEnd")
        assert normalised(one.collect()) == normalised(workload_report(inputs, window).collect())
