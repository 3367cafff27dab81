"""Join types of the staff join, and plans: what runs before a report is read, and what is shuffled before it is grouped or sorted."""

from __future__ import annotations

import pytest

from conftest import data_dir
from effortlens import jobs
from effortlens.operators.snapshots import latest_snapshot


@pytest.mark.parametrize("how, columns", [("left", 6), ("right", 6), ("full", 6), ("left_semi", 3), ("left_anti", 3)])
def test_staff_join_of_every_type(spark, how, columns):
    joined = jobs.join_using(spark, data_dir("sf0.001"), how=how)
    assert len(joined.columns) == columns
    joined.count()


@pytest.mark.parametrize("job", [jobs.workload_report_monthly, jobs.workload_report_key_projects])
def test_building_a_report_reads_no_rows(spark, job):
    spark.sparkContext.setJobGroup("building", "building a report")
    job(spark, data_dir("sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("building") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setJobGroup("tests", "tests")
    # Reading a Parquet schema is one task; nothing else may run.
    assert all(tracker.getStageInfo(s).numTasks == 1 for s in stages)


@pytest.mark.parametrize(
    "job",
    [
        jobs.fill_missing_measures,
        jobs.metric_merge,
        jobs.org_rollup,
        jobs.total_all,
        jobs.person_index,
        jobs.project_type_enrich,
        jobs.total_development,
        jobs.total_test,
        jobs.role_attribution_join,
        jobs.total_other,
    ],
)
def test_people_are_grouped_only_once_their_issues_are_gathered(spark, capsys, job):
    # A plan is printed from its last step to its first.
    job(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("person#") < plan.index("REPARTITION_BY_NUM")


def test_snapshots_are_sorted_only_once_they_are_shuffled(spark, capsys):
    # A plan is printed from its last step to its first.
    rows = [(1, "old", 1), (1, "new", 2), (2, "only", 1), (None, "old", 1), (None, "new", 3)]
    latest = latest_snapshot(spark.createDataFrame(rows, "issueId long, summary string, updated long"))
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Sort [") < plan.index("Exchange")
    assert {tuple(row) for row in latest.collect()} == {(1, "new", 2), (2, "only", 1), (None, "new", 3)}
