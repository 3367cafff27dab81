"""Workflow statuses: which phases a status marks as done and as open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Phase name -> its flag column in the status matrix.
PHASE_FLAGS = {
    "analysis": "analysisFlag",
    "design": "designFlag",
    "coding": "codingFlag",
    "funcTest": "funcTestFlag",
    "flowTest": "flowTestFlag",
}
# A flag containing this mark means the phase is done in that status.
DONE_MARK = "是"
# A flag containing this mark means the phase is still open in that status.
OPEN_MARK = "否"


def done_column(phase: str) -> str:
    return f"{phase}Done"


def open_column(phase: str) -> str:
    return f"{phase}Open"


def status_classify(status_matrix: DataFrame) -> DataFrame:
    """One row per status text with a done and an open flag per phase.

    A flag such as ``是/否`` sets both, NULL or other text neither; blanks around the mark do
    not matter. A status listed twice combines its rows with OR.
    """
    flags = []
    for phase, flag in PHASE_FLAGS.items():
        text = F.col(flag)
        flags.append(F.bool_or(F.coalesce(text.contains(DONE_MARK), F.lit(False))).alias(done_column(phase)))
        flags.append(F.bool_or(F.coalesce(text.contains(OPEN_MARK), F.lit(False))).alias(open_column(phase)))
    return status_matrix.groupBy("status").agg(*flags)


def with_status_flags(issues: DataFrame, status_matrix: DataFrame) -> DataFrame:
    """Left-join the classified statuses onto issues by exact status text.

    Unknown and NULL statuses keep their rows with every flag false. The classified matrix
    has one row per status, so no issue row is multiplied; it is broadcast when small.
    """
    flags = status_classify(status_matrix).withColumnRenamed("status", "_status")
    joined = issues.join(flags, issues["issueStatus"] == flags["_status"], "left").drop("_status")
    names = [done_column(p) for p in PHASE_FLAGS] + [open_column(p) for p in PHASE_FLAGS]
    return joined.fillna(False, subset=names)


def status_gate(issues: DataFrame, status_matrix: DataFrame, phase: str = "design") -> DataFrame:
    """Issues whose status is known as done or as open for ``phase``: issueId, issueKey, issueStatus.

    A left-semi join to the statuses that qualify, so repeated matrix rows never multiply
    issue rows; unknown, NULL and neither-done-nor-open statuses are dropped.
    """
    qualifying = status_classify(status_matrix).filter(
        F.col(done_column(phase)) | F.col(open_column(phase))
    ).select(F.col("status").alias("issueStatus"))
    return issues.join(qualifying, "issueStatus", "left_semi").select(
        "issueId", "issueKey", "issueStatus"
    )


def status_coverage(issues: DataFrame, status_matrix: DataFrame) -> DataFrame:
    """Statuses in use with their row counts and whether the status matrix lists them.

    Counts are aggregated before the lookup join, so the join sees one row per status.
    """
    used = issues.groupBy(F.col("issueStatus").alias("status")).agg(F.count(F.lit(1)).alias("nRows"))
    known = status_matrix.select(F.col("status").alias("_known")).distinct()
    joined = used.join(known, used["status"] == known["_known"], "left")
    return joined.select("status", "nRows", F.col("_known").isNotNull().alias("listed"))
