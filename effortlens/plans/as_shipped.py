"""The monthly report with the original job's numbers, for reconciling with its old outputs.

The original job differs from ``workload_report`` in three ways, all reproduced here:

* dates are compared as text (``TEXT_DATES``), so ``2021/7/5`` is outside July;
* the two test-design sums were stacked without being merged, so a person-and-dimension
  key credited by both test-design rules gets two rows, which doubles its other 18 metrics
  (its test-design effort is the sum of both);
* lookups were joined as listed: a project listed with k distinct types gives k report
  rows, each with k times the effort (the person index carried every type and was joined
  to each credit), and repeated roster or leaver rows multiply rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.values import employee_number
from effortlens.operators.credits import effort_credits
from effortlens.operators.lookups import DEFAULT_RELEASE, leaver_lookup, roster_snapshot
from effortlens.operators.periods import MONTH_WINDOW, TEXT_DATES, Window
from effortlens.plans.report import PRODUCT_DEPARTMENT, finish_report
from effortlens.schema import METRICS, PERSON_KEY, REPORT_KEY
from effortlens.sources.tables import ReportInputs

TEST_DESIGN = "TestDesWl"


def as_shipped_report(
    inputs: ReportInputs,
    window: Window = MONTH_WINDOW,
    *,
    release: str = DEFAULT_RELEASE,
    product_dept: str = PRODUCT_DEPARTMENT,
) -> DataFrame:
    """The effort report as the original job computed it (see the module notes)."""
    credits = effort_credits(inputs.issues, inputs.status_matrix, window, dates=TEXT_DATES)
    sums = [F.expr(f"sum(CASE WHEN metric = '{m}' THEN effort END) AS {m}") for m in METRICS]
    both = F.expr("count_if(rule = '12a') > 0 AND count_if(rule = '12b') > 0").alias("_both")
    per_key = credits.groupBy(*PERSON_KEY).agg(*sums, both)
    doubled = per_key.withColumns(
        {m: F.when(F.col("_both"), F.col(m) * 2).otherwise(F.col(m)) for m in METRICS if m != TEST_DESIGN}
    )

    types = inputs.projects.select("projNo", "projType").distinct()
    fan = types.groupBy("projNo").agg(F.count(F.lit(1)).alias("_types"))
    typed = doubled.join(types, "projNo", "left").join(fan, "projNo", "left")
    typed = typed.withColumns({m: F.col(m) * F.coalesce(F.col("_types"), F.lit(1)) for m in METRICS})

    roster = roster_snapshot(inputs.roster, release).withColumnRenamed("team", "_team")
    leavers = leaver_lookup(inputs.members).withColumnRenamed("userNo", "_leaverNo").withColumnRenamed("dept", "_leaverDept")
    placed = typed.withColumn("_empNo", employee_number("person"))
    placed = placed.join(roster, placed["_empNo"] == roster["userNo"], "left")
    placed = placed.join(leavers, placed["_empNo"] == leavers["_leaverNo"], "left")
    placed = placed.withColumns({"dept": F.coalesce("dutyDept", "_leaverDept"), "team": F.col("_team")})

    keys = (*REPORT_KEY, "dept", "team", "projType")
    rolled = placed.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in METRICS])
    return finish_report(rolled, product_dept, filled=True)
