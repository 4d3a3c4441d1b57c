"""Physical plans of the report queries: JVM-only expressions, pruned scans, no global windows."""

import pytest

from visitlens.plans import reports, visitors

REPORTS = [
    (visitors.top_buyers, 3), (visitors.visitor_summary, 3), (reports.daily_revenue_and_visits, 4),
    (reports.channel_revenue, 2), (reports.geography_report, 4), (reports.monthly_activity, 3),
    (reports.hourly_sessions, 2), (reports.value_counts, 11),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,max_columns", REPORTS)
def test_report_plans(spark, small_dir, query, max_columns):
    df = query(spark, small_dir)
    df.count()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    for line in scans:
        assert "split" in line
        read = line.split("ReadSchema: struct<", 1)[1] if "ReadSchema: struct<" in line else ""
        assert read and read.count(":") <= max_columns
    assert "SinglePartition" not in plan or "TakeOrderedAndProject" in plan
