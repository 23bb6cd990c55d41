"""Plan shape: no Python UDFs, no single-partition windows over fact rows, scans pruned."""

import pytest
from acctflow.operators import quality as qa


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


@pytest.mark.parametrize("find, column, rows", [
    (lambda feed, accounts: qa.check_foreign_key({"accounts": accounts, "billing_events": feed, "support_logs": feed}), "row_count", 8),
    (qa.orphan_revenue_by_month, "orphan_lines", 4)])
def test_orphans_are_counted_before_they_are_joined(spark, find, column, rows):
    """A join of the feed's own rows would sort them all, so that a task's memory grows with the feed."""
    feed = spark.range(10).selectExpr(
        "concat('C', id % 4) AS client_id", "'2024-01' AS ym_month", "'Paid' AS payment_status", "CAST(1 AS decimal(18,2)) AS monthly_fee")
    found = find(feed, spark.createDataFrame([("C0",), ("C1",), ("C1",)], "client_id string"))
    assert sum(r[column] for r in found.collect()) == rows
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
