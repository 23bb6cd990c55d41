"""Late files, changed masters, stops between two writes, files with different columns, and empty feeds."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from acctflow.operators import portfolio as pf
from acctflow.sources.readers import read_feed
from acctflow.sources.schemas import ACCOUNTS_SCHEMA, BILLING_SCHEMA


def bill(key, client, day, amount, loaded, status="Paid"):
    return key, client, day, D(amount), D(1), status, dt.datetime.fromisoformat(loaded)


def feed(spark, rows):
    return spark.createDataFrame(rows, BILLING_SCHEMA)


def client(spark, name="One"):
    return spark.createDataFrame([("C1", name, "Media", "Europe", dt.date(2023, 1, 1), "SMB")], ACCOUNTS_SCHEMA)


def revenue_by_month(df):
    return {r.ym_month: r.gross_revenue for r in df.collect()}


def test_defaults_are_decided_for_each_file(spark, tmp_path):
    rows = feed(spark, [bill(1, "C1", "2024-01-05", 5.0, "2024-01-06", "Failed"), bill(2, "C1", "2024-01-05", 5.0, "2024-01-06", None)])
    rows.coalesce(1).write.parquet(f"{tmp_path}/feed")
    feed(spark, [bill(3, "C1", "2024-01-05", 5.0, "2024-01-06")]).drop("payment_status").coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    read = read_feed(spark, f"{tmp_path}/feed", "billing_events")
    assert sorted((str(r[0]), r.payment_status) for r in read.collect()) == [("1", "Failed"), ("2", None), ("3", "Paid")]


def test_tier_changes_and_cohorts_by_hand(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    updates = spark.createDataFrame(
        [("A", "SMB", at(1), 1), ("A", None, at(2), 2), ("A", "Enterprise", at(3), 3), ("A", "SMB", at(4), 4), ("B", "SMB", at(1), 5), ("B", "SMB", at(2), 6)],
        "client_id string, contract_tier string, loaded_at timestamp, update_id long")
    assert [tuple(r) for r in pf.client_tier_changes(updates).collect()] == [("A", "SMB", "SMB", at(4))]
    fin = spark.createDataFrame([("A", "2024-01", 10.0), ("A", "2024-03", 5.0), ("B", "2024-01", 10.0), ("C", "2024-03", 0.0)], "client_id string, ym_month string, gross_revenue double")
    assert sorted(map(tuple, pf.cohort_retention(fin).collect())) == [
        ("2024-01", "2024-01", 0, 2, 2, 20.0, 1.0, 1.0), ("2024-01", "2024-03", 2, 2, 1, 5.0, 0.5, 0.25), ("2024-03", "2024-03", 0, 1, 1, 0.0, 1.0, None)]


def test_revenue_bridge_of_one_month_is_empty(spark):
    from acctflow.sources.schemas import FINANCIALS_COLUMNS
    row = {"client_id": "A", "ym_month": "2024-01", "gross_revenue": 10.0}
    fin = spark.createDataFrame([row], "client_id string, ym_month string, gross_revenue double")
    fin = fin.select(*[F.col(c) if c in row else F.lit(None).cast("double").alias(c) for c in FINANCIALS_COLUMNS])
    assert pf.revenue_bridge(fin).count() == 0
