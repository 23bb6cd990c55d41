import math

import pytest
from pyspark.sql import functions as F

from acctflow.operators.features import  text_to_number
from acctflow.sources.readers import apply_defaults, table_path

from compare import same_rows


def test_defaults_leave_delivered_columns_alone(spark, odd_dir):
    raw = spark.read.parquet(table_path(odd_dir, "billing_events"))
    read = apply_defaults(raw, "billing_events")
    ok, msg = same_rows([tuple(r) for r in read.collect()], [tuple(r) for r in raw.collect()])
    assert ok, msg
    assert read.where(F.col("payment_status").isNull()).count() > 0


def test_defaults_fill_absent_support_columns(spark, odd_dir):
    raw = spark.read.parquet(table_path(odd_dir, "support_logs")).drop("tickets_opened", "sla_met_flag")
    read = apply_defaults(raw, "support_logs")
    assert read.select("tickets_opened", "sla_met_flag").distinct().collect() == [(0, 1)]


def test_text_to_number(spark):
    # Made-up texts, including ones that look numeric to a float parser.
    texts = [("12.50",), (" -3.25 ",), ("n/a",), ("NaN",), ("",), ("Infinity",), (None,), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(text_to_number("t")).collect()]
    assert got[:2] == [12.5, -3.25]
    assert got[2:7] == [None] * 5
    assert all(v is None or not math.isnan(v) for v in got)
