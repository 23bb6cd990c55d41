"""Approximate aggregates stay inside their error bounds against brute-force answers."""

import math

from pyspark.sql import functions as F

from acctflow.operators import sketches as sk
from acctflow.sources.readers import read_sources


def test_heavy_clients_bounds(spark, odd_dir):
    billing = read_sources(spark, odd_dir)["billing_events"]
    counts = {r.client_id: r.n for r in billing.where(F.col("client_id").isNotNull())
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.client_id: r.approx_lines for r in sk.heavy_clients(billing).collect()}
    for client, c in counts.items():
        if c >= 0.01 * n:
            assert client in got
        if c < 0.005 * n:
            assert client not in got
    for client, est in got.items():
        assert abs(est - counts[client]) <= 0.001 * n


def test_column_profile(spark, odd_dir):
    raw = read_sources(spark, odd_dir)
    prof = {(r.source_table, r.column_name): r for r in sk.column_profile(raw).collect()}
    for table, df in raw.items():
        total = df.count()
        for c in df.columns:
            exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
            r = prof[(table, c)]
            assert r.row_count == total
            assert r.null_count == df.where(F.col(c).isNull()).count()
            assert abs(r.approx_distinct - exact) <= 0.05 * exact + 1e-9
