"""Approximate aggregates for monitoring the feeds at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``): both merge partial sketches
from every partition, so they never move raw values to one task. Heavy
clients are found with exact per-client counts, which map-side aggregation
reduces to one row per client before any shuffle, and a threshold between
the must-report and must-not-report shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.operators.financials import paid_rows

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_active_clients(billing_kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month of paid billing: exact lines and an estimate of distinct clients."""
    return paid_rows(billing_kept).groupBy("ym_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_lines"),
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("approx_clients"),
    )


def revenue_quantiles(financials: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: client-months and approximate 10th, 50th and 90th revenue percentiles."""
    q = F.percentile_approx("gross_revenue", [0.1, 0.5, 0.9], accuracy)
    agg = financials.groupBy("ym_month").agg(F.count(F.lit(1)).cast("bigint").alias("clients"), q.alias("q"))
    return agg.select("ym_month", "clients", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def heavy_clients(billing: DataFrame, share: float = 0.0075) -> DataFrame:
    """Clients owning at least ``share`` of the rows that name a client, with their row counts."""
    named = billing.where(F.col("client_id").isNotNull())
    per = named.groupBy("client_id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_lines"))
    total = named.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("approx_lines") >= total * F.lit(share))


def column_profile(raw: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per table and column: exact rows and nulls, approximate distinct non-null values."""
    parts = []
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.approx_count_distinct(c, rsd).alias(f"{c}__distinct")]
        wide = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
            F.col(f"{c}__distinct").cast("bigint").alias("approx_distinct")) for c in df.columns]))
        parts.append(wide.select(rows.alias("s")).select(F.lit(table).alias("source_table"), "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
