"""Accounting for billed lines: where each amount ends up, and every client's account statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.expressions import cents_to_double, iso_date, to_cents, utc_date
from acctflow.functions.sqltext import as_double
from acctflow.operators.financials import is_paid
from acctflow.sources.load import KEPT_SOURCES_CTES, classify, sql_outcomes


def revenue_reconciliation(billing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines and amount of each load month by where they drop out before the reported revenue, or 'reported'.

    The lines are summed per client before the client master joins, so a client with very many lines is one row
    for each month and outcome there.
    """
    load_month = F.date_format(utc_date("loaded_at"), "yyyy-MM").alias("load_month")
    outcome = F.when((F.col("outcome") == "kept") & ~is_paid(), F.lit("unpaid")).otherwise(F.col("outcome")).alias("outcome")
    sums = classify(billing, "billing_events").groupBy("client_id", load_month, outcome).agg(
        F.count("*").alias("lines"), F.sum(to_cents("monthly_fee")).alias("amount_c"))
    masters = classify(accounts, "accounts").groupBy("client_id").agg(F.bool_or(F.col("outcome") == "kept").alias("accepted"))
    client = F.when(F.col("accepted").isNull(), "unknown_client").when(F.col("accepted"), "reported").otherwise("rejected_client")
    placed = sums.join(masters, "client_id", "left").withColumn(
        "outcome", F.when(F.col("outcome") == "kept", client).otherwise(F.col("outcome")))
    return placed.groupBy("load_month", "outcome").agg(
        F.sum("lines").alias("lines"), cents_to_double(F.coalesce(F.sum("amount_c"), F.lit(0))).alias("amount"))


def client_statements(billing_kept: DataFrame) -> DataFrame:
    """Every client's invoice lines in date order, with the paid and unpaid totals up to each line.

    Lines are ordered within a client's day only. What came before the day is a running sum over one row per
    client and day, so that no task has to order all lines of a large client.
    """
    fee = to_cents("monthly_fee")
    lines = billing_kept.withColumns({
        "transaction_date": iso_date("transaction_date"), "paid_c": F.when(is_paid(), fee).otherwise(0), "unpaid_c": F.when(is_paid(), 0).otherwise(fee)})
    earlier = Window.partitionBy("client_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("client_id", "transaction_date").agg(
        F.count("*").alias("n"), F.sum("paid_c").alias("paid"), F.sum("unpaid_c").alias("unpaid"))
    before = days.select("client_id", "transaction_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "paid", "unpaid")])
    order = [F.col(c).asc_nulls_last() for c in ("transaction_id", "loaded_at", "monthly_fee", "operational_cost", "payment_status")]
    day = Window.partitionBy("client_id", "transaction_date").orderBy(*order)
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.join(before, ["client_id", "transaction_date"]).select(
        "client_id", (F.col("n_before") + F.row_number().over(day)).alias("line_no"), "transaction_id", "transaction_date",
        "monthly_fee", "payment_status",
        cents_to_double(F.col("paid_before") + F.sum("paid_c").over(so_far)).alias("paid_to_date"),
        cents_to_double(F.col("unpaid_before") + F.sum("unpaid_c").over(so_far)).alias("unpaid_to_date"))


# Reference SQL: every line looks up its client.
REVENUE_RECONCILIATION_SQL = f"""
WITH {KEPT_SOURCES_CTES},
placed AS (
    SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, monthly_fee,
           CASE WHEN outcome <> 'kept' THEN outcome
                WHEN payment_status IS DISTINCT FROM 'Paid' THEN 'unpaid'
                WHEN client_id NOT IN (SELECT client_id FROM accounts WHERE client_id IS NOT NULL) THEN 'unknown_client'
                WHEN client_id NOT IN (SELECT client_id FROM kept_accounts) THEN 'rejected_client'
                ELSE 'reported' END AS outcome
    FROM ({sql_outcomes("billing_events")})
)
SELECT load_month, outcome, count(*)::BIGINT AS lines, coalesce(sum(monthly_fee), 0)::DOUBLE AS amount FROM placed GROUP BY ALL"""

# Reference SQL: one window over all lines of a client.
CLIENT_STATEMENTS_SQL = f"""
WITH {KEPT_SOURCES_CTES}
SELECT client_id, row_number() OVER w AS line_no, transaction_id, CAST(transaction_date AS DATE) AS transaction_date, monthly_fee, payment_status,
       {as_double("sum(CASE WHEN payment_status = 'Paid' THEN CAST(monthly_fee * 100 AS BIGINT) ELSE 0 END) OVER w")} AS paid_to_date,
       {as_double("sum(CASE WHEN payment_status = 'Paid' THEN 0 ELSE CAST(monthly_fee * 100 AS BIGINT) END) OVER w")} AS unpaid_to_date
FROM kept_billing
WINDOW w AS (PARTITION BY client_id ORDER BY transaction_date, transaction_id NULLS LAST, loaded_at NULLS LAST, monthly_fee, operational_cost,
             payment_status NULLS LAST ROWS UNBOUNDED PRECEDING)"""
