"""Monthly revenue, monthly support and the consolidated monthly financials.

Plan shape: both feeds are reduced to one row per client and month first
(partial aggregation on the map side, so a client holding a large share of the
rows never reaches one reducer as raw rows); the two reductions share their
hash partitioning on (client_id, ym_month) and join without a new exchange;
the client attributes then join on client_id, and the windows reuse that
partitioning. A window partition holds one row per billed month of one client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.expressions import (
    cents_to_double,
    churn_risk_flag,
    div_round_half_away,
    percent_hundredths,
    to_cents,
)
from acctflow.functions.sqltext import as_double, round_div
from acctflow.sources.load import KEPT_SOURCES_CTES
from acctflow.sources.schemas import FINANCIALS_COLUMNS

PAID_STATUS = "Paid"
ATTRIBUTES = ["client_id", "client_name", "industry", "region", "contract_tier"]


def paid_rows(billing: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Paid'; other spellings and null are not paid."""
    return billing.where(F.col("payment_status") == PAID_STATUS)


def is_paid() -> Column:
    """The same test as a column that is never null."""
    return F.coalesce(F.col("payment_status") == PAID_STATUS, F.lit(False))


def revenue_cents(billing_kept: DataFrame) -> DataFrame:
    """Paid revenue and cost per client and month, in cents."""
    return paid_rows(billing_kept).groupBy("client_id", "ym_month").agg(
        F.sum(to_cents("monthly_fee")).alias("revenue_c"),
        F.sum(to_cents("operational_cost")).alias("cost_c"),
    )


def monthly_revenue(billing_kept: DataFrame) -> DataFrame:
    """One row per client (as written) and month of paid billing: revenue, cost, profit."""
    r = revenue_cents(billing_kept)
    return r.select(
        "client_id", "ym_month",
        cents_to_double("revenue_c").alias("gross_revenue"),
        cents_to_double("cost_c").alias("total_cost"),
        cents_to_double(F.col("revenue_c") - F.col("cost_c")).alias("net_profit"),
    )


def support_parts(support_kept: DataFrame) -> DataFrame:
    """Support per client and month: ticket sum, score sum and count in cents, breaches."""
    return support_kept.groupBy("client_id", "ym_month").agg(
        F.sum(F.col("tickets_opened").cast("bigint")).alias("total_tickets"),
        F.sum(to_cents("csat_score")).alias("csat_sum_c"),
        F.count("csat_score").alias("csat_n"),
        F.count_if(F.col("sla_met_flag") == 0).alias("sla_breaches"),
    ).withColumn("avg_csat_c", div_round_half_away("csat_sum_c", "csat_n"))


def monthly_support(support_kept: DataFrame) -> DataFrame:
    """One row per client and month of support: tickets, mean score to 2 places, breaches."""
    s = support_parts(support_kept)
    return s.select(
        "client_id", "ym_month", "total_tickets",
        cents_to_double("avg_csat_c").alias("avg_csat"),
        F.col("sla_breaches").cast("bigint").alias("sla_breaches"),
    )


def client_attributes(accounts_kept: DataFrame) -> DataFrame:
    return accounts_kept.select(*ATTRIBUTES)


def financials_cents(accounts_kept: DataFrame, billing_kept: DataFrame,
                     support_kept: DataFrame) -> DataFrame:
    """The financials with money in cents and percentages in hundredths."""
    return financials_from_parts(revenue_cents(billing_kept), support_parts(support_kept), accounts_kept)


def financials_from_parts(rev: DataFrame, sup: DataFrame, accounts_kept: DataFrame) -> DataFrame:
    """The financials from per-month parts: revenue (revenue_c, cost_c) and support
    (total_tickets, avg_csat_c, sla_breaches), both keyed by client and month."""
    sup = sup.select("client_id", "ym_month", "total_tickets", "avg_csat_c", "sla_breaches")
    monthly = rev.select("client_id", "ym_month", "revenue_c", "cost_c").join(
        sup, ["client_id", "ym_month"], "left")
    joined = monthly.join(client_attributes(accounts_kept), "client_id", "inner")

    w = Window.partitionBy("client_id").orderBy("ym_month")
    last3 = w.rowsBetween(-2, Window.currentRow)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev_c = F.col("revenue_c")
    out = joined.select(
        *ATTRIBUTES, "ym_month", "revenue_c", "cost_c",
        F.coalesce(F.lag(rev_c, 1).over(w), F.lit(0).cast("bigint")).alias("prior_c"),
        F.sum(rev_c).over(last3).alias("_sum3"),
        F.count(rev_c).over(last3).alias("_n3"),
        F.sum(rev_c).over(running).alias("cumulative_c"),
        F.coalesce("total_tickets", F.lit(0).cast("bigint")).alias("total_tickets"),
        F.coalesce("avg_csat_c", F.lit(500).cast("bigint")).alias("avg_csat_c"),
        F.coalesce("sla_breaches", F.lit(0).cast("bigint")).alias("sla_breaches"),
    )
    prior = F.col("prior_c")
    growth = F.when(prior == 0, F.lit(0).cast("bigint")).otherwise(
        percent_hundredths(rev_c - prior, prior))
    out = out.withColumn("rolling_c", div_round_half_away("_sum3", "_n3")).drop("_sum3", "_n3")
    return out.withColumns({
        "growth_h": growth,
        "margin_h": percent_hundredths(rev_c - F.col("cost_c"), rev_c),
        "churn_risk_flag": churn_risk_flag("avg_csat_c", "sla_breaches", rev_c, prior),
    })


def financials_output(fc: DataFrame) -> DataFrame:
    """The 18 financials columns, money and percentages as doubles."""
    return fc.select(
        *ATTRIBUTES, "ym_month",
        cents_to_double("revenue_c").alias("gross_revenue"),
        cents_to_double("cost_c").alias("total_cost"),
        cents_to_double(F.col("revenue_c") - F.col("cost_c")).alias("net_profit"),
        cents_to_double("prior_c").alias("prior_month_revenue"),
        cents_to_double("growth_h").alias("mom_growth_pct"),
        cents_to_double("rolling_c").alias("rolling_3m_avg_revenue"),
        cents_to_double("cumulative_c").alias("cumulative_lifetime_revenue"),
        cents_to_double("margin_h").alias("profit_margin_pct"),
        F.col("total_tickets").cast("bigint").alias("total_tickets"),
        cents_to_double("avg_csat_c").alias("avg_csat"),
        F.col("sla_breaches").cast("bigint").alias("sla_breaches"),
        F.col("churn_risk_flag").cast("int").alias("churn_risk_flag"),
    ).select(*FINANCIALS_COLUMNS)


def monthly_financials(accounts_kept: DataFrame, billing_kept: DataFrame,
                       support_kept: DataFrame) -> DataFrame:
    """One validated row per client and billed month with growth, rolling, lifetime, margin and risk."""
    return financials_output(financials_cents(accounts_kept, billing_kept, support_kept))


# Reference SQL: paid revenue, cost and profit per client and month, in cents.
REVENUE_CENTS_CTE = """
revenue_cents AS (
    SELECT client_id, ym_month,
           SUM(CAST(monthly_fee * 100 AS BIGINT)) AS revenue_c,
           SUM(CAST(operational_cost * 100 AS BIGINT)) AS cost_c
    FROM kept_billing WHERE payment_status = 'Paid'
    GROUP BY client_id, ym_month
)"""

# Reference SQL: support per client and month, mean score in cents.
SUPPORT_PARTS_CTE = f"""
support_parts AS (
    SELECT client_id, ym_month,
           SUM(tickets_opened)::BIGINT AS total_tickets,
           {round_div("SUM(CAST(csat_score * 100 AS BIGINT))", "COUNT(csat_score)")} AS avg_csat_c,
           COUNT(*) FILTER (WHERE sla_met_flag = 0)::BIGINT AS sla_breaches
    FROM kept_support
    GROUP BY client_id, ym_month
)"""

MONTHLY_REVENUE_SQL = f"""
WITH {KEPT_SOURCES_CTES}, {REVENUE_CENTS_CTE}
SELECT client_id, ym_month, {as_double("revenue_c")} AS gross_revenue,
       {as_double("cost_c")} AS total_cost, {as_double("revenue_c - cost_c")} AS net_profit
FROM revenue_cents
"""

MONTHLY_SUPPORT_SQL = f"""
WITH {KEPT_SOURCES_CTES}, {SUPPORT_PARTS_CTE}
SELECT client_id, ym_month, total_tickets, {as_double("avg_csat_c")} AS avg_csat, sla_breaches
FROM support_parts
"""

# Reference SQL: the financials in cents, as a CTE named financials_cents.
FINANCIALS_CENTS_CTE = f"""
{REVENUE_CENTS_CTE},
{SUPPORT_PARTS_CTE},
financials_windowed AS (
    SELECT r.client_id, a.client_name, a.industry, a.region, a.contract_tier, r.ym_month,
           r.revenue_c, r.cost_c,
           COALESCE(LAG(r.revenue_c) OVER w, 0) AS prior_c,
           SUM(r.revenue_c) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sum3,
           COUNT(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
           SUM(r.revenue_c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_c,
           COALESCE(s.total_tickets, 0) AS total_tickets,
           COALESCE(s.avg_csat_c, 500) AS avg_csat_c,
           COALESCE(s.sla_breaches, 0) AS sla_breaches
    FROM revenue_cents r
    JOIN kept_accounts a ON a.client_id = r.client_id
    LEFT JOIN support_parts s ON s.client_id = r.client_id AND s.ym_month = r.ym_month
    WINDOW w AS (PARTITION BY r.client_id ORDER BY r.ym_month)
),
financials_cents AS (
    SELECT *,
           CASE WHEN prior_c = 0 THEN 0 ELSE {round_div("(revenue_c - prior_c) * 10000", "prior_c")} END AS growth_h,
           {round_div("sum3", "n3")} AS rolling_c,
           {round_div("(revenue_c - cost_c) * 10000", "revenue_c")} AS margin_h,
           CASE WHEN avg_csat_c < 300 OR sla_breaches >= 2 OR revenue_c * 100 < prior_c * 85
                THEN 1 ELSE 0 END AS churn_risk_flag
    FROM financials_windowed
)"""

# Reference SQL: the 18 financials columns, as a CTE named financials.
FINANCIALS_CTE = f"""
{FINANCIALS_CENTS_CTE},
financials AS (
    SELECT client_id, client_name, industry, region, contract_tier, ym_month,
           {as_double("revenue_c")} AS gross_revenue, {as_double("cost_c")} AS total_cost,
           {as_double("revenue_c - cost_c")} AS net_profit, {as_double("prior_c")} AS prior_month_revenue,
           {as_double("growth_h")} AS mom_growth_pct, {as_double("rolling_c")} AS rolling_3m_avg_revenue,
           {as_double("cumulative_c")} AS cumulative_lifetime_revenue,
           {as_double("margin_h")} AS profit_margin_pct,
           total_tickets::BIGINT AS total_tickets, {as_double("avg_csat_c")} AS avg_csat,
           sla_breaches::BIGINT AS sla_breaches, churn_risk_flag::INTEGER AS churn_risk_flag
    FROM financials_cents
)"""

MONTHLY_FINANCIALS_SQL = f"""
WITH {KEPT_SOURCES_CTES}, {FINANCIALS_CTE}
SELECT * FROM financials
"""
