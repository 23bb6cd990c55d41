"""Cleaning the financials and deriving the forecasting features.

Cleaning runs before the feature windows: months with negative or missing
revenue are dropped first, so ``prior_month_revenue`` (computed over all
billed months) and ``lag_1_revenue`` (over the kept months) can disagree. Every
window counts rows, not calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.expressions import tier_code
from acctflow.sources.schemas import FEATURES_COLUMNS, FINANCIALS_COLUMNS

# Values that stand in for missing figures before features are built.
IMPUTE_DEFAULTS = {
    "prior_month_revenue": 0.0,
    "mom_growth_pct": 0.0,
    "avg_csat": 4.5,
    "total_tickets": 0,
}


def impute_missing(fin: DataFrame) -> DataFrame:
    """Replace missing prior, growth, satisfaction and tickets by their stand-in values."""
    fills = {}
    for c, v in IMPUTE_DEFAULTS.items():
        dtype = dict(fin.dtypes)[c]
        fills[c] = F.coalesce(F.col(c), F.lit(v).cast(dtype))
    return fin.withColumns(fills)


def text_to_number(text: str | Column) -> Column:
    """Text that reads as a decimal number becomes that number; any other text becomes null.

    Going through a decimal keeps 'NaN' and 'Infinity' out: they are not decimal numbers.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t).try_cast("decimal(38,6)").cast("double")


def coerce_numeric(fin: DataFrame, columns=("gross_revenue", "total_cost", "net_profit")) -> DataFrame:
    """Money columns that arrive as text become doubles, unreadable text null."""
    return fin.withColumns({c: text_to_number(F.col(c).cast("string")) for c in columns})


def keep_condition() -> Column:
    """A month is kept when its revenue is present and not negative; zero stays."""
    rev = F.col("gross_revenue")
    return rev.isNotNull() & (rev >= 0) & ~F.isnan(rev)


def clean_financials(fin: DataFrame) -> DataFrame:
    """Impute, then drop months with negative or missing revenue."""
    return impute_missing(fin).where(keep_condition())


def cleaning_audit(fin: DataFrame) -> DataFrame:
    """One row: rows read, rows with negative revenue, rows with missing revenue, rows kept."""
    rev = F.col("gross_revenue")
    missing = rev.isNull() | F.isnan(rev)
    return fin.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~missing & (rev < 0)).alias("rows_negative"),
        F.count_if(missing).alias("rows_missing"),
    ).withColumn(
        "rows_kept", F.col("rows_read") - F.col("rows_negative") - F.col("rows_missing")
    ).select(
        *[F.col(c).cast("bigint").alias(c)
          for c in ["rows_read", "rows_negative", "rows_missing", "rows_kept"]]
    )


def add_features(clean: DataFrame) -> DataFrame:
    """Lags, volatility, tenure, ratios and tier code over each client's kept months."""
    w = Window.partitionBy("client_id").orderBy("ym_month")
    last3 = w.rowsBetween(-2, Window.currentRow)
    rev = F.col("gross_revenue")
    lag1 = F.coalesce(F.lag(rev, 1).over(w), rev)
    with_lags = clean.select(
        *FINANCIALS_COLUMNS,
        lag1.alias("lag_1_revenue"),
        F.lag(rev, 2).over(w).alias("_lag2"),
        F.coalesce(F.stddev_samp(rev).over(last3), F.lit(0.0)).alias("rolling_3m_std"),
        F.row_number().over(w).cast("int").alias("tenure_months"),
    )
    positive = F.col("gross_revenue") > 0
    return with_lags.select(
        *FINANCIALS_COLUMNS, "lag_1_revenue",
        F.coalesce("_lag2", "lag_1_revenue").alias("lag_2_revenue"),
        "rolling_3m_std", "tenure_months",
        F.when(positive, F.col("total_cost") / F.col("gross_revenue"))
        .otherwise(F.lit(0.0)).alias("cost_to_revenue_ratio"),
        F.when(positive, F.col("total_tickets") / F.col("gross_revenue") * F.lit(10000.0))
        .otherwise(F.lit(0.0)).alias("ticket_per_10k_rev"),
        tier_code("contract_tier").alias("contract_tier_code"),
    ).select(*FEATURES_COLUMNS)


def monthly_features(fin: DataFrame) -> DataFrame:
    """The feature table: cleaned financials plus the seven model features."""
    return add_features(clean_financials(fin))


# Reference SQL: the feature table, as a CTE named features over a CTE named financials.
FEATURES_CTE = """
features AS (
    SELECT client_id, client_name, industry, region, contract_tier, ym_month, gross_revenue,
           total_cost, net_profit, prior_month_revenue, mom_growth_pct, rolling_3m_avg_revenue,
           cumulative_lifetime_revenue, profit_margin_pct, total_tickets, avg_csat, sla_breaches,
           churn_risk_flag,
           COALESCE(LAG(gross_revenue) OVER w, gross_revenue) AS lag_1_revenue,
           COALESCE(LAG(gross_revenue, 2) OVER w, LAG(gross_revenue) OVER w, gross_revenue) AS lag_2_revenue,
           COALESCE(stddev_samp(gross_revenue) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0)
               AS rolling_3m_std,
           (row_number() OVER w)::INTEGER AS tenure_months,
           CASE WHEN gross_revenue > 0 THEN total_cost / gross_revenue ELSE 0.0 END AS cost_to_revenue_ratio,
           CASE WHEN gross_revenue > 0 THEN total_tickets / gross_revenue * 10000.0 ELSE 0.0 END
               AS ticket_per_10k_rev,
           (CASE contract_tier WHEN 'Enterprise' THEN 3 WHEN 'Mid-Market' THEN 2 ELSE 1 END)::INTEGER
               AS contract_tier_code
    FROM financials
    WHERE gross_revenue IS NOT NULL AND gross_revenue >= 0
    WINDOW w AS (PARTITION BY client_id ORDER BY ym_month)
)"""

CLEANING_AUDIT_TAIL = """
SELECT count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE gross_revenue < 0)::BIGINT AS rows_negative,
       count(*) FILTER (WHERE gross_revenue IS NULL)::BIGINT AS rows_missing,
       (count(*) - count(*) FILTER (WHERE gross_revenue < 0)
                 - count(*) FILTER (WHERE gross_revenue IS NULL))::BIGINT AS rows_kept
FROM financials
"""


def _with(tail: str) -> str:
    from acctflow.operators.financials import FINANCIALS_CTE
    from acctflow.sources.load import KEPT_SOURCES_CTES
    return f"WITH {KEPT_SOURCES_CTES}, {FINANCIALS_CTE}, {FEATURES_CTE}\n{tail}"


MONTHLY_FEATURES_SQL = _with("SELECT * FROM features")
CLEANING_AUDIT_SQL = _with(CLEANING_AUDIT_TAIL)
