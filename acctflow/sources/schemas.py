"""Fixed schemas of the three raw feeds and of the derived fact tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("onboard_date", T.DateType()),
    T.StructField("contract_tier", T.StringType()),
])

# Dates arrive as text; they are validated before they become dates.
BILLING_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("monthly_fee", MONEY),
    T.StructField("operational_cost", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SUPPORT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("tickets_opened", T.IntegerType()),
    T.StructField("sla_met_flag", T.IntegerType()),
    T.StructField("csat_score", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

SOURCE_SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "billing_events": BILLING_SCHEMA,
    "support_logs": SUPPORT_SCHEMA,
}

ACCOUNTS_COLUMNS = ACCOUNTS_SCHEMA.fieldNames()
BILLING_COLUMNS = BILLING_SCHEMA.fieldNames()
SUPPORT_COLUMNS = SUPPORT_SCHEMA.fieldNames()

# Column order of the monthly financials fact table.
FINANCIALS_COLUMNS = [
    "client_id", "client_name", "industry", "region", "contract_tier", "ym_month",
    "gross_revenue", "total_cost", "net_profit", "prior_month_revenue", "mom_growth_pct",
    "rolling_3m_avg_revenue", "cumulative_lifetime_revenue", "profit_margin_pct",
    "total_tickets", "avg_csat", "sla_breaches", "churn_risk_flag",
]

# The feature table adds these to the financials.
FEATURE_EXTRA_COLUMNS = [
    "lag_1_revenue", "lag_2_revenue", "rolling_3m_std", "tenure_months",
    "cost_to_revenue_ratio", "ticket_per_10k_rev", "contract_tier_code",
]
FEATURES_COLUMNS = FINANCIALS_COLUMNS + FEATURE_EXTRA_COLUMNS

# Model inputs, in the order the forecast uses them.
PREDICTOR_COLUMNS = [
    "gross_revenue", "lag_1_revenue", "lag_2_revenue", "rolling_3m_avg_revenue",
    "rolling_3m_std", "tenure_months", "avg_csat", "cost_to_revenue_ratio",
    "ticket_per_10k_rev", "contract_tier_code",
]
LABEL_COLUMN = "target_next_month_rev"
