"""acctflow: recurring client-revenue analytics on Spark.

From a client master, a billing feed and a support feed the library builds a
validated monthly fact table per client (revenue, growth, rolling and lifetime
revenue, margin, churn-risk flag), a feature table for forecasting, portfolio
KPIs and ranked lists, a next-month revenue forecast with a random forest, and
report tables. Every step is a DataFrame transformation, so the same code runs
on one machine or on a cluster.
"""

__version__ = "0.1.0"
