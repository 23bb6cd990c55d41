"""Views along two times: when something was billed or held, and when it was delivered.

Each reduces the feeds before it orders them, so that a client with very many rows is no
longer one large group: to one row per client and day, or per pair of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.functions.expressions import cents_to_double, churn_risk_flag, div_round_half_away, iso_date, to_cents, utc_date
from acctflow.functions.sqltext import as_double, round_div, valid_date
from acctflow.operators.financials import is_paid, paid_rows
from acctflow.operators.merge import read_or_empty
from acctflow.sources.load import FEED_RULES, KEPT_SOURCES_CTES, distinct_versions, passes_rules

#: Month texts after every calendar month: the latest state, and the end of what still holds.
LATEST, OPEN = "9999-98", "9999-99"
VERSIONED = ["client_name", "industry", "region", "onboard_date", "contract_tier"]


def load_month() -> Column:
    return F.date_format(utc_date("loaded_at"), "yyyy-MM")


def revenue_vintages(billing: DataFrame) -> DataFrame:
    """Paid lines and revenue of every invoice month as they stood at the end of each load month.

    An invoice version adds its amount in the month it was loaded and takes it back in the month
    that the next version was; a running sum over these entries gives every month end.
    """
    versions, order = distinct_versions(billing, "billing_events")
    # The order is newest first: the row before is the version that replaced this one.
    versions = versions.withColumn("added", load_month()).withColumn("taken_back", F.lag("added").over(order))
    versions = versions.where(F.col("taken_back").isNull() | (F.col("taken_back") > F.col("added")))
    entry = lambda month, sign: F.struct(F.col(month).alias("as_of_month"), F.lit(sign).alias("sign"))
    entries = paid_rows(versions.where(passes_rules("billing_events"))).select(
        F.substring("transaction_date", 1, 7).alias("ym_month"), to_cents("monthly_fee").alias("fee_c"),
        F.inline(F.array(entry("added", 1), entry("taken_back", -1))))
    changes = entries.where("as_of_month IS NOT NULL").groupBy("ym_month", "as_of_month").agg(
        F.sum("sign").alias("lines"), F.sum(F.col("fee_c") * F.col("sign")).alias("revenue_c"))

    # From here on there is one row per pair of months.
    months = billing.agg(F.sort_array(F.collect_set(load_month()))).scalar()
    grid = changes.groupBy("ym_month").agg(F.min("as_of_month").alias("first")).withColumn("as_of_month", F.explode(months))
    by_month = Window.partitionBy("ym_month").orderBy("as_of_month")
    stood = grid.where("as_of_month >= first").join(changes, ["ym_month", "as_of_month"], "left").select(
        "ym_month", "as_of_month", *[F.coalesce(F.sum(c).over(by_month), F.lit(0)).alias(c) for c in ("lines", "revenue_c")])
    return stood.select(
        "ym_month", "as_of_month", "lines", cents_to_double("revenue_c").alias("revenue"),
        cents_to_double(F.col("revenue_c") - F.lag("revenue_c").over(by_month)).alias("revision"))


def monthly_changes(feed: DataFrame, table: str, counts: Column, **amounts: Column) -> DataFrame:
    """Changes of each client's monthly sums by the month ``as_of`` at whose end they are first known.

    A version of an invoice or record adds its amounts in the month it was loaded and takes them back in
    the month that its next version was. Of a row without a load time only the latest state knows.
    """
    versions, order = distinct_versions(feed, table)
    versions = versions.withColumn("added", F.coalesce(load_month(), F.lit(LATEST))).withColumn("taken_back", F.lag("added").over(order))
    versions = versions.where("taken_back IS NULL OR taken_back > added").where(passes_rules(table) & counts)
    entry = lambda month, sign: F.struct(F.col(month).alias("as_of"), F.lit(sign).alias("sign"))
    entries = versions.select("client_id", F.substring(FEED_RULES[table]["date"], 1, 7).alias("ym_month"),
                              *[a.alias(name) for name, a in amounts.items()], F.inline(F.array(entry("added", 1), entry("taken_back", -1))))
    return entries.where("as_of IS NOT NULL").groupBy("client_id", "ym_month", "as_of").agg(
        F.sum("sign").alias("lines"), *[F.coalesce(F.sum(F.col(name) * F.col("sign")), F.lit(0)).alias(name) for name in amounts])


def report_restatements(billing: DataFrame, support: DataFrame, accounts_kept: DataFrame) -> DataFrame:
    """Client months whose revenue or churn flag has changed since the month's own end, when it was reported.

    Both reports come from one pass over the feeds. After it there is one row per client, month and change,
    however many lines a client has.
    """
    changes = monthly_changes(billing, "billing_events", is_paid(), revenue_c=to_cents("monthly_fee"))
    by_month = Window.partitionBy("client_id", "ym_month").orderBy("as_of")
    stood = changes.select(
        "client_id", F.struct("ym_month", F.col("as_of").alias("since"), F.coalesce(F.lead("as_of").over(by_month), F.lit(OPEN)).alias("until"),
                              F.sum("revenue_c").over(by_month).alias("revenue_c")).alias("own"), F.sum("lines").over(by_month).alias("lines"))
    # A client's states are few: at most one per pair of months.
    known = stood.where("lines > 0").groupBy("client_id").agg(F.collect_list("own").alias("known"))
    holds = lambda state, at: (state["since"] <= at) & (state["until"] > at)
    reports = known.select("client_id", "known", F.explode("known").alias("own")).select(
        "*", F.explode(F.array(F.col("own.ym_month"), F.lit(LATEST))).alias("at")).where(holds(F.col("own"), F.col("at")))
    earlier = F.filter("known", lambda k: (k["ym_month"] < F.col("own.ym_month")) & holds(k, F.col("at")))
    reports = reports.select("client_id", "own.ym_month", "own.revenue_c", (F.col("at") == LATEST).alias("current"),
                             F.coalesce(F.array_max(earlier)["revenue_c"], F.lit(0)).alias("prior_c"))

    scored = F.col("csat_score").isNotNull()
    helped = monthly_changes(support, "support_logs", F.lit(True), csat_c=to_cents("csat_score"), csat_n=scored.cast("int"),
                             breaches=F.coalesce(F.col("sla_met_flag") == 0, F.lit(False)).cast("int"))
    helped = helped.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("current")).where("current OR as_of <= ym_month")
    helped = helped.groupBy("client_id", "ym_month", "current").agg(*[F.sum(c).alias(c) for c in ("csat_c", "csat_n", "breaches")])

    csat = F.coalesce(div_round_half_away("csat_c", "csat_n"), F.lit(500))
    flag = churn_risk_flag(csat, F.coalesce("breaches", F.lit(0)), "revenue_c", "prior_c")
    figures = reports.join(helped, ["client_id", "ym_month", "current"], "left").withColumn("flag", flag)
    figures = figures.join(accounts_kept.select("client_id"), "client_id", "left_semi")
    of = lambda current, c: F.max(F.when(F.col("current") == current, F.col(c)))
    both = figures.groupBy("client_id", "ym_month").agg(
        cents_to_double(of(False, "revenue_c")).alias("published_revenue"), cents_to_double(of(True, "revenue_c")).alias("current_revenue"),
        of(False, "flag").alias("published_flag"), of(True, "flag").alias("current_flag"))
    return both.where("NOT (published_revenue <=> current_revenue AND published_flag <=> current_flag)")


def tier_revenue_history(billing_kept: DataFrame, updates: DataFrame) -> DataFrame:
    """Paid revenue per month and contract tier, by the tier that the client had on the invoice date.

    Both tables are reduced to a row per client and day and merged in time order; each billing day
    takes the last tier delivered up to it, or else the client's first. Clients without a
    delivered tier are left out.
    """
    billed = paid_rows(billing_kept).groupBy("client_id", iso_date("transaction_date").alias("day")).agg(
        F.count("*").alias("lines"), F.sum(to_cents("monthly_fee")).alias("revenue_c"))
    order = F.struct("loaded_at", "update_id")
    tiers = updates.where("contract_tier IS NOT NULL").groupBy("client_id", utc_date("loaded_at").alias("day")).agg(
        F.min_by("contract_tier", order).alias("first_tier"), F.max_by("contract_tier", order).alias("last_tier"))
    merged = billed.unionByName(tiers, allowMissingColumns=True)
    client = Window.partitionBy("client_id").orderBy("day")
    # Rows of one day are peers, so an update counts for the invoices of its own day.
    held = F.last("last_tier", ignorenulls=True).over(client.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("first_tier", ignorenulls=True).over(client.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = merged.withColumn("contract_tier", F.coalesce(held, first)).where("lines IS NOT NULL AND contract_tier IS NOT NULL")
    month = F.date_format("day", "yyyy-MM").alias("ym_month")
    per_client = placed.groupBy("client_id", month, "contract_tier").agg(F.sum("lines").alias("lines"), F.sum("revenue_c").alias("revenue_c"))
    return per_client.groupBy("ym_month", "contract_tier").agg(
        F.sum("lines").alias("lines"), cents_to_double(F.sum("revenue_c")).alias("revenue"), F.count("*").alias("clients"))


def client_versions(states: DataFrame) -> DataFrame:
    """Fold each client's states in time order: neighbouring equal ones become a version with its period.

    states has ``client_id``, the attributes, ``loaded_at`` and ``update_id``. Of states with one
    load time the greatest ``update_id`` counts.
    """
    state = F.struct(*VERSIONED)
    latest = states.groupBy("client_id", "loaded_at").agg(F.max_by(state, F.coalesce("update_id", F.lit(-(1 << 63)))).alias("state"))
    client = Window.partitionBy("client_id").orderBy("loaded_at")
    changed = latest.withColumn("before", F.lag("state").over(client)).where("before IS NULL OR before <> state")
    until = F.lead("loaded_at").over(client)
    return changed.select(
        "client_id", "state.*", F.col("loaded_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


class ClientDimension:
    """A stored table of client versions that loads of the master feed update.

    The table has two places. A load writes the one that isn't in use, then records it as the
    current one, so a stop at any time leaves a whole table. Rejected rows go to a quarantine.
    Loads come in the order of their load times; applying one again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _loads(self) -> int:
        """How many loads have been applied."""
        return read_or_empty(self.spark, f"{self.root}/loads", "load bigint").agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]

    def _place(self, load: int) -> str:
        return f"{self.root}/versions-{load % 2}"

    def apply(self, updates: DataFrame) -> None:
        """Merge the rows of one or more load times."""
        load = self._loads() + 1
        whole = F.lit(True)
        for column in VERSIONED:
            whole = whole & F.col(column).isNotNull()
        updates.where(~whole).distinct().write.mode("overwrite").parquet(f"{self.root}/quarantine/load={load}")
        states = updates.where(whole).select("client_id", *VERSIONED, "loaded_at", "update_id")
        if load > 1:
            known = self.spark.read.parquet(self._place(load - 1)).withColumnRenamed("valid_from", "loaded_at")
            states = states.unionByName(known.select("client_id", *VERSIONED, "loaded_at"), allowMissingColumns=True)
        client_versions(states).write.mode("overwrite").parquet(self._place(load))
        self.spark.createDataFrame([(load,)], "load bigint").write.mode("append").parquet(f"{self.root}/loads")

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(self._place(self._loads()))


# Reference SQL: the load rules applied to the rows loaded up to the end of each load month.
REVENUE_VINTAGES_SQL = f"""
WITH raw AS (SELECT DISTINCT *, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS m FROM billing_events),
months AS (SELECT DISTINCT m AS as_of_month FROM raw),
current_rows AS (
    SELECT as_of_month, raw.* FROM months JOIN raw ON m <= as_of_month
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY as_of_month, transaction_id ORDER BY loaded_at DESC, client_id NULLS FIRST, transaction_date NULLS FIRST,
        monthly_fee NULLS FIRST, operational_cost NULLS FIRST, payment_status NULLS FIRST) = 1
),
paid AS (
    SELECT as_of_month, substr(transaction_date, 1, 7) AS ym_month, count(*) AS lines, sum(CAST(monthly_fee * 100 AS BIGINT)) AS c
    FROM current_rows
    WHERE payment_status = 'Paid' AND client_id IS NOT NULL AND monthly_fee IS NOT NULL AND operational_cost IS NOT NULL
      AND regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(transaction_date AS DATE) IS NOT NULL
    GROUP BY ALL
),
stood AS (
    SELECT ym_month, m.as_of_month, coalesce(p.lines, 0)::BIGINT AS lines, coalesce(c, 0)::BIGINT AS c
    FROM (SELECT ym_month, min(as_of_month) AS first FROM paid GROUP BY 1) f
    JOIN months m ON m.as_of_month >= first LEFT JOIN paid p USING (ym_month, as_of_month)
)
SELECT ym_month, as_of_month, lines, {as_double("c")} AS revenue,
       {as_double("c - lag(c) OVER (PARTITION BY ym_month ORDER BY as_of_month)")} AS revision
FROM stood"""

# Reference SQL: every billing line looks up its client's tier.
TIER_REVENUE_HISTORY_SQL = f"""
WITH {KEPT_SOURCES_CTES},
updates AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM account_updates WHERE contract_tier IS NOT NULL),
days AS (SELECT DISTINCT client_id, transaction_date FROM kept_billing WHERE payment_status = 'Paid'),
held AS (
    SELECT d.client_id, d.transaction_date,
           coalesce(arg_max(u.contract_tier, (u.loaded_at, u.update_id)) FILTER (WHERE u.day <= CAST(d.transaction_date AS DATE)),
                    arg_min(u.contract_tier, (u.loaded_at, u.update_id))) AS contract_tier
    FROM days d JOIN updates u USING (client_id) GROUP BY ALL
)
SELECT ym_month, contract_tier, count(*)::BIGINT AS lines, {as_double("sum(CAST(monthly_fee * 100 AS BIGINT))")} AS revenue,
       count(DISTINCT client_id)::BIGINT AS clients
FROM kept_billing JOIN held USING (client_id, transaction_date) WHERE payment_status = 'Paid' GROUP BY ALL"""

# Reference SQL: all updates at once.
CLIENT_DIMENSION_SQL = f"""
WITH states AS (
    SELECT DISTINCT client_id, {", ".join(VERSIONED)}, loaded_at, update_id FROM account_updates
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in VERSIONED)}
    QUALIFY row_number() OVER (PARTITION BY client_id, loaded_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY ({", ".join(VERSIONED)}) IS DISTINCT FROM lag(({", ".join(VERSIONED)})) OVER (PARTITION BY client_id ORDER BY loaded_at)
)
SELECT client_id, {", ".join(VERSIONED)}, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY client_id ORDER BY loaded_at)"""

# The rows of a feed that count at the end of each month.
_ROWS_KNOWN = """SELECT cut, f.* FROM cuts JOIN (SELECT DISTINCT * FROM {table}) f
        ON cut = '9999-98' OR strftime(f.loaded_at AT TIME ZONE 'UTC', '%Y-%m') <= cut
    QUALIFY {id} IS NULL OR row_number() OVER (PARTITION BY cut, {id} ORDER BY loaded_at DESC NULLS LAST, {rest}) = 1"""

# Reference SQL: the financials built anew over the rows known at the end of every month.
REPORT_RESTATEMENTS_SQL = f"""
WITH {KEPT_SOURCES_CTES},
cuts AS (SELECT DISTINCT substr(transaction_date, 1, 7) AS cut FROM billing_events WHERE {valid_date("transaction_date")} UNION SELECT '9999-98'),
bills AS ({_ROWS_KNOWN.format(table="billing_events", id="transaction_id", rest="client_id NULLS FIRST, transaction_date NULLS FIRST, monthly_fee NULLS FIRST, operational_cost NULLS FIRST, payment_status NULLS FIRST")}),
logs AS ({_ROWS_KNOWN.format(table="support_logs", id="log_id", rest="client_id NULLS FIRST, log_date NULLS FIRST, tickets_opened NULLS FIRST, sla_met_flag NULLS FIRST, csat_score NULLS FIRST")}),
sums AS (
    SELECT cut, client_id, substr(transaction_date, 1, 7) AS ym_month, sum(CAST(monthly_fee * 100 AS BIGINT)) AS c
    FROM bills WHERE payment_status = 'Paid' AND monthly_fee IS NOT NULL AND operational_cost IS NOT NULL AND {valid_date("transaction_date")}
    GROUP BY ALL
),
revenue AS (SELECT *, coalesce(lag(c) OVER (PARTITION BY cut, client_id ORDER BY ym_month), 0) AS prior FROM sums),
help AS (
    SELECT cut, client_id, substr(log_date, 1, 7) AS ym_month, {round_div("sum(CAST(csat_score * 100 AS BIGINT))", "count(csat_score)")} AS csat,
           count(*) FILTER (WHERE sla_met_flag = 0) AS breaches
    FROM logs WHERE {valid_date("log_date")} AND (csat_score IS NULL OR csat_score BETWEEN 1 AND 5) GROUP BY ALL
),
reports AS (
    SELECT cut, client_id, ym_month, {as_double("c")} AS revenue,
           CASE WHEN coalesce(csat, 500) < 300 OR coalesce(breaches, 0) >= 2 OR c * 100 < prior * 85 THEN 1 ELSE 0 END AS flag
    FROM revenue LEFT JOIN help USING (cut, client_id, ym_month) WHERE client_id IN (SELECT client_id FROM kept_accounts)
)
SELECT client_id, ym_month, p.revenue AS published_revenue, c.revenue AS current_revenue, p.flag AS published_flag, c.flag AS current_flag
FROM (SELECT * FROM reports WHERE cut = ym_month) p FULL JOIN (SELECT * FROM reports WHERE cut = '9999-98') c USING (client_id, ym_month)
WHERE (p.revenue, p.flag) IS DISTINCT FROM (c.revenue, c.flag)"""
