"""Portfolio views over the fact tables: latest month, KPIs, trends, mixes and rankings.

Latest-month views compare ``ym_month`` with a scalar subquery over the same
table. They take a stored fact table, where the comparison prunes to one
month's files, or the stored ``last_rows`` of one, which hold the whole latest
month in one row per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.expressions import (
    cents_to_double,
    div_round_half_away,
    double_to_cents,
)
from acctflow.functions.sqltext import as_double, round_div
from acctflow.operators.ordering import with_positions
from acctflow.sources.schemas import FINANCIALS_COLUMNS


def latest_month(df: DataFrame):
    """The table-wide greatest month, as a scalar subquery column."""
    return df.agg(F.max("ym_month")).scalar()


def last_rows(df: DataFrame) -> DataFrame:
    """Each client's row of its own last month; the rows of the table-wide latest month are all among them.

    The window has the partitioning and order that built the table, so it adds no shuffle.
    """
    later = F.lead("ym_month").over(Window.partitionBy("client_id").orderBy("ym_month"))
    return df.withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")


def latest_rows(df: DataFrame, month: str | None = None) -> DataFrame:
    """Rows of the given month, by default the table-wide latest one.

    A client whose last row is earlier is absent, however recent its own data.
    """
    target = F.lit(month) if month is not None else latest_month(df)
    return df.where(F.col("ym_month") == target)


def latest_snapshot(features: DataFrame, month: str | None = None) -> DataFrame:
    return latest_rows(features, month)


def _cents(c: str):
    return double_to_cents(c)


def portfolio_kpis(features: DataFrame) -> DataFrame:
    """One row of latest-month KPIs: revenue, run rate, revenue per client, mean margin, counts."""
    latest = latest_rows(features)
    agg = latest.agg(
        F.max("ym_month").alias("latest_month"),
        F.sum(_cents("gross_revenue")).alias("rev_c"),
        F.count(F.lit(1)).alias("n"),
        F.sum(_cents("profit_margin_pct")).alias("margin_h"),
        F.count("profit_margin_pct").alias("margin_n"),
        F.count_if(F.col("churn_risk_flag") == 1).alias("risk"),
    )
    return agg.select(
        "latest_month",
        cents_to_double("rev_c").alias("total_monthly_revenue"),
        cents_to_double(F.col("rev_c") * 12).alias("annual_run_rate_arr"),
        cents_to_double(div_round_half_away("rev_c", "n")).alias("arpu"),
        cents_to_double(div_round_half_away("margin_h", "margin_n")).alias("avg_profit_margin_pct"),
        F.col("risk").cast("bigint").alias("churn_risk_clients"),
        F.col("n").cast("bigint").alias("active_clients"),
    )


def revenue_trend(financials: DataFrame) -> DataFrame:
    """Total revenue and billed clients per month, negative months included."""
    return financials.groupBy("ym_month").agg(
        cents_to_double(F.sum(_cents("gross_revenue"))).alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("client_count"),
    )


def industry_mix(financials: DataFrame) -> DataFrame:
    """Latest-month revenue and share of the month's total per industry."""
    per = latest_rows(financials).groupBy("industry").agg(
        F.sum(_cents("gross_revenue")).alias("rev_c"))
    # One row per industry: the window over the whole grouped result stays small.
    total = F.sum("rev_c").over(Window.partitionBy(F.lit(1)))
    return per.select(
        "industry",
        cents_to_double("rev_c").alias("revenue"),
        F.when(total != 0, F.col("rev_c").cast("double") / total.cast("double")).alias("share"),
    )


def at_risk_clients(features: DataFrame) -> DataFrame:
    """Flagged clients of the latest month with the figures behind the flag."""
    return latest_rows(features).where(F.col("churn_risk_flag") == 1).select(
        "client_id", "client_name", "gross_revenue", "avg_csat", "sla_breaches", "mom_growth_pct")


def top_growth_clients(features: DataFrame, k: int = 3) -> DataFrame:
    """The k fastest-growing clients of the latest month, ties by client_id."""
    return latest_rows(features).orderBy(
        F.col("mom_growth_pct").desc(), F.col("client_id").asc()
    ).limit(k).select("client_id", "client_name", "gross_revenue", "mom_growth_pct", "industry")


def revenue_ranking(financials: DataFrame) -> DataFrame:
    """Every latest-month client ranked by revenue, highest first, ties by client_id (ranks 1..n)."""
    latest = latest_rows(financials).select("client_id", "client_name", "gross_revenue")
    ranked = with_positions(
        latest, [F.col("gross_revenue").desc(), F.col("client_id").asc()], "revenue_rank")
    return ranked.select("client_id", "client_name", "gross_revenue",
                         F.col("revenue_rank").cast("int").alias("revenue_rank"))


def warehouse_listing(financials: DataFrame) -> DataFrame:
    """All financials rows by month, then revenue descending, then client."""
    return financials.select(*FINANCIALS_COLUMNS).orderBy(
        F.col("ym_month").asc(), F.col("gross_revenue").desc(), F.col("client_id").asc())


def client_history(features: DataFrame, client_id: str) -> DataFrame:
    """One client's rows in month order; matching is exact."""
    return features.where(F.col("client_id") == client_id).orderBy("ym_month")


def tier_kpis(features: DataFrame) -> DataFrame:
    """Latest-month clients, revenue, mean revenue, mean margin and at-risk count per tier text."""
    agg = latest_rows(features).groupBy("contract_tier").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum(_cents("gross_revenue")).alias("rev_c"),
        F.sum(_cents("profit_margin_pct")).alias("margin_h"),
        F.count("profit_margin_pct").alias("margin_n"),
        F.count_if(F.col("churn_risk_flag") == 1).alias("at_risk"),
    )
    return agg.select(
        "contract_tier",
        F.col("clients").cast("bigint").alias("clients"),
        cents_to_double("rev_c").alias("revenue"),
        cents_to_double(div_round_half_away("rev_c", "clients")).alias("arpu"),
        cents_to_double(div_round_half_away("margin_h", "margin_n")).alias("avg_profit_margin_pct"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
    )


def region_revenue_trend(financials: DataFrame) -> DataFrame:
    """Revenue, profit and billed clients per region and month."""
    return financials.groupBy("region", "ym_month").agg(
        cents_to_double(F.sum(_cents("gross_revenue"))).alias("revenue"),
        cents_to_double(F.sum(_cents("net_profit"))).alias("profit"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )


def segment_revenue_rollup(financials: DataFrame) -> DataFrame:
    """Latest-month revenue over every subset of industry, region and tier (null means all)."""
    return latest_rows(financials).cube("industry", "region", "contract_tier").agg(
        cents_to_double(F.sum(_cents("gross_revenue"))).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.count_if(F.col("churn_risk_flag") == 1).cast("bigint").alias("at_risk"),
    )


def revenue_concentration(financials: DataFrame, tops=(1, 10, 100)) -> DataFrame:
    """Share of latest-month revenue held by the largest clients, and the concentration index."""
    positive = latest_rows(financials).where(F.col("gross_revenue") > 0)
    biggest = max(tops)
    top = positive.orderBy(F.col("gross_revenue").desc(), F.col("client_id")).limit(biggest)
    # At most `biggest` rows: ranking them in one task is bounded.
    top = top.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("gross_revenue").desc(), F.col("client_id"))))
    top_sums = {k: top.agg(F.sum(F.when(F.col("_r") <= k, _cents("gross_revenue")))).scalar()
                for k in tops}
    stats = positive.agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum(_cents("gross_revenue")).alias("rev_c"),
        F.sum(F.col("gross_revenue") * F.col("gross_revenue")).alias("sq"),
    )
    total = F.col("rev_c").cast("double")
    cols = [F.col("clients").cast("bigint").alias("clients"),
            cents_to_double("rev_c").alias("total_revenue")]
    for k in tops:
        cols.append(F.when(F.col("clients") > 0, top_sums[k].cast("double") / total)
                    .alias(f"top{k}_share"))
    cols.append(F.when(F.col("clients") > 0, F.col("sq") / ((total / 100.0) * (total / 100.0)))
                .alias("hhi"))
    return stats.select(*cols)


def churn_risk_history(financials: DataFrame) -> DataFrame:
    """Per month: billed clients, flagged clients, their share and their revenue."""
    flagged = F.col("churn_risk_flag") == 1
    agg = financials.groupBy("ym_month").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(flagged).alias("flagged_clients"),
        F.sum(F.when(flagged, _cents("gross_revenue")).otherwise(F.lit(0))).alias("flagged_c"),
    )
    return agg.select(
        "ym_month", F.col("clients").cast("bigint").alias("clients"),
        F.col("flagged_clients").cast("bigint").alias("flagged_clients"),
        (F.col("flagged_clients") / F.col("clients")).alias("flagged_share"),
        cents_to_double("flagged_c").alias("flagged_revenue"),
    )


def client_lifetime_summary(financials: DataFrame) -> DataFrame:
    """One line per client: first and last month, billed months, lifetime revenue and profit, risk."""
    agg = financials.groupBy("client_id").agg(
        F.min("ym_month").alias("first_month"),
        F.max("ym_month").alias("last_month"),
        F.count(F.lit(1)).alias("billed_months"),
        F.sum(_cents("gross_revenue")).alias("rev_c"),
        F.sum(_cents("net_profit")).alias("profit_c"),
        F.count_if(F.col("churn_risk_flag") == 1).alias("risk_months"),
        F.max_by("churn_risk_flag", "ym_month").alias("last_flag"),
    )
    return agg.select(
        "client_id", "first_month", "last_month",
        F.col("billed_months").cast("bigint").alias("billed_months"),
        cents_to_double("rev_c").alias("lifetime_revenue"),
        cents_to_double("profit_c").alias("lifetime_profit"),
        F.col("risk_months").cast("bigint").alias("risk_months"),
        F.col("last_flag").cast("int").alias("last_flag"),
    )


def risk_driver_breakdown(financials: DataFrame) -> DataFrame:
    """Which churn conditions fired for each flagged client of the latest month."""
    rows = latest_rows(financials).where(F.col("churn_risk_flag") == 1)
    low = _cents("avg_csat") < 300
    sla = F.col("sla_breaches") >= 2
    drop = _cents("gross_revenue") * 100 < _cents("prior_month_revenue") * 85
    return rows.select(
        "client_id", low.alias("low_csat"), sla.alias("sla_breach"), drop.alias("revenue_drop"),
        (low.cast("int") + sla.cast("int") + drop.cast("int")).alias("conditions"),
    )


def churn_flag_outcomes(financials: DataFrame) -> DataFrame:
    """How often clients stopped billing after each warning sign, and after none.

    One row per condition. The latest month is left out, as nothing is known of what follows it.
    """
    conditions = {
        "low_csat": _cents("avg_csat") < 300,
        "sla_breaches": F.col("sla_breaches") >= 2,
        "revenue_fall": _cents("gross_revenue") * 100 < _cents("prior_month_revenue") * 85,
        "flagged": F.col("churn_risk_flag") == 1,
        "not_flagged": F.col("churn_risk_flag") == 0,
    }
    last = F.lead("ym_month").over(Window.partitionBy("client_id").orderBy("ym_month")).isNull()
    months = financials.withColumn("_last", last).groupBy("ym_month").agg(
        *[F.count_if(met).alias(f"{name}_all") for name, met in conditions.items()],
        *[F.count_if(met & F.col("_last")).alias(f"{name}_stopped") for name, met in conditions.items()],
    )
    # One row per month from here on.
    known = months.withColumn("_latest", F.max("ym_month").over(Window.partitionBy())).where("ym_month < _latest")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    counts = known.agg(F.array(*[
        F.struct(F.lit(name).alias("condition"), total(f"{name}_all").alias("client_months"), total(f"{name}_stopped").alias("stopped"))
        for name in conditions
    ]).alias("rows"))
    return counts.select(F.inline("rows")).withColumn("stop_share", F.try_divide(F.col("stopped").cast("double"), F.col("client_months")))


def _month_date(ym):
    return F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")


def _month_text(d):
    return F.date_format(d, "yyyy-MM")


def revenue_bridge(financials: DataFrame) -> DataFrame:
    """Each calendar month's revenue change split into new, expansion, contraction, churned, returning."""
    w = Window.partitionBy("client_id").orderBy("ym_month")
    rows = financials.select(
        "client_id", "ym_month", _cents("gross_revenue").alias("rev_c"),
        F.lag("ym_month").over(w).alias("prev_month"),
        F.lag(_cents("gross_revenue")).over(w).alias("prev_c"),
        F.lead("ym_month").over(w).alias("next_month"),
    ).withColumn("_d", _month_date(F.col("ym_month")))
    before = _month_text(F.add_months("_d", -1))
    after = _month_text(F.add_months("_d", 1))
    cont = F.col("prev_month") == before
    diff = F.col("rev_c") - F.col("prev_c")
    zero = F.lit(0).cast("bigint")
    stopped = F.col("next_month").isNull() | (F.col("next_month") != after)
    # Each row adds to its own month and, when the client bills nothing the month after,
    # to that next month's churned revenue: both contributions come from one pass.
    own = F.struct(
        F.col("ym_month").alias("month"),
        F.when(F.col("prev_month").isNull(), F.col("rev_c")).otherwise(zero).alias("new_c"),
        F.when(cont & (diff > 0), diff).otherwise(zero).alias("exp_c"),
        F.when(cont & (diff < 0), -diff).otherwise(zero).alias("con_c"),
        zero.alias("churn_c"),
        F.when(F.col("prev_month").isNotNull() & ~cont, F.col("rev_c")).otherwise(zero).alias("ret_c"),
    )
    churn = F.struct(after.alias("month"), zero.alias("new_c"), zero.alias("exp_c"), zero.alias("con_c"),
                     F.col("rev_c").alias("churn_c"), zero.alias("ret_c"))
    contributions = rows.select(F.explode(F.when(stopped, F.array(own, churn)).otherwise(F.array(own)))
                                .alias("c")).select("c.*")
    parts = contributions.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ["new_c", "exp_c", "con_c", "churn_c", "ret_c"]])
    bounds = financials.agg(F.min("ym_month").alias("lo"), F.max("ym_month").alias("hi"))
    # The calendar holds one row per month of the span: bounded by its length in months.
    calendar = bounds.select(F.explode(F.sequence(
        _month_date(F.col("lo")), _month_date(F.col("hi")), F.expr("INTERVAL 1 MONTH"))).alias("d"), "lo")
    calendar = calendar.select(_month_text(F.col("d")).alias("month"), "lo").where("month > lo").drop("lo")
    joined = calendar.join(parts, "month", "left")
    return joined.select(
        F.col("month").alias("ym_month"),
        *[cents_to_double(F.coalesce(c, F.lit(0))).alias(name) for c, name in [
            ("new_c", "new_revenue"), ("exp_c", "expansion"), ("con_c", "contraction"),
            ("churn_c", "churned"), ("ret_c", "returning_revenue")]],
    )


def client_tier_changes(updates: DataFrame) -> DataFrame:
    """Clients delivered with at least two different contract tiers; rows without a tier don't count."""
    order = F.struct("loaded_at", "update_id")
    w = Window.partitionBy("client_id").orderBy("loaded_at", "update_id")
    rows = updates.where(F.col("contract_tier").isNotNull()).select(
        "client_id", "contract_tier", "loaded_at", "update_id", F.lag("contract_tier").over(w).alias("before"))
    return rows.groupBy("client_id").agg(
        F.min_by("contract_tier", order).alias("first_tier"),
        F.max_by("contract_tier", order).alias("current_tier"),
        F.max(F.when(F.col("before") != F.col("contract_tier"), F.col("loaded_at"))).alias("last_changed_at"),
    ).where(F.col("last_changed_at").isNotNull())


def cohort_retention(financials: DataFrame) -> DataFrame:
    """Clients and revenue left of each cohort (clients by first billed month) in every later month of the table."""
    cents = double_to_cents("gross_revenue")
    own = financials.select("client_id", "ym_month", cents.alias("c"),
                            F.min("ym_month").over(Window.partitionBy("client_id")).alias("cohort_month"))
    cells = own.groupBy("cohort_month", "ym_month").agg(F.count("*").alias("active_clients"), F.sum("c").alias("revenue_c"))
    # From here on there is one row per pair of months.
    start = cells.where("cohort_month = ym_month").select(
        "cohort_month", F.col("active_clients").alias("cohort_clients"), F.col("revenue_c").alias("start_c"))
    months = cells.agg(F.sort_array(F.collect_set("ym_month"))).scalar()
    grid = start.withColumn("months", months).withColumn("ym_month", F.explode("months")).where("ym_month >= cohort_month")
    active, revenue = F.coalesce("active_clients", F.lit(0)), F.coalesce("revenue_c", F.lit(0))
    return grid.join(cells, ["cohort_month", "ym_month"], "left").select(
        "cohort_month", "ym_month",
        F.months_between(_month_date(F.col("ym_month")), _month_date(F.col("cohort_month"))).cast("int").alias("months_since"),
        "cohort_clients", active.cast("bigint").alias("active_clients"), cents_to_double(revenue).alias("revenue"),
        (active / F.col("cohort_clients")).alias("client_retention"),
        F.try_divide(revenue.cast("double"), F.col("start_c").cast("double")).alias("revenue_retention"))


def gap_months(financials: DataFrame) -> DataFrame:
    """Calendar months without a billed row strictly between two billed months of a client."""
    w = Window.partitionBy("client_id").orderBy("ym_month")
    pairs = financials.select(
        "client_id", F.col("ym_month").alias("previous_month"),
        F.lead("ym_month").over(w).alias("next_month"),
    ).where(F.col("next_month").isNotNull())
    prev_d = _month_date(F.col("previous_month"))
    next_d = _month_date(F.col("next_month"))
    gaps = pairs.where(F.add_months(prev_d, 1) < next_d).select(
        "client_id", "previous_month", "next_month",
        F.explode(F.sequence(F.add_months(prev_d, 1), F.add_months(next_d, -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("d"))
    return gaps.select("client_id", _month_text(F.col("d")).alias("ym_month"),
                       "previous_month", "next_month")


def negative_revenue_months(financials: DataFrame) -> DataFrame:
    """Client-months with negative paid revenue, which the cleaning step removes."""
    return financials.where(F.col("gross_revenue") < 0).select(
        "client_id", "ym_month", "gross_revenue", "total_cost", "prior_month_revenue")


def support_without_revenue(support_monthly: DataFrame, revenue_monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Support of known clients in months without paid billing, which the financials drop.

    accounts holds every delivered client, also those that a load rejects for a missing attribute.
    """
    return (support_monthly.join(accounts.select("client_id"), "client_id", "left_semi")
            .join(revenue_monthly.select("client_id", "ym_month"), ["client_id", "ym_month"], "left_anti")
            .select("client_id", "ym_month", "total_tickets", "avg_csat", "sla_breaches"))


# Reference SQL for the views above, over CTEs named financials and features.
def _c(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


LATEST_FEATURES_CTE = """
latest_features AS (SELECT * FROM features WHERE ym_month = (SELECT max(ym_month) FROM features)),
latest_financials AS (SELECT * FROM financials WHERE ym_month = (SELECT max(ym_month) FROM financials))"""

LATEST_SNAPSHOT_TAIL = "SELECT * FROM latest_features"

PORTFOLIO_KPIS_TAIL = f"""
SELECT max(ym_month) AS latest_month,
       {as_double(f"sum({_c('gross_revenue')})")} AS total_monthly_revenue,
       {as_double(f"sum({_c('gross_revenue')}) * 12")} AS annual_run_rate_arr,
       {as_double(round_div(f"sum({_c('gross_revenue')})", "count(*)"))} AS arpu,
       {as_double(round_div(f"sum({_c('profit_margin_pct')})", "count(profit_margin_pct)"))}
           AS avg_profit_margin_pct,
       count(*) FILTER (WHERE churn_risk_flag = 1)::BIGINT AS churn_risk_clients,
       count(*)::BIGINT AS active_clients
FROM latest_features"""

REVENUE_TREND_TAIL = f"""
SELECT ym_month, {as_double(f"sum({_c('gross_revenue')})")} AS total_revenue,
       count(*)::BIGINT AS client_count
FROM financials GROUP BY ym_month"""

INDUSTRY_MIX_TAIL = f"""
SELECT industry, {as_double("rev_c")} AS revenue,
       CASE WHEN sum(rev_c) OVER () <> 0 THEN rev_c::DOUBLE / (sum(rev_c) OVER ())::DOUBLE END AS share
FROM (SELECT industry, sum({_c('gross_revenue')}) AS rev_c FROM latest_financials GROUP BY industry)"""

AT_RISK_CLIENTS_TAIL = """
SELECT client_id, client_name, gross_revenue, avg_csat, sla_breaches, mom_growth_pct
FROM latest_features WHERE churn_risk_flag = 1"""

TOP_GROWTH_CLIENTS_TAIL = """
SELECT client_id, client_name, gross_revenue, mom_growth_pct, industry
FROM latest_features ORDER BY mom_growth_pct DESC, client_id ASC LIMIT 3"""

REVENUE_RANKING_TAIL = """
SELECT client_id, client_name, gross_revenue,
       (row_number() OVER (ORDER BY gross_revenue DESC, client_id ASC))::INTEGER AS revenue_rank
FROM latest_financials"""

WAREHOUSE_LISTING_TAIL = "SELECT * FROM financials"

CLIENT_HISTORY_TAIL = "SELECT * FROM features WHERE client_id = 'CLT-000001001'"

TIER_KPIS_TAIL = f"""
SELECT contract_tier, count(*)::BIGINT AS clients,
       {as_double(f"sum({_c('gross_revenue')})")} AS revenue,
       {as_double(round_div(f"sum({_c('gross_revenue')})", "count(*)"))} AS arpu,
       {as_double(round_div(f"sum({_c('profit_margin_pct')})", "count(profit_margin_pct)"))}
           AS avg_profit_margin_pct,
       count(*) FILTER (WHERE churn_risk_flag = 1)::BIGINT AS at_risk
FROM latest_features GROUP BY contract_tier"""

REGION_REVENUE_TREND_TAIL = f"""
SELECT region, ym_month, {as_double(f"sum({_c('gross_revenue')})")} AS revenue,
       {as_double(f"sum({_c('net_profit')})")} AS profit, count(*)::BIGINT AS clients
FROM financials GROUP BY region, ym_month"""

SEGMENT_REVENUE_ROLLUP_TAIL = f"""
SELECT industry, region, contract_tier, {as_double(f"sum({_c('gross_revenue')})")} AS revenue,
       count(*)::BIGINT AS clients, count(*) FILTER (WHERE churn_risk_flag = 1)::BIGINT AS at_risk
FROM latest_financials GROUP BY CUBE (industry, region, contract_tier)"""

REVENUE_CONCENTRATION_TAIL = f"""
SELECT count(*)::BIGINT AS clients, {as_double(f"sum({_c('gross_revenue')})")} AS total_revenue,
       CASE WHEN count(*) > 0 THEN sum({_c('gross_revenue')}) FILTER (WHERE r <= 1)::DOUBLE
            / sum({_c('gross_revenue')})::DOUBLE END AS top1_share,
       CASE WHEN count(*) > 0 THEN sum({_c('gross_revenue')}) FILTER (WHERE r <= 10)::DOUBLE
            / sum({_c('gross_revenue')})::DOUBLE END AS top10_share,
       CASE WHEN count(*) > 0 THEN sum({_c('gross_revenue')}) FILTER (WHERE r <= 100)::DOUBLE
            / sum({_c('gross_revenue')})::DOUBLE END AS top100_share,
       CASE WHEN count(*) > 0 THEN sum(gross_revenue * gross_revenue)
            / power(sum({_c('gross_revenue')})::DOUBLE / 100.0, 2) END AS hhi
FROM (SELECT gross_revenue, row_number() OVER (ORDER BY gross_revenue DESC, client_id) AS r
      FROM latest_financials WHERE gross_revenue > 0)"""

CHURN_RISK_HISTORY_TAIL = f"""
SELECT ym_month, count(*)::BIGINT AS clients,
       count(*) FILTER (WHERE churn_risk_flag = 1)::BIGINT AS flagged_clients,
       (count(*) FILTER (WHERE churn_risk_flag = 1))::DOUBLE / count(*)::DOUBLE AS flagged_share,
       {as_double(f"coalesce(sum({_c('gross_revenue')}) FILTER (WHERE churn_risk_flag = 1), 0)")}
           AS flagged_revenue
FROM financials GROUP BY ym_month"""

CLIENT_LIFETIME_SUMMARY_TAIL = f"""
SELECT client_id, min(ym_month) AS first_month, max(ym_month) AS last_month,
       count(*)::BIGINT AS billed_months,
       {as_double(f"sum({_c('gross_revenue')})")} AS lifetime_revenue,
       {as_double(f"sum({_c('net_profit')})")} AS lifetime_profit,
       count(*) FILTER (WHERE churn_risk_flag = 1)::BIGINT AS risk_months,
       arg_max(churn_risk_flag, ym_month)::INTEGER AS last_flag
FROM financials GROUP BY client_id"""

RISK_DRIVER_BREAKDOWN_TAIL = f"""
SELECT client_id, low_csat, sla_breach, revenue_drop,
       (low_csat::INTEGER + sla_breach::INTEGER + revenue_drop::INTEGER)::INTEGER AS conditions
FROM (SELECT client_id, {_c('avg_csat')} < 300 AS low_csat, sla_breaches >= 2 AS sla_breach,
             {_c('gross_revenue')} * 100 < {_c('prior_month_revenue')} * 85 AS revenue_drop
      FROM latest_financials WHERE churn_risk_flag = 1)"""

CHURN_FLAG_OUTCOMES_TAIL = f"""
, seen AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM financials l WHERE l.client_id = f.client_id AND l.ym_month > f.ym_month) AS stopped
  FROM financials f WHERE ym_month < (SELECT max(ym_month) FROM financials)
), met AS (
  SELECT 'low_csat' AS condition, stopped FROM seen WHERE {_c('avg_csat')} < 300
  UNION ALL SELECT 'sla_breaches', stopped FROM seen WHERE sla_breaches >= 2
  UNION ALL SELECT 'revenue_fall', stopped FROM seen WHERE {_c('gross_revenue')} * 100 < {_c('prior_month_revenue')} * 85
  UNION ALL SELECT CASE churn_risk_flag WHEN 1 THEN 'flagged' ELSE 'not_flagged' END, stopped FROM seen
)
SELECT c.condition, count(m.stopped) AS client_months, count(*) FILTER (m.stopped) AS stopped,
       count(*) FILTER (m.stopped) / nullif(count(m.stopped), 0) AS stop_share
FROM (VALUES ('low_csat'), ('sla_breaches'), ('revenue_fall'), ('flagged'), ('not_flagged')) c(condition)
LEFT JOIN met m USING (condition) GROUP BY c.condition"""

REVENUE_BRIDGE_TAIL = f"""
, rows_ AS (
    SELECT client_id, ym_month, {_c('gross_revenue')} AS rev_c,
           strptime(ym_month || '-01', '%Y-%m-%d')::DATE AS d,
           lag(ym_month) OVER w AS prev_month, lag({_c('gross_revenue')}) OVER w AS prev_c,
           lead(ym_month) OVER w AS next_month
    FROM financials WINDOW w AS (PARTITION BY client_id ORDER BY ym_month)
), parts AS (
    SELECT ym_month AS month,
           CASE WHEN prev_month IS NULL THEN rev_c ELSE 0 END AS new_c,
           CASE WHEN prev_month = strftime(d - INTERVAL 1 MONTH, '%Y-%m') AND rev_c > prev_c
                THEN rev_c - prev_c ELSE 0 END AS exp_c,
           CASE WHEN prev_month = strftime(d - INTERVAL 1 MONTH, '%Y-%m') AND rev_c < prev_c
                THEN prev_c - rev_c ELSE 0 END AS con_c,
           0 AS churn_c,
           CASE WHEN prev_month IS NOT NULL AND prev_month <> strftime(d - INTERVAL 1 MONTH, '%Y-%m')
                THEN rev_c ELSE 0 END AS ret_c
    FROM rows_
    UNION ALL
    SELECT strftime(d + INTERVAL 1 MONTH, '%Y-%m'), 0, 0, 0, rev_c, 0
    FROM rows_ WHERE next_month IS NULL OR next_month <> strftime(d + INTERVAL 1 MONTH, '%Y-%m')
), cal AS (
    SELECT strftime(unnest(generate_series(
        (SELECT min(d) FROM rows_) + INTERVAL 1 MONTH, (SELECT max(d) FROM rows_), INTERVAL 1 MONTH)),
        '%Y-%m') AS month
)
SELECT cal.month AS ym_month,
       {as_double("coalesce(sum(new_c), 0)")} AS new_revenue,
       {as_double("coalesce(sum(exp_c), 0)")} AS expansion,
       {as_double("coalesce(sum(con_c), 0)")} AS contraction,
       {as_double("coalesce(sum(churn_c), 0)")} AS churned,
       {as_double("coalesce(sum(ret_c), 0)")} AS returning_revenue
FROM cal LEFT JOIN parts ON parts.month = cal.month GROUP BY cal.month"""

GAP_MONTHS_TAIL = """
, pairs AS (
    SELECT client_id, ym_month AS previous_month, lead(ym_month) OVER (PARTITION BY client_id ORDER BY ym_month)
           AS next_month FROM financials
)
SELECT client_id, strftime(g, '%Y-%m') AS ym_month, previous_month, next_month
FROM (SELECT *, unnest(generate_series(
          strptime(previous_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH,
          strptime(next_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS g
      FROM pairs WHERE next_month IS NOT NULL)"""

NEGATIVE_REVENUE_MONTHS_TAIL = """
SELECT client_id, ym_month, gross_revenue, total_cost, prior_month_revenue
FROM financials WHERE gross_revenue < 0"""

SUPPORT_WITHOUT_REVENUE_TAIL = f"""
SELECT s.client_id, s.ym_month, s.total_tickets, {as_double("s.avg_csat_c")} AS avg_csat, s.sla_breaches
FROM support_parts s
WHERE s.client_id IN (SELECT client_id FROM accounts)
  AND NOT EXISTS (SELECT 1 FROM revenue_cents r WHERE r.client_id = s.client_id AND r.ym_month = s.ym_month)"""


def _with(tail: str) -> str:
    from acctflow.operators.features import FEATURES_CTE
    from acctflow.operators.financials import FINANCIALS_CTE
    from acctflow.sources.load import KEPT_SOURCES_CTES
    return f"WITH {KEPT_SOURCES_CTES}, {FINANCIALS_CTE}, {FEATURES_CTE}, {LATEST_FEATURES_CTE}\n{tail}"


LATEST_SNAPSHOT_SQL = _with(LATEST_SNAPSHOT_TAIL)
PORTFOLIO_KPIS_SQL = _with(PORTFOLIO_KPIS_TAIL)
REVENUE_TREND_SQL = _with(REVENUE_TREND_TAIL)
INDUSTRY_MIX_SQL = _with(INDUSTRY_MIX_TAIL)
AT_RISK_CLIENTS_SQL = _with(AT_RISK_CLIENTS_TAIL)
TOP_GROWTH_CLIENTS_SQL = _with(TOP_GROWTH_CLIENTS_TAIL)
REVENUE_RANKING_SQL = _with(REVENUE_RANKING_TAIL)
WAREHOUSE_LISTING_SQL = _with(WAREHOUSE_LISTING_TAIL)
CLIENT_HISTORY_SQL = _with(CLIENT_HISTORY_TAIL)
TIER_KPIS_SQL = _with(TIER_KPIS_TAIL)
REGION_REVENUE_TREND_SQL = _with(REGION_REVENUE_TREND_TAIL)
SEGMENT_REVENUE_ROLLUP_SQL = _with(SEGMENT_REVENUE_ROLLUP_TAIL)
REVENUE_CONCENTRATION_SQL = _with(REVENUE_CONCENTRATION_TAIL)
CHURN_RISK_HISTORY_SQL = _with(CHURN_RISK_HISTORY_TAIL)
CLIENT_LIFETIME_SUMMARY_SQL = _with(CLIENT_LIFETIME_SUMMARY_TAIL)
RISK_DRIVER_BREAKDOWN_SQL = _with(RISK_DRIVER_BREAKDOWN_TAIL)
CHURN_FLAG_OUTCOMES_SQL = _with(CHURN_FLAG_OUTCOMES_TAIL)
REVENUE_BRIDGE_SQL = _with(REVENUE_BRIDGE_TAIL)
GAP_MONTHS_SQL = _with(GAP_MONTHS_TAIL)
NEGATIVE_REVENUE_MONTHS_SQL = _with(NEGATIVE_REVENUE_MONTHS_TAIL)
SUPPORT_WITHOUT_REVENUE_SQL = _with(SUPPORT_WITHOUT_REVENUE_TAIL)

CHURN_ALERTS_SQL = _with("""
SELECT client_id, ym_month, gross_revenue, prior_month_revenue, avg_csat, sla_breaches
FROM financials WHERE churn_risk_flag = 1""")
