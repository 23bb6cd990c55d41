"""Validation checks and profiles of the raw feeds.

The checks restate the source rules (required values, unique keys, score range,
known clients, readable dates) as queries that return the offending rows or
counts, so a load can report them or refuse to run. Lookups against the client
master first reduce the feed to one row per client id (map-side partial
aggregation), so a client that holds a large share of the rows never travels
as raw rows into a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions.expressions import (
    cents_to_double,
    is_valid_iso_date,
    iso_date,
    to_cents,
    utc_date,
)
from acctflow.functions.sqltext import as_double, valid_date
from acctflow.operators.financials import paid_rows
from acctflow.sources.load import KEPT_SOURCES_CTES
from acctflow.sources.schemas import BILLING_COLUMNS

FEED_DATES = {"billing_events": "transaction_date", "support_logs": "log_date"}
FEED_KEYS = {"accounts": "client_id", "billing_events": "transaction_id", "support_logs": "log_id"}
REQUIRED = {
    "accounts": ["client_id", "client_name", "industry", "region", "onboard_date", "contract_tier"],
    "billing_events": ["client_id", "transaction_date", "monthly_fee", "operational_cost"],
    "support_logs": ["client_id", "log_date"],
}
BLOCKING_RULES = {"not_null": True, "primary_key": True, "csat_range": True, "foreign_key": False}


class StrictLoadError(RuntimeError):
    """Raised when a blocking validation rule has violations."""


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(table: str, column: str) -> Column:
    c = F.col(column)
    if FEED_DATES.get(table) == column:
        return c.isNull() | ~is_valid_iso_date(c)
    return c.isNull()


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and required column with missing values: how many rows miss it."""
    parts = []
    for table, cols in REQUIRED.items():
        counts = raw[table].agg(*[F.count_if(_missing(table, c)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_count"))
            for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("source_table"), "s.column_name",
                                    "s.missing_count"))
    return _union_all(parts).where(F.col("missing_count") > 0)


def _key_groups(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key: rows and distinct full rows (nulls equal to nulls)."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def check_primary_key(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values found on two or more rows, with their row and version counts."""
    parts = []
    for table, key in FEED_KEYS.items():
        g = _key_groups(raw[table], key).where(F.col("row_count") >= 2)
        parts.append(g.select(F.lit(table).alias("source_table"),
                              F.col(key).cast("string").alias("key_value"), "row_count", "versions"))
    return _union_all(parts)


def csat_out_of_range(support: DataFrame) -> Column:
    s = F.col("csat_score")
    return s.isNotNull() & ((s < 1) | (s > 5))


def check_csat_range(support: DataFrame) -> DataFrame:
    """Support rows whose score lies outside 1.00 to 5.00 (null passes), repeats kept."""
    return support.where(csat_out_of_range(support))


def _orphans_by_client(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Client ids of a feed that the master lacks, with their rows.

    Both sides are counted together. An anti-join would be moved below the count, and
    would then sort every row of the feed instead of one per client.
    """
    ids = feed.select("client_id", F.lit(1).alias("row_count"), F.lit(False).alias("known")).unionByName(
        accounts.select("client_id", F.lit(0).alias("row_count"), F.lit(True).alias("known")))
    return ids.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.sum("row_count").alias("row_count"), F.bool_or("known").alias("known")).where(~F.col("known")).drop("known")


def check_foreign_key(raw: dict[str, DataFrame]) -> DataFrame:
    """Per feed and client id (as written) that the client master lacks: rows naming it."""
    parts = [
        _orphans_by_client(raw[t], raw["accounts"]).select(
            F.lit(t).alias("source_table"), "client_id", "row_count")
        for t in ("billing_events", "support_logs")
    ]
    return _union_all(parts)


def check_dates(raw: dict[str, DataFrame]) -> DataFrame:
    """Per feed and date text that is not a valid YYYY-MM-DD date: rows carrying it."""
    parts = []
    for table, col in FEED_DATES.items():
        bad = raw[table].where(F.col(col).isNotNull() & ~is_valid_iso_date(col))
        parts.append(bad.groupBy(F.col(col).alias("date_text")).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(table).alias("source_table"), "date_text", "row_count"))
    return _union_all(parts)


def validation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule, and whether the rule blocks a strict load."""
    parts = []
    for table in ("accounts", "billing_events", "support_logs"):
        df = raw[table]
        any_missing = None
        for c in REQUIRED[table]:
            m = _missing(table, c)
            any_missing = m if any_missing is None else (any_missing | m)
        rules = {"not_null": df.agg(F.count_if(any_missing).alias("v"))}
        key = FEED_KEYS[table]
        rules["primary_key"] = _key_groups(df, key).agg(
            F.coalesce(F.sum(F.when(F.col("row_count") >= 2, F.col("row_count"))), F.lit(0)).alias("v"))
        if table == "support_logs":
            rules["csat_range"] = df.agg(F.count_if(csat_out_of_range(df)).alias("v"))
        if table != "accounts":
            rules["foreign_key"] = _orphans_by_client(df, raw["accounts"]).agg(
                F.coalesce(F.sum("row_count"), F.lit(0)).alias("v"))
        for rule, agg in rules.items():
            parts.append(agg.select(
                F.lit(table).alias("source_table"), F.lit(rule).alias("rule"),
                F.col("v").cast("bigint").alias("violations"),
                F.lit(BLOCKING_RULES[rule]).alias("blocking")))
    return _union_all(parts)


def assert_loadable(report: DataFrame) -> None:
    """Refuse a strict load when a blocking rule has violations."""
    broken = report.where(F.col("blocking") & (F.col("violations") > 0)).collect()
    if broken:
        detail = ", ".join(f"{r.source_table}.{r.rule}={r.violations}" for r in broken)
        raise StrictLoadError(f"strict load refused: {detail}")


def dedupe_support_logs(support: DataFrame) -> DataFrame:
    """One row per distinct support row; rows differing in any column all stay."""
    return support.dropDuplicates()


def status_profile(billing: DataFrame) -> DataFrame:
    """Per status text: lines, amount, normalised spelling and whether it counts as paid."""
    agg = billing.groupBy("payment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(to_cents("monthly_fee")).alias("amount_c"),
    )
    s = F.col("payment_status")
    return agg.select(
        "payment_status", "lines", cents_to_double("amount_c").alias("amount"),
        F.lower(F.trim(s)).alias("normalized"),
        F.coalesce(s == "Paid", F.lit(False)).alias("counts_as_paid"),
    )


def correction_history(billing: DataFrame) -> DataFrame:
    """Invoice ids re-sent with changes: version count, first and current amount and status.

    Ties on the extreme load time are broken the way the load picks a current
    version: by the remaining columns, ascending with nulls first.
    """
    distinct = billing.where(F.col("transaction_id").isNotNull()).dropDuplicates()
    rest = ["client_id", "transaction_date", "monthly_fee", "operational_cost", "payment_status"]
    micros = F.unix_micros("loaded_at")
    oldest = F.struct(micros.alias("k"), *[F.col(c) for c in rest])
    newest = F.struct((-micros).alias("k"), *[F.col(c) for c in rest])
    agg = distinct.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(oldest).alias("_first"),
        F.min(newest).alias("_last"),
    ).where(F.col("versions") >= 2)
    return agg.select(
        "transaction_id", "versions", "first_loaded_at", "last_loaded_at",
        F.col("_first.monthly_fee").alias("first_fee"), F.col("_last.monthly_fee").alias("current_fee"),
        F.col("_first.payment_status").alias("first_status"),
        F.col("_last.payment_status").alias("current_status"),
    )


def orphan_revenue_by_month(billing_kept: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid revenue per month whose client id matches no client exactly, and near matches."""
    paid = paid_rows(billing_kept)
    per = paid.groupBy("ym_month", "client_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(to_cents("monthly_fee")).alias("rev_c"))
    known = accounts.select("client_id").distinct()
    # Not an anti-join, which would be moved below the sums and take every paid row.
    orphans = per.join(known.withColumn("_known", F.lit(True)), "client_id", "left").where("_known IS NULL").drop("_known")
    normalized = known.select(F.col("client_id").alias("_norm"), F.lit(True).alias("_near"))
    tagged = orphans.join(normalized, F.upper(F.trim(orphans["client_id"])) == normalized["_norm"], "left")
    return tagged.groupBy("ym_month").agg(
        F.sum("lines").cast("bigint").alias("orphan_lines"),
        cents_to_double(F.sum("rev_c")).alias("orphan_revenue"),
        F.sum(F.when(F.col("_near"), F.col("lines")).otherwise(0)).cast("bigint").alias("near_matches"),
    )


def late_billing_by_month(billing_kept: DataFrame) -> DataFrame:
    """Paid lines and revenue per invoice month, and the part loaded after the month had closed."""
    paid = paid_rows(billing_kept)
    invoice = iso_date("transaction_date")
    loaded_on = utc_date("loaded_at")
    late = loaded_on > F.last_day(invoice)
    fee = to_cents("monthly_fee")
    agg = paid.groupBy("ym_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(fee).alias("rev_c"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.coalesce(F.sum(F.when(late, fee)), F.lit(0)).alias("late_c"),
        F.max(F.datediff(loaded_on, invoice)).cast("int").alias("max_delay_days"),
    )
    return agg.select(
        "ym_month", "lines", cents_to_double("rev_c").alias("revenue"), "late_lines",
        cents_to_double("late_c").alias("late_revenue"),
        F.when(F.col("rev_c") != 0, F.col("late_c") / F.col("rev_c")).alias("late_share"),
        "max_delay_days",
    )


def unpaid_exposure(billing_kept: DataFrame) -> DataFrame:
    """Per month and status other than exactly 'Paid': lines, amount and distinct clients."""
    s = F.col("payment_status")
    unpaid = billing_kept.where(s.isNull() | (s != "Paid"))
    # Distinct clients per group: reduce to (month, status, client) first, then count.
    per_client = unpaid.groupBy("ym_month", "payment_status", "client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_cents("monthly_fee")).alias("c"))
    return per_client.groupBy("ym_month", "payment_status").agg(
        F.sum("n").cast("bigint").alias("lines"),
        cents_to_double(F.sum("c")).alias("amount"),
        F.count("client_id").cast("bigint").alias("clients"),
    )


def support_trend(support_kept: DataFrame) -> DataFrame:
    """Per month: support records, tickets, breaches, breach rate, mean score, low-score records."""
    agg = support_kept.groupBy("ym_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.col("tickets_opened").cast("bigint")), F.lit(0)).cast("bigint").alias("tickets"),
        F.count_if(F.col("sla_met_flag") == 0).cast("bigint").alias("breaches"),
        F.count("sla_met_flag").alias("_flags"),
        F.sum(to_cents("csat_score")).alias("_csat_c"),
        F.count("csat_score").alias("_csat_n"),
        F.count_if(F.col("csat_score") < 3).cast("bigint").alias("low_csat_records"),
    )
    return agg.select(
        "ym_month", "records", "tickets", "breaches",
        F.when(F.col("_flags") > 0, F.col("breaches") / F.col("_flags")).alias("breach_rate"),
        F.when(F.col("_csat_n") > 0, F.col("_csat_c") / F.col("_csat_n") / F.lit(100.0)).alias("avg_csat"),
        "low_csat_records",
    )


def cluster_by_client(billing: DataFrame) -> DataFrame:
    """The feed range-partitioned by client and sorted by client, then invoice date text.

    Range partitioning on (client, date) keeps each client's rows in one run of
    consecutive files, sorted by date; a client holding a large share of the
    rows is split over several neighbouring partitions instead of one task.
    """
    return billing.repartitionByRange("client_id", "transaction_date").sortWithinPartitions(
        "client_id", "transaction_date")


# Reference SQL for the checks and profiles above.
def _not_null_counts(table: str) -> str:
    parts = []
    for c in REQUIRED[table]:
        cond = f"{c} IS NULL"
        if FEED_DATES.get(table) == c:
            cond = f"({c} IS NULL OR NOT coalesce({valid_date(c)}, false))"
        parts.append(f"SELECT '{table}' AS source_table, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {cond})::BIGINT AS missing_count FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _not_null_counts(t) for t in REQUIRED) + ") WHERE missing_count > 0"


def _key_groups_sql(table: str) -> str:
    key = FEED_KEYS[table]
    return (f"SELECT {key} AS k, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS versions FROM "
            f"(SELECT *, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY {key}")


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(k AS VARCHAR) AS key_value, row_count, versions "
    f"FROM ({_key_groups_sql(t)}) WHERE row_count >= 2" for t in FEED_KEYS)

CHECK_CSAT_RANGE_SQL = """
SELECT * FROM support_logs WHERE csat_score IS NOT NULL AND (csat_score < 1 OR csat_score > 5)"""

_KNOWN_IDS = "(SELECT client_id FROM accounts WHERE client_id IS NOT NULL)"

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, client_id, count(*)::BIGINT AS row_count FROM {t} "
    f"WHERE client_id IS NOT NULL AND client_id NOT IN {_KNOWN_IDS} GROUP BY client_id"
    for t in ("billing_events", "support_logs"))

CHECK_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, {c} AS date_text, count(*)::BIGINT AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT coalesce({valid_date(c)}, false) GROUP BY {c}"
    for t, c in FEED_DATES.items())


def _report_rows(table: str) -> list[str]:
    conds = []
    for c in REQUIRED[table]:
        if FEED_DATES.get(table) == c:
            conds.append(f"({c} IS NULL OR NOT coalesce({valid_date(c)}, false))")
        else:
            conds.append(f"{c} IS NULL")
    rows = [f"SELECT '{table}' AS source_table, 'not_null' AS rule, "
            f"count(*) FILTER (WHERE {' OR '.join(conds)})::BIGINT AS violations, true AS blocking FROM {table}",
            f"SELECT '{table}', 'primary_key', coalesce(sum(row_count) FILTER (WHERE row_count >= 2), 0)::BIGINT, "
            f"true FROM ({_key_groups_sql(table)})"]
    if table == "support_logs":
        rows.append(f"SELECT '{table}', 'csat_range', count(*)::BIGINT, true FROM ({CHECK_CSAT_RANGE_SQL})")
    if table != "accounts":
        rows.append(f"SELECT '{table}', 'foreign_key', count(*)::BIGINT, false FROM {table} "
                    f"WHERE client_id IS NOT NULL AND client_id NOT IN {_KNOWN_IDS}")
    return rows


VALIDATION_REPORT_SQL = " UNION ALL ".join(
    r for t in ("accounts", "billing_events", "support_logs") for r in _report_rows(t))

DEDUPE_SUPPORT_LOGS_SQL = "SELECT DISTINCT * FROM support_logs"

STATUS_PROFILE_SQL = f"""
SELECT payment_status, count(*)::BIGINT AS lines,
       {as_double("sum(CAST(monthly_fee * 100 AS BIGINT))")} AS amount,
       lower(trim(payment_status)) AS normalized,
       coalesce(payment_status = 'Paid', false) AS counts_as_paid
FROM billing_events GROUP BY payment_status"""

_REST_ORDER = ("client_id NULLS FIRST, transaction_date NULLS FIRST, monthly_fee NULLS FIRST, "
               "operational_cost NULLS FIRST, payment_status NULLS FIRST")

CORRECTION_HISTORY_SQL = f"""
SELECT transaction_id, count(*)::BIGINT AS versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       (list({{'fee': monthly_fee, 'st': payment_status}} ORDER BY loaded_at ASC, {_REST_ORDER}))[1].fee
           AS first_fee,
       (list({{'fee': monthly_fee, 'st': payment_status}} ORDER BY loaded_at DESC, {_REST_ORDER}))[1].fee
           AS current_fee,
       (list({{'fee': monthly_fee, 'st': payment_status}} ORDER BY loaded_at ASC, {_REST_ORDER}))[1].st
           AS first_status,
       (list({{'fee': monthly_fee, 'st': payment_status}} ORDER BY loaded_at DESC, {_REST_ORDER}))[1].st
           AS current_status
FROM (SELECT DISTINCT * FROM billing_events WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id HAVING count(*) >= 2"""

ORPHAN_REVENUE_BY_MONTH_SQL = f"""
WITH {KEPT_SOURCES_CTES},
orphans AS (SELECT * FROM kept_billing WHERE payment_status = 'Paid' AND client_id NOT IN {_KNOWN_IDS})
SELECT ym_month, count(*)::BIGINT AS orphan_lines,
       {as_double("sum(CAST(monthly_fee * 100 AS BIGINT))")} AS orphan_revenue,
       count(*) FILTER (WHERE upper(trim(client_id)) IN {_KNOWN_IDS})::BIGINT AS near_matches
FROM orphans GROUP BY ym_month"""

LATE_BILLING_BY_MONTH_SQL = f"""
WITH {KEPT_SOURCES_CTES},
paid AS (
    SELECT ym_month, CAST(monthly_fee * 100 AS BIGINT) AS fee_c,
           strptime(transaction_date, '%Y-%m-%d')::DATE AS invoice_date,
           (loaded_at AT TIME ZONE 'UTC')::DATE AS loaded_on
    FROM kept_billing WHERE payment_status = 'Paid'
)
SELECT ym_month, count(*)::BIGINT AS lines, {as_double("sum(fee_c)")} AS revenue,
       count(*) FILTER (WHERE loaded_on > last_day(invoice_date))::BIGINT AS late_lines,
       {as_double("coalesce(sum(fee_c) FILTER (WHERE loaded_on > last_day(invoice_date)), 0)")} AS late_revenue,
       CASE WHEN sum(fee_c) <> 0 THEN coalesce(sum(fee_c) FILTER (WHERE loaded_on > last_day(invoice_date)), 0)::DOUBLE
            / sum(fee_c)::DOUBLE END AS late_share,
       max(date_diff('day', invoice_date, loaded_on))::INTEGER AS max_delay_days
FROM paid GROUP BY ym_month"""

UNPAID_EXPOSURE_SQL = f"""
WITH {KEPT_SOURCES_CTES}
SELECT ym_month, payment_status, count(*)::BIGINT AS lines,
       {as_double("sum(CAST(monthly_fee * 100 AS BIGINT))")} AS amount,
       count(DISTINCT client_id)::BIGINT AS clients
FROM kept_billing WHERE payment_status IS NULL OR payment_status <> 'Paid'
GROUP BY ym_month, payment_status"""

SUPPORT_TREND_SQL = f"""
WITH {KEPT_SOURCES_CTES}
SELECT ym_month, count(*)::BIGINT AS records, coalesce(sum(tickets_opened), 0)::BIGINT AS tickets,
       count(*) FILTER (WHERE sla_met_flag = 0)::BIGINT AS breaches,
       CASE WHEN count(sla_met_flag) > 0 THEN (count(*) FILTER (WHERE sla_met_flag = 0))::DOUBLE
            / count(sla_met_flag)::DOUBLE END AS breach_rate,
       CASE WHEN count(csat_score) > 0 THEN sum(CAST(csat_score * 100 AS BIGINT))::DOUBLE
            / count(csat_score)::DOUBLE / 100.0::DOUBLE END AS avg_csat,
       count(*) FILTER (WHERE csat_score < 3)::BIGINT AS low_csat_records
FROM kept_support GROUP BY ym_month"""

CLUSTER_BILLING_EVENTS_SQL = "SELECT * FROM billing_events"

_ID_ORDER = "loaded_at NULLS FIRST, client_id NULLS FIRST, transaction_date NULLS FIRST, " \
            "monthly_fee NULLS FIRST, operational_cost NULLS FIRST, payment_status NULLS FIRST"

ASSIGN_ROW_IDS_SQL = f"""
SELECT * FROM billing_events WHERE transaction_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(transaction_id), 0) FROM billing_events) + row_number() OVER (ORDER BY {_ID_ORDER})
           AS transaction_id,
       {", ".join(BILLING_COLUMNS[1:])}
FROM billing_events WHERE transaction_id IS NULL"""
