"""Loading the raw feeds: repeats, superseded versions, quarantine and kept rows.

Every input row gets exactly one outcome, decided in this order:

``repeat``      a fully identical row has already continued;
``superseded``  another row with the same non-null id was loaded later;
``null_value``  a required column is null;
``bad_date``    the event date text is not a valid YYYY-MM-DD calendar date;
``csat_range``  the satisfaction score lies outside 1.00 to 5.00 (null passes);
``kept``        everything else, including unknown clients and null statuses.

Both the repeat and the version decision are made over one hash exchange: rows
are partitioned by their id, and rows without an id by a hash of the whole row,
so missing ids never gather in one task. Inside a partition the rows are sorted
once by (load time descending, all columns); identical rows are then ties of
that order (row number above rank) and the newest distinct version of an id
has dense rank 1. Only the feed's own columns and one hash travel through the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from acctflow.functions.expressions import is_valid_iso_date, iso_date, utc_date
from acctflow.functions.sqltext import valid_date
from acctflow.operators.ordering import with_positions
from acctflow.sources.schemas import ACCOUNTS_COLUMNS, BILLING_COLUMNS, SUPPORT_COLUMNS

OUTCOMES = ["repeat", "superseded", "null_value", "bad_date", "csat_range", "kept"]

# Per feed: id column, event date column and the columns that must hold a value.
FEED_RULES = {
    "accounts": {"id": None, "date": None, "required": ACCOUNTS_COLUMNS, "columns": ACCOUNTS_COLUMNS},
    "billing_events": {
        "id": "transaction_id", "date": "transaction_date",
        "required": ["client_id", "monthly_fee", "operational_cost"], "columns": BILLING_COLUMNS,
    },
    "support_logs": {
        "id": "log_id", "date": "log_date", "required": ["client_id"], "columns": SUPPORT_COLUMNS,
    },
}


def _row_order(columns: list[str], first: str | None) -> list[Column]:
    """A total order over all columns, newest load first, nulls first elsewhere."""
    order = []
    if first:
        order.append(F.col(first).desc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in columns if c != first]
    return order


def classify(df: DataFrame, table: str) -> DataFrame:
    """The feed's rows with an ``outcome`` column."""
    rules = FEED_RULES[table]
    cols = rules["columns"]
    idc = rules["id"]
    if idc is None:
        window = Window.partitionBy("client_id").orderBy(*_row_order(cols, None))
    else:
        df = df.withColumn("_row_hash", F.when(F.col(idc).isNull(), F.xxhash64(*cols)))
        window = Window.partitionBy(idc, "_row_hash").orderBy(*_row_order(cols, "loaded_at"))
    # The order covers every column, so identical rows are exactly the ties of the order:
    # all but the first of them have a row number above their rank.
    repeat = F.row_number().over(window) > F.rank().over(window)
    outcome = F.when(repeat, F.lit("repeat"))
    if idc is not None:
        version = F.dense_rank().over(window)
        outcome = outcome.when(F.col(idc).isNotNull() & (version > 1), F.lit("superseded"))
    outcome = _rule_checks(outcome, table).otherwise(F.lit("kept"))
    return df.withColumn("outcome", outcome).select(*cols, "outcome")


def distinct_versions(df: DataFrame, table: str) -> tuple[DataFrame, WindowSpec]:
    """The feed's rows without repeats, and the window that orders an id's versions, newest load first."""
    rules = FEED_RULES[table]
    row_hash = F.when(F.col(rules["id"]).isNull(), F.xxhash64(*rules["columns"]))
    window = Window.partitionBy(rules["id"], "_row_hash").orderBy(*_row_order(rules["columns"], "loaded_at"))
    numbered = df.withColumn("_row_hash", row_hash).withColumn("_repeat", F.row_number().over(window) > F.rank().over(window))
    return numbered.where("NOT _repeat").drop("_repeat"), window


def _rule_checks(outcome, table: str):
    rules = FEED_RULES[table]
    missing = None
    for c in rules["required"]:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    outcome = outcome.when(missing, F.lit("null_value")) if outcome is not None else F.when(
        missing, F.lit("null_value"))
    if rules["date"]:
        outcome = outcome.when(~is_valid_iso_date(rules["date"]), F.lit("bad_date"))
    if table == "support_logs":
        score = F.col("csat_score")
        outcome = outcome.when(score.isNotNull() & ((score < 1) | (score > 5)), F.lit("csat_range"))
    return outcome


def passes_rules(table: str) -> Column:
    """True for a continuing row that breaks no source rule (it would be kept)."""
    return _rule_checks(None, table).otherwise(F.lit("kept")) == "kept"


def kept_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "kept").drop("outcome")


def kept_feed(df: DataFrame, table: str) -> DataFrame:
    """The rows of a raw feed that a load keeps, in the feed's own columns."""
    return kept_rows(classify(df, table))


def outcome_counts(classified: dict[str, DataFrame]) -> DataFrame:
    """One row per table and outcome with at least one row."""
    parts = [
        df.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("source_table"), "outcome", "row_count")
        for t, df in classified.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(classified: dict[str, DataFrame]) -> DataFrame:
    """Every rejected row with its table and outcome; the row itself is kept as JSON text."""
    parts = []
    for t, df in classified.items():
        rejected = df.where(F.col("outcome") != "kept")
        parts.append(rejected.select(
            F.lit(t).alias("source_table"), "outcome",
            F.to_json(F.struct(*[F.col(c) for c in FEED_RULES[t]["columns"]])).alias("row_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_row_ids(df: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Give rows with a null id the ids after the greatest existing one, in the stated order.

    With m the greatest id and k rows lacking one, those rows get m+1 .. m+k,
    increasing along ``order`` (ascending, nulls first). Only the id-less rows
    are sorted; the others pass through untouched.
    """
    columns = df.columns
    with_id = df.where(F.col(id_col).isNotNull())
    without = df.where(F.col(id_col).isNull())
    top = df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    numbered = with_positions(without, [F.col(c).asc_nulls_first() for c in order], "_pos")
    numbered = numbered.withColumn(id_col, (top + F.col("_pos")).cast("bigint")).select(*columns)
    return with_id.unionByName(numbered)


@dataclass
class LoadedSources:
    """Outcome-labelled feeds and the typed kept rows the fact tables are built from."""

    classified: dict[str, DataFrame]
    accounts: DataFrame
    billing: DataFrame
    support: DataFrame

    def counts(self) -> DataFrame:
        return outcome_counts(self.classified)

    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.classified)


def load_sources(raw: dict[str, DataFrame]) -> LoadedSources:
    """Classify the three feeds and expose the kept rows.

    Kept billing and support rows carry ``ym_month`` (YYYY-MM of the event date).
    """
    classified = {t: classify(raw[t], t) for t in ("accounts", "billing_events", "support_logs")}
    accounts = kept_rows(classified["accounts"])
    billing = kept_rows(classified["billing_events"]).withColumn(
        "ym_month", F.substring("transaction_date", 1, 7))
    support = kept_rows(classified["support_logs"]).withColumn(
        "ym_month", F.substring("log_date", 1, 7))
    return LoadedSources(classified, accounts, billing, support)


def fill_missing_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Give rows with a null id a new id above every existing one, unique within the table.

    New ids are the greatest existing id plus a unique increasing row number
    (``monotonically_increasing_id``), so no sort or extra pass is needed; they
    are not contiguous. Use ``assign_row_ids`` where the ids must follow a
    stated order without gaps. Run this over a materialised input so a retried
    task numbers its rows the same way.
    """
    top = df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    new_id = top + 1 + F.monotonically_increasing_id()
    return df.withColumn(id_col, F.coalesce(F.col(id_col), new_id))


def typed_billing(kept: DataFrame) -> DataFrame:
    """Kept billing rows as a typed table: the invoice date as a date, every row with an id."""
    filled = fill_missing_ids(kept.select(*BILLING_COLUMNS), "transaction_id")
    return filled.withColumn("transaction_date", iso_date("transaction_date"))


def typed_support(kept: DataFrame) -> DataFrame:
    """Kept support rows as a typed table: the record date as a date, every row with an id."""
    filled = fill_missing_ids(kept.select(*SUPPORT_COLUMNS), "log_id")
    return filled.withColumn("log_date", iso_date("log_date"))


def _sql_order(columns: list[str], first: str | None) -> str:
    parts = [f"{first} DESC NULLS LAST"] if first else []
    parts += [f"{c} ASC NULLS FIRST" for c in columns if c != first]
    return ", ".join(parts)


def sql_outcomes(table: str) -> str:
    """DuckDB SQL labelling every row of one feed with its load outcome."""
    rules = FEED_RULES[table]
    cols = rules["columns"]
    idc = rules["id"]
    all_cols = ", ".join(cols)
    missing = " OR ".join(f"{c} IS NULL" for c in rules["required"])
    if idc:
        version = (f"CASE WHEN {idc} IS NULL THEN 1 ELSE dense_rank() OVER "
                   f"(PARTITION BY {idc} ORDER BY {_sql_order(cols, 'loaded_at')}) END")
    else:
        version = "1"
    checks = f"WHEN {missing} THEN 'null_value' "
    if rules["date"]:
        checks += f"WHEN NOT coalesce({valid_date(rules['date'])}, false) THEN 'bad_date' "
    if table == "support_logs":
        checks += "WHEN csat_score IS NOT NULL AND (csat_score < 1 OR csat_score > 5) THEN 'csat_range' "
    return f"""
    SELECT '{table}' AS source_table, {all_cols},
           CASE WHEN copy_n > 1 THEN 'repeat'
                WHEN version_n > 1 THEN 'superseded'
                {checks}
                ELSE 'kept' END AS outcome
    FROM (
        SELECT *, {version} AS version_n FROM (
            SELECT *, row_number() OVER (PARTITION BY {all_cols}) AS copy_n FROM {table}
        ) WHERE copy_n = 1
        UNION ALL BY NAME
        SELECT *, 1 AS version_n FROM (
            SELECT *, row_number() OVER (PARTITION BY {all_cols}) AS copy_n FROM {table}
        ) WHERE copy_n > 1
    )"""


# Reference SQL: the kept rows of the three feeds, as common table expressions
# named kept_accounts, kept_billing and kept_support (billing and support with ym_month).
KEPT_SOURCES_CTES = f"""
kept_accounts AS (
    SELECT {", ".join(ACCOUNTS_COLUMNS)} FROM ({sql_outcomes("accounts")}) WHERE outcome = 'kept'
),
kept_billing AS (
    SELECT {", ".join(BILLING_COLUMNS)}, substr(transaction_date, 1, 7) AS ym_month
    FROM ({sql_outcomes("billing_events")}) WHERE outcome = 'kept'
),
kept_support AS (
    SELECT {", ".join(SUPPORT_COLUMNS)}, substr(log_date, 1, 7) AS ym_month
    FROM ({sql_outcomes("support_logs")}) WHERE outcome = 'kept'
)"""

# Reference SQL: rows per table and load outcome.
LOAD_OUTCOME_COUNTS_SQL = f"""
SELECT source_table, outcome, count(*)::BIGINT AS row_count FROM (
    {sql_outcomes("accounts")}
) GROUP BY ALL
UNION ALL
SELECT source_table, outcome, count(*)::BIGINT FROM (
    {sql_outcomes("billing_events")}
) GROUP BY ALL
UNION ALL
SELECT source_table, outcome, count(*)::BIGINT FROM (
    {sql_outcomes("support_logs")}
) GROUP BY ALL
"""


def quarantine_summary(classified: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table, outcome and load month (null for the client master, which has no load time)."""
    parts = []
    for t, df in classified.items():
        month = (F.date_format(utc_date("loaded_at"), "yyyy-MM") if "loaded_at" in df.columns
                 else F.lit(None).cast("string"))
        parts.append(df.where(F.col("outcome") != "kept").groupBy(
            F.lit(t).alias("source_table"), "outcome", month.alias("load_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL: rejected rows per table, outcome and load month.
QUARANTINE_SUMMARY_SQL = f"""
SELECT source_table, outcome, NULL::VARCHAR AS load_month, count(*)::BIGINT AS row_count
FROM ({sql_outcomes("accounts")}) WHERE outcome <> 'kept' GROUP BY ALL
UNION ALL
SELECT source_table, outcome, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m'), count(*)::BIGINT
FROM ({sql_outcomes("billing_events")}) WHERE outcome <> 'kept' GROUP BY ALL
UNION ALL
SELECT source_table, outcome, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m'), count(*)::BIGINT
FROM ({sql_outcomes("support_logs")}) WHERE outcome <> 'kept' GROUP BY ALL
"""
