"""Column expressions shared by the jobs.

Money is carried as integer cents (``bigint``) while it is summed and divided:
long sums are exact and run inside whole-stage codegen, where sums of wide
decimals fall back to arbitrary-precision arithmetic. Ratios reported to two
places are computed with exact integer division that rounds halves away from
zero, so a value such as 57.555 can never flip because of binary floating
point. Results leave the jobs as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Churn-risk thresholds: satisfaction below 3.00, two or more service-level
# breaches, or revenue below 85% of the previous billed month.
CSAT_RISK_BELOW_CENTS = 300
BREACHES_RISK_AT = 2
REVENUE_DROP_PERCENT = 85

# Contract tier codes used by the forecast; any other tier text is 1.
TIER_CODES = {"Enterprise": 3, "Mid-Market": 2, "SMB": 1}

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column) -> Column:
    """A two-place decimal as a whole number of cents."""
    return (col_of(c) * 100).cast("bigint")


def double_to_cents(c: str | Column) -> Column:
    """A double holding a two-place amount as whole cents (exact for such doubles)."""
    return F.round(col_of(c) * 100, 0).cast("bigint")


def cents_to_double(c: str | Column) -> Column:
    """Cents as a double; equals casting the two-place decimal to double."""
    return col_of(c) / F.lit(100.0)


def div_round_half_away(n: str | Column, d: str | Column) -> Column:
    """Integer quotient n / d rounded half away from zero; null when d is 0 or null."""
    n, d = col_of(n), col_of(d)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.when(negative & (n != 0), -q).otherwise(q)
    )


def percent_hundredths(n_cents: str | Column, d_cents: str | Column) -> Column:
    """100 * n / d as hundredths of a percent, rounded half away from zero."""
    return div_round_half_away(col_of(n_cents) * 10000, d_cents)


def _date_parts(t: Column) -> tuple[Column, Column, Column]:
    return (F.substring(t, 1, 4).try_cast("int"), F.substring(t, 6, 2).try_cast("int"),
            F.substring(t, 9, 2).try_cast("int"))


def is_valid_iso_date(text: str | Column) -> Column:
    """True when the text is exactly a calendar date written YYYY-MM-DD (proleptic Gregorian).

    The pattern guarantees digits, so the calendar check is integer arithmetic
    (month range, days in the month, leap years) and stays inside generated code.
    """
    t = col_of(text)
    y, m, d = _date_parts(t)
    leap = ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))
    days = (F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(m.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))
    return F.coalesce(
        t.rlike(ISO_DATE_PATTERN) & (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= days),
        F.lit(False))


def iso_date(text: str | Column) -> Column:
    """The date of a valid YYYY-MM-DD text, else null."""
    t = col_of(text)
    return F.when(is_valid_iso_date(t), t.try_cast("date"))


def month_key(text: str | Column) -> Column:
    """Calendar month YYYY-MM of a valid date text, else null."""
    t = col_of(text)
    return F.when(is_valid_iso_date(t), F.substring(t, 1, 7))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def churn_risk_flag(avg_csat_cents: str | Column, breaches: str | Column,
                    revenue_cents: str | Column, prior_cents: str | Column,
                    csat_below_cents: int = CSAT_RISK_BELOW_CENTS,
                    breaches_at: int = BREACHES_RISK_AT,
                    drop_percent: int = REVENUE_DROP_PERCENT) -> Column:
    """1 when satisfaction is low, breaches pile up or revenue falls by more than the allowed share."""
    low_csat = col_of(avg_csat_cents) < csat_below_cents
    sla = col_of(breaches) >= breaches_at
    drop = col_of(revenue_cents) * 100 < col_of(prior_cents) * drop_percent
    return F.when(low_csat | sla | drop, F.lit(1)).otherwise(F.lit(0))


def tier_code(tier: str | Column) -> Column:
    """Numeric code of a contract tier: exact 'Enterprise' 3, 'Mid-Market' 2, anything else 1."""
    pairs = []
    for name, code in TIER_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(tier)), F.lit(1)).cast("int")


def format_currency(amount: str | Column) -> Column:
    """'$' then the amount with thousands separators and two decimals ('$-1,234.50')."""
    return F.concat(F.lit("$"), F.format_number(col_of(amount).cast("double"), 2))


def format_percent(value: str | Column) -> Column:
    """The value as a double with one decimal and '%'; a missing value prints 'nan%'."""
    v = col_of(value).cast("double")
    text = F.call_function("format_number", v, F.lit("0.0"))
    return F.concat(F.coalesce(text, F.lit("nan")), F.lit("%"))


def risk_label(flag: str | Column) -> Column:
    return F.when(col_of(flag) == 1, F.lit("RISK")).otherwise(F.lit("STABLE"))
