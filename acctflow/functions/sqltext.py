"""Pieces of DuckDB SQL shared by the reference queries that test the jobs.

The reference queries restate each job's definition in plain SQL over the raw
tables, registered as views named ``accounts``, ``billing_events`` and
``support_logs``. Money is summed in integer cents and two-place ratios use
integer division rounding halves away from zero, as the jobs do.
"""


def round_div(n: str, d: str) -> str:
    """SQL for n / d rounded half away from zero to an integer; null when d is 0."""
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def as_double(cents: str) -> str:
    """SQL turning a whole number of cents into a double amount."""
    return f"(CAST({cents} AS DOUBLE) / 100.0::DOUBLE)"


def valid_date(col: str) -> str:
    """SQL test that a text is exactly a calendar date written YYYY-MM-DD."""
    return (f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({col}, 1, 4) <> '0000' AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)")
