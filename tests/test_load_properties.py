"""Load outcomes on random small feeds against a brute-force classification in plain Python."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from acctflow.sources.load import classify
from acctflow.sources.schemas import BILLING_SCHEMA

T0 = dt.datetime(2025, 1, 1)

# Made-up billing rows drawn from small pools, so repeats, re-sent ids and load-time ties are common.
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["2025-01-05", "2025-02-30", None]),
    st.sampled_from([Decimal("10.00"), Decimal("-5.00"), None]),
    st.sampled_from([Decimal("1.00")]),
    st.sampled_from(["Paid", "paid", None]),
    st.integers(0, 2).map(lambda h: T0 + dt.timedelta(hours=h)),
)


def brute_force(rows):
    outcomes = []
    seen = Counter()
    survivors = []
    for r in rows:
        seen[r] += 1
        if seen[r] > 1:
            outcomes.append("repeat")
        else:
            survivors.append(r)
    for r in survivors:
        same_id = [s for s in survivors if r[0] is not None and s[0] == r[0]]
        if same_id:
            def key(s):
                rest = tuple((v is not None, v) for v in (s[1], s[2], s[3], s[4], s[5]))
                return (-s[6].timestamp(),) + rest
            if min(same_id, key=key) != r:
                outcomes.append("superseded")
                continue
        if r[1] is None or r[3] is None or r[4] is None:
            outcomes.append("null_value")
        elif r[2] != "2025-01-05":
            outcomes.append("bad_date")
        else:
            outcomes.append("kept")
    return Counter(outcomes)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_outcomes_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, BILLING_SCHEMA)
    got = Counter(r.outcome for r in classify(df, "billing_events").collect())
    assert got == brute_force(rows)


def test_results_do_not_depend_on_input_order(spark, odd_dir):
    from pyspark.sql import functions as F

    from acctflow.operators.financials import monthly_financials
    from acctflow.sources.load import load_sources
    from acctflow.sources.readers import read_sources

    from compare import same_rows

    raw = read_sources(spark, odd_dir)
    shuffled = {t: df.repartition(7).orderBy(F.rand(5)).repartition(3) for t, df in raw.items()}
    a, b = load_sources(raw), load_sources(shuffled)
    ok, msg = same_rows([tuple(r) for r in a.counts().collect()], [tuple(r) for r in b.counts().collect()])
    assert ok, msg
    fa = monthly_financials(a.accounts, a.billing, a.support)
    fb = monthly_financials(b.accounts, b.billing, b.support)
    ok, msg = same_rows([tuple(r) for r in fa.collect()], [tuple(r) for r in fb.collect()])
    assert ok, msg
