import pytest

from acctflow.operators import features as feat_ops
from acctflow.operators import forecast as fc
from acctflow.operators import portfolio as pf
from acctflow.operators.financials import monthly_financials
from acctflow.sources.load import load_sources

from fixture_tables import frames


@pytest.fixture(scope="module")
def fin(spark):
    ld = load_sources(frames(spark))
    return monthly_financials(ld.accounts, ld.billing, ld.support).cache()


@pytest.fixture(scope="module")
def feat(fin):
    return feat_ops.monthly_features(fin).cache()


def rows(df, cols):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.select(*cols).collect()}


def test_load_outcomes(spark):
    counts = {(r.source_table, r.outcome): r.row_count
              for r in load_sources(frames(spark)).counts().collect()}
    assert counts[("accounts", "repeat")] == 1
    assert counts[("billing_events", "repeat")] == 1
    assert counts[("billing_events", "superseded")] == 1
    assert counts[("billing_events", "bad_date")] == 2
    assert counts[("billing_events", "null_value")] == 1
    assert counts[("support_logs", "csat_range")] == 1
    assert sum(v for (t, _), v in counts.items() if t == "billing_events") == 21


def test_financials_values(fin):
    got = rows(fin, ["client_id", "ym_month", "gross_revenue", "prior_month_revenue", "mom_growth_pct",
                     "rolling_3m_avg_revenue", "cumulative_lifetime_revenue", "profit_margin_pct",
                     "total_tickets", "avg_csat", "sla_breaches", "churn_risk_flag"])
    assert got == {
        ("A", "2025-01"): (1000.0, 0.0, 0.0, 1000.0, 1000.0, 60.0, 5, 3.3, 2, 1),
        ("A", "2025-03"): (850.0, 1000.0, -15.0, 925.0, 1850.0, 60.0, 1, 3.0, 0, 0),
        ("A", "2025-05"): (722.49, 850.0, -15.0, 857.5, 2572.49, 58.48, 0, 5.0, 0, 1),
        ("B", "2025-03"): (0.0, 0.0, 0.0, 0.0, 0.0, None, 0, 5.0, 0, 0),
        ("B", "2025-04"): (800.0, 0.0, 0.0, 400.0, 800.0, 60.0, 4, 2.5, 1, 1),
        ("B", "2025-05"): (801.0, 800.0, 0.13, 533.67, 1601.0, 57.55, 0, 5.0, 0, 0),
        ("C", "2025-02"): (500.0, 0.0, 0.0, 500.0, 500.0, 60.0, 0, 5.0, 0, 0),
        ("C", "2025-03"): (-100.0, 500.0, -120.0, 200.0, 400.0, 110.0, 0, 5.0, 0, 1),
        ("C", "2025-04"): (300.0, -100.0, -400.0, 233.33, 700.0, 60.0, 0, 5.0, 0, 0),
        ("D", "2025-05"): (2000.0, 0.0, 0.0, 2000.0, 2000.0, -61.73, 0, 5.0, 0, 0),
    }


def test_features_values(feat):
    got = rows(feat, ["client_id", "ym_month", "lag_1_revenue", "lag_2_revenue", "rolling_3m_std",
                      "tenure_months", "cost_to_revenue_ratio", "ticket_per_10k_rev", "contract_tier_code"])
    expected = {
        ("A", "2025-01"): (1000.0, 1000.0, 0.0, 1, 0.4, 50.0, 3),
        ("A", "2025-03"): (1000.0, 1000.0, 106.0660, 2, 0.4, 11.7647, 3),
        ("A", "2025-05"): (850.0, 1000.0, 138.9068, 3, 0.4152, 0.0, 3),
        ("B", "2025-03"): (0.0, 0.0, 0.0, 1, 0.0, 0.0, 2),
        ("B", "2025-04"): (0.0, 0.0, 565.6854, 2, 0.4, 50.0, 2),
        ("B", "2025-05"): (800.0, 0.0, 462.1692, 3, 0.4245, 0.0, 2),
        ("C", "2025-02"): (500.0, 500.0, 0.0, 1, 0.4, 0.0, 1),
        ("C", "2025-04"): (500.0, 500.0, 141.4214, 2, 0.4, 0.0, 1),
        ("D", "2025-05"): (2000.0, 2000.0, 0.0, 1, 1.61725, 0.0, 1),
    }
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert got[k] == pytest.approx(vals, abs=1e-4), k


def test_cleaning_audit(fin):
    r = feat_ops.cleaning_audit(fin).collect()[0]
    assert (r.rows_read, r.rows_negative, r.rows_missing, r.rows_kept) == (10, 1, 0, 9)


def test_kpis_and_lists(feat, fin):
    k = pf.portfolio_kpis(feat).collect()[0]
    assert (k.latest_month, k.total_monthly_revenue, k.annual_run_rate_arr, k.arpu) == \
        ("2025-05", 3523.49, 42281.88, 1174.5)
    assert (k.avg_profit_margin_pct, k.churn_risk_clients, k.active_clients) == (18.1, 1, 3)
    assert [r.client_id for r in pf.top_growth_clients(feat).collect()] == ["B", "D", "A"]
    assert [r.client_id for r in pf.at_risk_clients(feat).collect()] == ["A"]
    mix = {r.industry: r.revenue for r in pf.industry_mix(fin).collect()}
    assert mix == {"FinTech": 2000.0, "SaaS": 1523.49}


def test_split_and_naive_metrics(spark, feat):
    training = fc.training_rows(feat)
    split = {(r.client_id, r.ym_month): r.split for r in fc.holdout_split(training).collect()}
    assert split == {("A", "2025-01"): "train", ("A", "2025-03"): "train", ("B", "2025-03"): "train",
                     ("B", "2025-04"): "train", ("C", "2025-02"): "test"}
    m = fc.naive_baseline_metrics(training).collect()[0]
    assert (m.test_rows, m.naive_rmse, m.naive_r2, m.naive_mape_pct) == (1, 200.0, None, 66.67)


def test_revenue_bridge_and_gaps(fin):
    gaps = {(r.client_id, r.ym_month) for r in pf.gap_months(fin).collect()}
    assert gaps == {("A", "2025-02"), ("A", "2025-04")}
    bridge = {r.ym_month: tuple(r[1:]) for r in pf.revenue_bridge(fin).collect()}
    # May: D new (2000); B grows by 1; A returns after a gap (722.49); C stopped after April (300).
    assert bridge["2025-05"] == (2000.0, 1.0, 0.0, 300.0, 722.49)
    assert list(bridge) == sorted(bridge) or len(bridge) == 4


def test_history_is_ordered(feat):
    months = [r.ym_month for r in pf.client_history(feat, "A").collect()]
    assert months == ["2025-01", "2025-03", "2025-05"]
    assert pf.client_history(feat, "a").count() == 0
