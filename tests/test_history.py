"""Vintages, tiers over time, client versions, churn and late deliveries, with expected rows written by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from acctflow.operators import churn
from acctflow.operators import forecast as fc
from acctflow.operators import history as hi
from acctflow.sources.schemas import ACCOUNTS_SCHEMA, BILLING_SCHEMA, FEATURES_COLUMNS, PREDICTOR_COLUMNS

UPDATES = ("update_id long, client_id string, client_name string, industry string, region string, onboard_date date, "
           "contract_tier string, loaded_at timestamp")


def bill(key, day, amount, loaded, status="Paid", client="C1"):
    return key, client, day, D(amount), D(1), status, dt.datetime.fromisoformat(loaded)


def update(key, tier, loaded, client="C1", name="One"):
    return key, client, name, "Media", "Europe", dt.date(2023, 1, 1), tier, dt.datetime.fromisoformat(loaded)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_vintages_take_back_what_was_corrected(spark):
    feed = [
        bill(1, "2024-01-05", 100, "2024-01-06"), bill(1, "2024-01-05", 80, "2024-03-02"),  # corrected in March
        bill(2, "2024-01-07", 10, "2024-01-08"), bill(2, "2024-01-07", 10, "2024-01-08"),  # delivered twice
        bill(3, "2024-01-09", 5, "2024-02-01"), bill(3, "2024-01-09", 7, "2024-02-20", "Failed"),  # gone within its month
        bill(None, "2024-02-09", 4, "2024-02-10"), bill(4, "2024-02-09", 6, "2024-02-10"), bill(4, "2024-02-09", 6, "2024-04-10", "Refunded"),
    ]
    assert rows(hi.revenue_vintages(spark.createDataFrame(feed, BILLING_SCHEMA))) == [
        ("2024-01", "2024-01", 2, 110.0, None), ("2024-01", "2024-02", 2, 110.0, 0.0), ("2024-01", "2024-03", 2, 90.0, -20.0),
        ("2024-01", "2024-04", 2, 90.0, 0.0),
        ("2024-02", "2024-02", 2, 10.0, None), ("2024-02", "2024-03", 2, 10.0, 0.0), ("2024-02", "2024-04", 1, 4.0, -6.0),
    ]


def test_tier_held_on_the_invoice_date(spark):
    billing = spark.createDataFrame([
        bill(1, "2024-01-01", 1, "2024-01-02"),  # before any update: the first tier
        bill(2, "2024-01-10", 2, "2024-01-12"),  # the day of the second update
        bill(3, "2024-01-11", 4, "2024-01-12"), bill(4, "2024-02-01", 8, "2024-02-02"),
        bill(5, "2024-01-11", 16, "2024-01-12", client="unknown"), bill(6, "2024-01-11", 32, "2024-01-12", "Pending"),
    ], BILLING_SCHEMA)
    updates = spark.createDataFrame([
        update(1, "SMB", "2024-01-05"), update(3, "Enterprise", "2024-01-10 23:00:00"), update(2, "Trial", "2024-01-10 23:00:00"),
        update(4, None, "2024-01-20"), update(5, "SMB", "2024-02-02"), update(5, "SMB", "2024-02-02"),
    ], UPDATES)
    assert rows(hi.tier_revenue_history(billing.withColumn("ym_month", F.lit("")), updates)) == [
        ("2024-01", "Enterprise", 2, 6.0, 1), ("2024-01", "SMB", 1, 1.0, 1), ("2024-02", "Enterprise", 1, 8.0, 1)]


def test_dimension_is_the_same_load_by_load(spark, tmp_path):
    at = dt.datetime.fromisoformat
    feed = [update(1, "SMB", "2024-01-01"), update(2, "SMB", "2024-01-02"), update(4, "Trial", "2024-01-03"), update(3, "SMB", "2024-01-03"),
            update(5, None, "2024-01-04"), update(6, "SMB", "2024-01-05"), update(7, "SMB", "2024-01-05", "C2")]
    wanted = [("C1", "SMB", at("2024-01-01"), at("2024-01-03"), False), ("C1", "SMB", at("2024-01-05"), None, True),
              ("C1", "Trial", at("2024-01-03"), at("2024-01-05"), False), ("C2", "SMB", at("2024-01-05"), None, True)]
    found = lambda d: sorted(map(tuple, d.versions().select("client_id", "contract_tier", "valid_from", "valid_to", "is_current").collect()), key=lambda r: r[:3])
    together, apart = (hi.ClientDimension(spark, f"{tmp_path}/{name}") for name in ("together", "apart"))
    together.apply(spark.createDataFrame(feed, UPDATES))
    assert found(together) == wanted
    for day in sorted({r[-1] for r in feed}):
        for _ in range(2):  # every load is applied twice in a row
            apart.apply(spark.createDataFrame([r for r in feed if r[-1] == day], UPDATES))
    assert found(apart) == wanted
    assert {r.update_id for r in spark.read.parquet(f"{tmp_path}/apart/quarantine").collect()} == {5}


def client(spark, *, region="Europe"):
    return spark.createDataFrame([("C1", "One", "Media", region, dt.date(2023, 1, 1), "SMB")], ACCOUNTS_SCHEMA)


def features(spark, months):
    """Made-up feature rows: client and month; clients whose id ends in 0 shrink."""
    made = spark.createDataFrame(months, "client_id string, ym_month string")
    shrinks = F.col("client_id").endswith("0").cast("double")
    return made.select(*[F.col(c) if c in made.columns else (1 - shrinks if c in PREDICTOR_COLUMNS else F.lit(0)).alias(c) for c in FEATURES_COLUMNS])


def test_churn_probabilities(spark):
    stays = [(f"C{i}", f"2024-0{m}") for i in range(1, 60) for m in range(1, 5) if i % 10 or m < 3]
    outlook = lambda f, trees=5: churn.churn_outlook(churn.learn_churn(churn.stop_examples(f)), f)
    assert {r.stop_probability for r in outlook(features(spark, [(c, m) for c, m in stays if int(c[1:]) % 10])).collect()} == {0.0}
    assert [r.stop_probability for r in outlook(features(spark, [("C1", "2024-01")])).collect()] == [None]
    assert outlook(features(spark, [])).count() == 0
    mixed = features(spark, stays + [("C990", "2024-04"), ("C991", "2024-04")])
    found = {r.client_id: r.stop_probability for r in outlook(mixed.repartition(5)).collect()}
    assert found == {r.client_id: r.stop_probability for r in outlook(mixed).collect()}
    assert 0 <= found["C991"] < found["C990"] <= 1


@pytest.mark.parametrize("n", [0, 1, 2, 9, 23])
def test_split_by_position(spark, n):
    ids = ["", "a", "ab", "abc", "abcd", "abcde", "é", "日本", "abd", "b", "Z"]
    made = sorted(((ids[i % 11], f"2024-{i // 11 + 1:02}") for i in range(n)), key=lambda r: (r[0].encode(), r[1]))
    split = fc.holdout_split(spark.createDataFrame(made, "client_id string, ym_month string").repartition(3))
    assert {(r[0], r[1]) for r in split.where("split = 'train'").collect()} == set(made[:n * 4 // 5])
