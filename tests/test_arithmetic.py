import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from acctflow.functions.expressions import div_round_half_away, percent_hundredths


def test_rounding_matches_decimal(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(-10**12, 10**12), rnd.choice([-1, 1]) * rnd.randint(1, 10**9)) for _ in range(5000)]
    pairs += [(5, 2), (-5, 2), (5, -2), (-5, -2), (1, 3), (2, 3), (0, 7), (7, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", div_round_half_away("n", "d").alias("q")).collect()
    for r in got:
        if r.n is None or r.d is None or r.d == 0:
            assert r.q is None
        else:
            want = int((Decimal(r.n) / Decimal(r.d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            assert r.q == want, (r.n, r.d, r.q, want)


def test_percent_of_cents(spark):
    # 801.00 against 800.00 grows by 0.125%, which rounds to 0.13.
    row = spark.createDataFrame([(80100, 80000)], "a long, b long").select(
        percent_hundredths(F.col("a") - F.col("b"), "b").alias("h")).first()
    assert row.h == 13
