"""Small hand-made feeds with the edge cases the jobs must handle.

All names, ids and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from acctflow.sources.schemas import ACCOUNTS_SCHEMA, BILLING_SCHEMA, SUPPORT_SCHEMA

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)

ACCOUNTS = [
    ("A", "Alder", "SaaS", "Europe", dt.date(2024, 1, 1), "Enterprise"),
    ("B", "Birch", "SaaS", "APAC", dt.date(2024, 2, 1), "Mid-Market"),
    ("C", "Cedar", "Media", "Europe", dt.date(2024, 3, 1), "SMB"),
    ("D", "Dogwood", "FinTech", "APAC", dt.date(2024, 4, 1), "Trial"),
    ("E", "Elm", "Media", "APAC", dt.date(2024, 5, 1), "SMB"),
    ("E", "Elm", "Media", "APAC", dt.date(2024, 5, 1), "SMB"),  # delivered twice
]

BILLING = [
    (1, "A", "2025-01-01", D("600.00"), D("240.00"), "Paid", T0),
    (2, "A", "2025-01-31", D("400.00"), D("160.00"), "Paid", T0),
    (3, "A", "2025-03-02", D("850.00"), D("340.00"), "Paid", T0),   # gap month, fall of exactly 15%
    (4, "A", "2025-04-01", D("999.00"), D("400.00"), "Pending", T0),
    (5, "A", "2025-05-01", D("722.49"), D("300.00"), "Paid", T0),   # one cent past the threshold
    (6, "B", "2025-03-10", D("0.00"), D("50.00"), "Paid", T0),      # zero revenue
    (7, "B", "2025-04-10", D("800.00"), D("320.00"), "Paid", T0),   # zero prior
    (8, "B", "2025-05-10", D("801.00"), D("340.00"), "Paid", T0),   # growth 0.125, margin 57.55
    (9, "C", "2025-02-05", D("500.00"), D("200.00"), "Paid", T0),
    (10, "C", "2025-03-05", D("-100.00"), D("10.00"), "Paid", T0),  # negative month
    (11, "C", "2025-04-05", D("300.00"), D("120.00"), "Paid", T0),  # negative prior
    (12, "C", "2025-05-05", D("300.00"), D("120.00"), None, T0),    # null status is not paid
    (13, "D", "2025-04-20", D("50.00"), D("20.00"), "paid", T0),    # casing is not paid
    (14, "D", "2025-05-20", D("2000.00"), D("3234.50"), "Paid", T0),
    (15, "Z", "2025-06-20", D("100.00"), D("40.00"), "Paid", T0),   # unknown client
    (15, "Z", "2025-06-20", D("100.00"), D("40.00"), "Paid", T0),   # exact repeat
    (16, "A", "2025-05-02", D("5.00"), D("1.00"), "Paid", T0),      # superseded below
    (16, "A", "2025-05-02", D("5.00"), D("1.00"), "Failed", T0 + dt.timedelta(days=3)),
    (17, "B", "15/03/2025", D("9.00"), D("1.00"), "Paid", T0),      # unreadable date
    (18, "B", "2025-02-30", D("9.00"), D("1.00"), "Paid", T0),      # no such day
    (None, "B", "2025-01-15", None, D("1.00"), "Paid", T0),         # no id, no fee
]

SUPPORT = [
    (1, "A", "2025-01-01", 2, 0, D("3.40"), T0),
    (2, "A", "2025-01-31", 3, 0, D("3.20"), T0),
    (3, "A", "2025-03-02", 1, 1, D("2.99"), T0),
    (4, "A", "2025-03-20", 0, 1, D("3.00"), T0),   # mean 2.995 rounds to 3.00: safe
    (5, "A", "2025-04-01", 9, 0, D("1.00"), T0),   # month without paid revenue
    (6, "B", "2025-04-10", 4, 0, D("2.50"), T0),
    (7, "B", "2025-05-10", None, None, None, T0),  # all measures missing
    (8, "C", "2025-02-05", 1, 1, D("9.50"), T0),   # score out of range
]


def frames(spark):
    return {
        "accounts": spark.createDataFrame(ACCOUNTS, ACCOUNTS_SCHEMA),
        "billing_events": spark.createDataFrame(BILLING, BILLING_SCHEMA),
        "support_logs": spark.createDataFrame(SUPPORT, SUPPORT_SCHEMA),
    }
