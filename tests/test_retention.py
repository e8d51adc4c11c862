from __future__ import annotations

import datetime as dt
import math

import pytest

from oracle import assert_matches_sql
from quarry.plans import retention as r


def test_empty_months_are_filled_up_to_the_latest_order(spark):
    day = lambda month: dt.date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, 31 if month == 1 else 5)
    rows = [(1, day(1)), (1, day(1)), (1, day(4)), (2, day(1)), (3, day(14)), (None, day(20)), (4, None)]
    lines = spark.createDataFrame([(*row, 2, 5.0) for row in rows],
                                  "customer_id long, order_date date, quantity int, unit_price double")
    cells = {(c.cohort_month, c.month_number): tuple(c)[2:] for c in r.customer_retention(lines).collect()}
    first, last = dt.date(2023, 1, 1), dt.date(2024, 2, 1)
    assert set(cells) == {(first, n) for n in range(14)} | {(last, 0)}
    assert cells[first, 0] == (2, 2, 100.0, 30.0)
    assert cells[first, 3] == (2, 1, 50.0, 10.0)
    assert cells[last, 0] == (1, 1, 100.0, 10.0)
    assert all(cells[first, n] == (2, 0, 0.0, 0.0) for n in range(14) if n not in (0, 3))
    assert r.customer_retention(lines.limit(0)).isEmpty()
