from __future__ import annotations

import datetime as dt

from quarry.functions.dates import calendar_features, parse_date


def test_calendar_features_edges(spark):
    days = [dt.date(2023, 12, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 5, 31),
            dt.date(2024, 6, 1), dt.date(2024, 8, 31), dt.date(2024, 9, 1), dt.date(2024, 11, 30), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    feats = calendar_features("d")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in feats.items()]).collect()]
    assert [g[5] for g in got] == ["Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall",
                                   "Fall"]
    # 2023-12-31 was a Sunday, 2024-06-01 a Saturday, 2024-05-31 a Friday.
    assert (got[0][3], got[0][4]) == (1, True)
    assert (got[4][3], got[4][4]) == (7, True)
    assert (got[3][3], got[3][4]) == (6, False)
    assert got[8][:5] == (None, None, None, None, None)
    assert (got[0][0], got[0][1], got[0][2]) == (2023, 12, 4)


def test_parse_date_rejects_other_formats(spark):
    df = spark.createDataFrame([("2024-05-15",), ("2024/05/15",), ("15/05/2024",), ("never",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [dt.date(2024, 5, 15), None, None, None, None]
