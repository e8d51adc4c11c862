from __future__ import annotations

import pytest

from quarry.sources.evolving import load_exports, read_evolving

# Made-up deliveries: a column is late, one is new, and the order changes.
DAYS = [("2024-01-01", "id string, price string", [("1", ""), ("2", None)]),
        ("2024-01-02", "id string, price string, stars int", [("1", "5", 3), ("1", "5", 3)]),
        ("2024-01-03", "stars int, id string, `a.b` string", [(4, "3", "x")])]
ALL = {("1", "", None, None), ("2", None, None, None), ("1", "5", 3, None), ("3", None, 4, "x")}


def deliver(spark, folder, days):
    for day, schema, rows in days:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/day={day}")


def test_loading_at_once_or_day_by_day_gives_the_same_rows(spark, tmp_path):
    once, daily = str(tmp_path / "once"), str(tmp_path / "daily")
    reports = []
    for day in DAYS:
        deliver(spark, str(tmp_path / "exports"), [day])
        reports += load_exports(spark, str(tmp_path / "exports"), daily).collect()
    together = load_exports(spark, str(tmp_path / "exports"), once).collect()
    assert reports == together
    assert [(r.appeared, r.missing) for r in together] == [(["id", "price"], []), (["stars"], []), (["a.b"], ["price"])]
    for table in (once, daily):
        rows = read_evolving(spark, table)
        assert rows.columns == ["id", "price", "stars", "a.b"]
        assert rows.count() == 5 and {tuple(r) for r in rows.collect()} == ALL


def test_loading_again_adds_nothing(spark, tmp_path):
    deliver(spark, str(tmp_path / "exports"), DAYS)
    for new in (3, 0):
        assert load_exports(spark, str(tmp_path / "exports"), str(tmp_path / "table")).count() == new
    assert read_evolving(spark, str(tmp_path / "table")).count() == 5


def test_a_column_that_changes_its_type_stops_the_load(spark, tmp_path):
    deliver(spark, str(tmp_path / "exports"), DAYS[:1])
    load_exports(spark, str(tmp_path / "exports"), str(tmp_path / "table"))
    deliver(spark, str(tmp_path / "exports"), [("2024-01-04", "id int", [(1,)])])
    with pytest.raises(ValueError, match="column id is int"):
        load_exports(spark, str(tmp_path / "exports"), str(tmp_path / "table"))
    assert read_evolving(spark, str(tmp_path / "table")).count() == 2
