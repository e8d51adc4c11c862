from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import basic as b
from quarry.sources import io


def _people(spark):
    # Invented people, with a NULL department, an empty name and an exact repeat.
    return spark.createDataFrame(
        [(1, "Ann", "A", 10.0, "x, y"), (2, "Bo", "A", 30.0, None), (3, "Cy", "B", 30.0, ""),
         (4, "", None, None, " z "), (4, "", None, None, " z ")],
        "id long, name string, dept string, pay double, tags string")


def test_filters_and_projection(spark):
    df = _people(spark)
    assert b.filter_in(df, "dept", ["A"]).count() == 2
    assert b.filter_like(df, "name", "A%").count() == 1
    assert b.filter_substring(df, "name", prefix="B", contains="o").count() == 1
    assert b.filter_regex(df, "name", "^[AB]").count() == 2
    assert b.filter_present(df, ["name", "dept"]).count() == 3
    out = b.rename_drop(b.derive(df, double_pay=F.col("pay") * 2), {"name": "who"}, ["tags"])
    assert out.columns == ["id", "who", "dept", "pay", "double_pay"]
    assert sorted(r.item for r in b.explode_list(df, "tags").collect()) == ["", "x", "y", "z", "z"]
    assert b.cast_columns(spark.createDataFrame([("3.7",), ("x",), ("5",)], "v string"),
                          {"v": "int"}).collect()[2].v == 5


def test_group_operators(spark):
    df = _people(spark)
    assert sorted(r.id for r in b.group_max_rows(df, ["dept"], "pay").collect()) == [2, 3]
    assert [r.id for r in b.above_group_average(df, ["dept"], "pay").collect()] == [2]
    assert b.distinct_rows(df).count() == 4
    assert b.dedupe_by(df, ["dept"]).count() == 3
    hist = b.category_histogram(df, ["dept"], "name", ["Ann", "Bo"]).where("dept = 'A'").first()
    assert hist.histogram == {"Ann": 1, "Bo": 1}
    counts = {r.dept: r.dept_size for r in b.partition_counts(df, {"dept_size": ["dept"]}).collect()}
    assert counts == {"A": 2, "B": 1, None: 2}
    latest = b.latest_per_key(df, ["dept"], F.col("pay")).where("dept = 'A'").first()
    assert latest.id == 2
    top = b.top_k_per_group(df, ["dept"], [F.col("pay").desc(), F.col("id")], 1).collect()
    assert sorted((r.dept or "", r.id) for r in top) == [("", 4), ("A", 2), ("B", 3)]


def test_children_and_lookup(spark):
    parents = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "name string, pid int")
    kids = _people(spark)
    got = {r.name: r.child_count for r in b.count_children(parents, kids, "name", "dept").collect()}
    assert got == {"A": 2, "B": 1, "C": 0}
    dim = spark.createDataFrame([("A", "Alpha")], "code string, label string")
    looked = b.lookup_with_default(kids, dim, "dept", "code", {"label": "Unknown"})
    assert sorted(r.label for r in looked.collect()) == ["Alpha", "Alpha", "Unknown", "Unknown", "Unknown"]


def test_io_helpers(spark):
    assert io.from_range(spark, 1, 10, inclusive=True).count() == 10
    df = io.from_rows(spark, [(1, "a"), (2, "b")], "k int, v string")
    out = io.sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE k > 1", t=df)
    assert out.first().n == 1
    assert "t" not in [t.name for t in spark.catalog.listTables()]


def test_for_each_row_runs_on_every_row(spark):
    acc = spark.sparkContext.accumulator(0)

    def add(row):
        acc.add(row.id)

    b.for_each_row(_people(spark), add)
    assert acc.value == 1 + 2 + 3 + 4 + 4


def test_rank_rows_two_orderings(spark):
    df = spark.createDataFrame(
        [(1, "A", 10.0, 5), (2, "A", 30.0, 5), (3, "A", 30.0, 1), (4, "A", None, 9), (5, "B", 1.0, None)],
        "id long, g string, price double, reviews int")
    got = {r.id: (r.price_rank, r.popularity_rank)
           for r in b.rank_rows(df, ["g"], {"price_rank": ("price", True),
                                            "popularity_rank": ("reviews", True)}).collect()}
    assert got == {1: (3, 2), 2: (1, 2), 3: (1, 4), 4: (4, 1), 5: (1, 1)}


def test_bounded_broadcast_checks_size(spark):
    from quarry.operators.joins import bounded_broadcast

    small = spark.range(5)
    assert bounded_broadcast(small, max_rows=2) is small
    hinted = bounded_broadcast(small, max_rows=10)
    assert hinted is not small
    plan = spark.range(100).join(hinted, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_small_generic_helpers(spark):
    import datetime as dt

    df = spark.createDataFrame([("2014-03-02", 1999, 3.0), ("bad", 2021, None), (None, None, 1.0)],
                               "d string, y int, v double")
    dated = b.to_dates(df, ["d"])
    assert [r.d for r in dated.collect()] == [dt.date(2014, 3, 2), None, None]
    t = b.tenure(dated, "d", dt.date(2014, 3, 12)).first()
    assert (t.days_employed, t.first_anniversary, t.formatted_hire_date) == (10, dt.date(2015, 3, 2), "March 2014")
    yf = {r.y: (r.decade, r.content_age) for r in b.year_features(df, "y", dt.date(2024, 5, 15)).collect()}
    assert yf == {1999: (1990, 25), 2021: (2020, 3), None: (None, None)}
    stamped = b.stamp_audit(df, dt.datetime(2024, 5, 15), "v2").first()
    assert stamped.processing_version == "v2" and stamped.created_at == stamped.updated_at
    numbered = b.number_rows_global(df, [F.col("v").asc_nulls_last(), F.col("y").asc_nulls_first()], "n")
    assert sorted((r.v, r.n) for r in numbered.collect() if r.v is not None) == [(1.0, 1), (3.0, 2)]
    run = {r.y: r.running_total for r in b.running_total(df, [F.col("y").asc_nulls_first()], "v").collect()}
    assert run == {None: 1.0, 1999: 4.0, 2021: 4.0}
