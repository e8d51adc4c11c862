"""The distributed sequence operator against a brute-force loop, with a hot group."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from quarry.operators.sequence import distributed_ranks, neighbour_rows, ordered_sequence


def _rows():
    # Invented values: group "hot" holds most rows and spans several ranges;
    # NULL groups and NULL values are included.
    rows = []
    for i in range(1, 1200):
        g = "hot" if i % 5 else (None if i % 3 == 0 else f"g{i % 7}")
        v = None if i % 11 == 0 else float((i * 31) % 17)
        rows.append((i, g, v))
    return rows


def test_positions_and_running_sums_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(9)
    seq = ordered_sequence(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], ["g"], value_col="v",
                           position_col="pos", running_col="run")
    got = {r.id: (r.pos, r.run) for r in seq.collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    expected = {}
    for members in groups.values():
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
        total = None
        for pos, r in enumerate(members, start=1):
            if r[2] is not None:
                total = (total or 0.0) + r[2]
            expected[r[0]] = (pos, total)
    assert got.keys() == expected.keys()
    for k, (pos, run) in expected.items():
        assert got[k][0] == pos
        assert (got[k][1] is None and run is None) or abs(got[k][1] - run) < 1e-6


def test_ranks_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(5)
    out = {r.id: (r.rank, r.dense_rank) for r in distributed_ranks(df, "v", True, ["g"]).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    for members in groups.values():
        values = [r[2] for r in members]
        distinct = sorted({v for v in values if v is not None}, reverse=True)
        has_null = any(v is None for v in values)
        for r in members:
            v = r[2]
            if v is None:
                rank = sum(1 for x in values if x is not None) + 1
                dense = len(distinct) + 1
            else:
                rank = 1 + sum(1 for x in values if x is not None and x > v)
                dense = 1 + sum(1 for x in distinct if x > v)
            assert out[r[0]] == (rank, dense), (r, has_null)


def test_neighbours_per_group(spark):
    from quarry.operators.sequence import neighbour_values

    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(6)
    out = neighbour_values(df, [F.col("id").asc()], ["g"], "v", "prev_v", "next_v", default=-1.0)
    got = {r.id: (r.prev_v, r.next_v) for r in out.collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r[0])
        for i, r in enumerate(members):
            prev = members[i - 1][2] if i > 0 else -1.0
            nxt = members[i + 1][2] if i + 1 < len(members) else -1.0
            assert got[r[0]] == (prev, nxt)


def test_neighbours_across_batches_and_ranges(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for rows, size in ((1, 1), (5, 1), (40, 3), (900, 7)):
            spark.conf.set(setting, size)
            # Groups of any size, among them single rows between the ranges of a large one.
            df = spark.range(rows).selectExpr("id", "if(id % 50 = 3, id, -1) AS g", "nullif(id % 4, 0) AS v", "cast(id AS string) AS __row")
            got = {r.id: (r.p, r.n) for r in neighbour_rows(df, [F.col("id")], ["g"], ["id", "v"], "p", "n").collect()}
            pair = lambda i: (i, i % 4 or None) if 0 <= i < rows else None
            beside = lambda i, step: beside(i + step, step) if (i + step) % 50 == 3 and 0 <= i + step < rows else pair(i + step)
            assert got == {i: (None, None) if i % 50 == 3 else (beside(i, -1), beside(i, 1)) for i in range(rows)}
    finally:
        spark.conf.set(setting, before)
    assert neighbour_rows(df.where("v > 9"), [F.col("id")], ["g"], ["v"], "p", "n").isEmpty()


def test_random_inputs_against_python(spark):
    import random

    for seed in (1, 2, 3):
        rng = random.Random(seed)
        # Generated rows: a few groups (one NULL), heavy ties on the order value, NULL values.
        rows = [(i, rng.choice(["a", "b", None, "a", "a"]), rng.choice([None, 1.0, 2.0, 2.0, 3.5]))
                for i in range(rng.randint(50, 600))]
        df = spark.createDataFrame(rows, "id long, g string, v double").repartition(rng.randint(1, 7))
        seq = ordered_sequence(df, [F.col("v").asc_nulls_first(), F.col("id").desc()], ["g"], value_col="v",
                               position_col="pos", running_col="run")
        got = {r.id: (r.pos, r.run) for r in seq.collect()}
        groups = defaultdict(list)
        for r in rows:
            groups[r[1]].append(r)
        for members in groups.values():
            members.sort(key=lambda r: (r[2] is not None, r[2] or 0.0, -r[0]))
            total = None
            for pos, r in enumerate(members, start=1):
                if r[2] is not None:
                    total = (total or 0.0) + r[2]
                assert got[r[0]][0] == pos
                assert got[r[0]][1] == total or abs(got[r[0]][1] - total) < 1e-9
