from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.__main__ import main
from quarry.operators.history import build_history, merge_history
from quarry.plans import hr, medallion as m, titles
from quarry.session import WAREHOUSE_SETTING, latest_version, read_table, table_path


@pytest.fixture
def warehouse(spark, tmp_path):
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    yield tmp_path
    spark.conf.unset(WAREHOUSE_SETTING)


def test_reports_read_the_newest_version(spark, sf_dir, warehouse):
    assert latest_version(spark, "gold_hosts") is None
    first = m.gold_hosts_job(spark, sf_dir)
    before = latest_version(spark, "gold_hosts")
    second = m.gold_hosts_job(spark, sf_dir)
    newest = latest_version(spark, "gold_hosts")
    assert newest > before
    assert first.count() == second.count() > 0  # the older version is still there

    report = m.host_tier_summary_job(spark, sf_dir)
    assert len(os.listdir(warehouse / "gold_hosts")) == 2
    assert {os.path.dirname(f.removeprefix("file://")) for f in report.inputFiles()} == {newest.removeprefix("file:")}
    assert sorted(map(str, report.collect())) == sorted(map(str, m.host_tier_summary(second).collect()))


def test_tables_of_another_input_are_not_reused(spark, warehouse, tmp_path_factory):
    inputs = [str(tmp_path_factory.mktemp("input")) for _ in range(2)]

    def folder_job(session, root):
        path = table_path(session, "folder", root)
        session.createDataFrame([(root,)], "root string").write.parquet(path)
        return session.read.parquet(path)

    for root in [*inputs, inputs[0] + "/"]:
        assert m.kept_table(spark, root, folder_job).first().root == root.rstrip("/")
    assert len(os.listdir(warehouse / "folder")) == 2


def test_unfinished_versions_are_not_read(spark, warehouse):
    (warehouse / "gold_hosts" / "99990101T000000").mkdir(parents=True)
    assert latest_version(spark, "gold_hosts") is None


def test_command_line_keeps_existing_results(spark, sf_dir, tmp_path):
    out = tmp_path / "result"
    out.mkdir()
    (out / "notes.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        main(["salary_bands", sf_dir, "--out", str(out)])
    assert (out / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("report", [
    lambda s, d: hr.above_department_average(read_table(s, d, "employees")),
    lambda s, d: hr.department_top_earners(read_table(s, d, "employees")),
    lambda s, d: titles.country_stats_attached_job(s, d),
    lambda s, d: titles.large_country_titles_job(s, d),
])
def test_group_statistics_leave_the_rows_in_place(spark, sf_dir, report):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_late_snapshot_splits_a_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    table = lambda rows: spark.createDataFrame(rows, "id long, v string, ts timestamp")
    earlier, late = table([(1, "a", day(1)), (1, "a", day(3)), (2, "x", day(1))]), table([(1, "b", day(2))])
    merged = merge_history(build_history(earlier, "id", ["v"], "ts"), late, "id", ["v"], "ts", earlier)
    got = sorted((r.id, r.valid_from.day, r.v, r.valid_to and r.valid_to.day) for r in merged.collect())
    assert got == [(1, 1, "a", 2), (1, 2, "b", 3), (1, 3, "a", None), (2, 1, "x", None)]
