from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches_sql, assert_rows_equal, rows_of

from quarry.plans import hr

CASES = [
    (hr.department_stats_job, hr.DEPARTMENT_STATS_SQL),
    (hr.large_departments_job, hr.LARGE_DEPARTMENTS_SQL),
    (hr.department_headcount_job, hr.DEPARTMENT_HEADCOUNT_SQL),
    (hr.employee_departments_inner_job, hr.EMPLOYEE_DEPARTMENTS_INNER_SQL),
    (hr.employee_departments_left_job, hr.EMPLOYEE_DEPARTMENTS_LEFT_SQL),
    (hr.department_employees_right_job, hr.DEPARTMENT_EMPLOYEES_RIGHT_SQL),
    (hr.above_department_average_job, hr.ABOVE_DEPARTMENT_AVERAGE_SQL),
    (hr.department_top_earners_job, hr.DEPARTMENT_TOP_EARNERS_SQL),
    (hr.salary_running_total_job, hr.SALARY_RUNNING_TOTAL_SQL),
    (hr.department_salary_rank_job, hr.DEPARTMENT_SALARY_RANK_SQL),
    (hr.salary_neighbours_job, hr.SALARY_NEIGHBOURS_SQL),
    (hr.top_paid_employees_job, hr.TOP_PAID_EMPLOYEES_SQL),
    (hr.salary_bands_job, hr.SALARY_BANDS_SQL),
    (hr.employee_tenure_job, hr.EMPLOYEE_TENURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_hr_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), sql, root)


def _employees(spark, rows):
    schema = ("employee_id long, first_name string, last_name string, age int, department string, "
              "salary double, hire_date date, position string")
    return spark.createDataFrame(rows, schema)


def test_top_earners_keep_ties_and_skip_null_department(spark):
    emp = _employees(spark, [
        (1, "A", "X", 30, "SALES", 100.0, None, "p"),
        (2, "B", "Y", 30, "SALES", 100.0, None, "p"),
        (3, "C", "Z", 30, "SALES", 50.0, None, "p"),
        (4, "D", "W", 30, None, 500.0, None, "p"),
    ])
    got = sorted(r.employee_id for r in hr.department_top_earners(emp).collect())
    assert got == [1, 2]


def test_bands_boundaries(spark):
    emp = _employees(spark, [
        (1, "A", "X", 29, "S", 59999.0, None, "p"),
        (2, "B", "Y", 30, "S", 60000.0, None, "p"),
        (3, "C", "Z", 35, "S", 80000.0, None, "p"),
        (4, "D", "W", None, "S", None, None, "p"),
    ])
    got = {r.employee_id: (r.salary_category, r.age_group) for r in hr.salary_bands(emp).collect()}
    assert got == {1: ("Low", "Young"), 2: ("Medium", "Mid-age"), 3: ("High", "Senior"),
                   4: ("High", "Senior")}


def test_running_total_spans_ranges(spark):
    # Many rows forced into several range partitions; compare with a plain loop.
    rows = [(i, "F", "L", 30, "D", float((i * 37) % 101) if i % 9 else None, dt.date(2020, 1, 1), "p")
            for i in range(1, 400)]
    emp = _employees(spark, rows).repartition(7)
    got = rows_of(hr.salary_running_total(emp).orderBy("position"))
    ordered = sorted(rows, key=lambda r: (r[5] is None, -(r[5] or 0), r[0]))
    total, expected = None, []
    for pos, r in enumerate(ordered, start=1):
        if r[5] is not None:
            total = (total or 0.0) + r[5]
        expected.append((pos, r[0], r[1], r[2], r[5], total))
    assert_rows_equal(got, expected, ordered=True)
