"""HR reports over the employee extract and the department list.

Employees are matched to departments on the exact department name
(case-sensitive, untrimmed).  The department list is a small dimension: it is
broadcast only after a row-count check, otherwise the join is left to the
planner.  Group statistics are pre-aggregated and joined back instead of
being computed with a department-wide window, so a department holding a third
of all employees never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.basic import tenure
from quarry.functions.labels import bucketize
from quarry.operators.joins import bounded_broadcast, small_aggregate
from quarry.operators.sequence import distributed_ranks, neighbour_values, ordered_sequence
from quarry.session import REPORT_DATE, read_table

EMPLOYEE_COLS = ["employee_id", "first_name", "last_name"]


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _departments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


# ---------------------------------------------------------------- aggregates

def department_stats(employees: DataFrame) -> DataFrame:
    """Headcount and salary statistics per department as spelled (NULL is a group)."""
    return employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").alias("total_salary"),
    )


def department_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return department_stats(_employees(spark, root))


DEPARTMENT_STATS_SQL = """
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary, sum(salary) AS total_salary
FROM employees GROUP BY department
"""


def large_departments(employees: DataFrame, min_count: int = 2) -> DataFrame:
    """Departments (NULL a group) with more than ``min_count`` rows, with mean salary."""
    return (employees.groupBy("department")
            .agg(F.count(F.lit(1)).alias("employee_count"), F.avg("salary").alias("avg_salary"))
            .where(F.col("employee_count") > min_count))


def large_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return large_departments(_employees(spark, root))


LARGE_DEPARTMENTS_SQL = """
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary
FROM employees GROUP BY department HAVING count(*) > 2
"""


def department_headcount(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees per listed department, zero for departments without employees.

    Employees are counted per department name first (partial aggregation), so
    the join sees one row per name rather than one per employee.
    """
    counts = (employees.where(F.col("department").isNotNull())
              .groupBy("department").agg(F.count("employee_id").alias("employee_count")))
    joined = departments.join(counts, departments["dept_name"] == counts["department"], "left")
    return joined.select(
        departments["dept_name"], departments["division"],
        F.coalesce(counts["employee_count"], F.lit(0)).cast("long").alias("employee_count"))


def department_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(_departments(spark, root), _employees(spark, root))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_name, d.division, count(e.employee_id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.department = d.dept_name
GROUP BY d.dept_id, d.dept_name, d.division
"""


# --------------------------------------------------------------------- joins

def employee_departments(employees: DataFrame, departments: DataFrame, how: str) -> DataFrame:
    """Employees with their department's division and location (``inner`` or ``left``)."""
    dims = bounded_broadcast(departments.select("dept_name", "division", "location"))
    joined = employees.join(dims, employees["department"] == dims["dept_name"], how)
    return joined.select(*[employees[c] for c in EMPLOYEE_COLS], employees["department"],
                         dims["division"], dims["location"])


def employee_departments_inner_job(spark: SparkSession, root: str) -> DataFrame:
    """Employees with their department's division and location, listed departments only."""
    return employee_departments(_employees(spark, root), _departments(spark, root), "inner")


def employee_departments_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the division and location of a listed department, NULL otherwise."""
    return employee_departments(_employees(spark, root), _departments(spark, root), "left")


EMPLOYEE_DEPARTMENTS_INNER_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.department, d.division, d.location
FROM employees e JOIN departments d ON e.department = d.dept_name
"""

EMPLOYEE_DEPARTMENTS_LEFT_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.department, d.division, d.location
FROM employees e LEFT JOIN departments d ON e.department = d.dept_name
"""


def department_employees_right(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every listed department with its employees; empty departments kept once.

    Same rows as ``employees RIGHT JOIN departments``, planned so that the
    employee side is never shuffled by department: matches come from an inner
    join against the (size-checked, broadcast) department list, and the
    departments without employees from an anti join against the distinct
    department names, which are pre-aggregated.
    """
    dims = bounded_broadcast(departments.select("dept_id", "dept_name", "division"))
    emp = employees.select(*EMPLOYEE_COLS, "department")
    matched = emp.join(dims, emp["department"] == dims["dept_name"]).select(
        "dept_id", "dept_name", "division", *EMPLOYEE_COLS)
    names = emp.where(F.col("department").isNotNull()).select("department").distinct()
    empty = (departments.join(names, departments["dept_name"] == names["department"], "left_anti")
             .select("dept_id", "dept_name", "division",
                     *[F.lit(None).cast(t).alias(c) for c, t in
                       (("employee_id", "bigint"), ("first_name", "string"), ("last_name", "string"))]))
    return matched.unionByName(empty)


def department_employees_right_job(spark: SparkSession, root: str) -> DataFrame:
    return department_employees_right(_employees(spark, root), _departments(spark, root))


DEPARTMENT_EMPLOYEES_RIGHT_SQL = """
SELECT d.dept_id, d.dept_name, d.division, e.employee_id, e.first_name, e.last_name
FROM employees e RIGHT JOIN departments d ON e.department = d.dept_name
"""


# ------------------------------------------------------- group comparisons

def above_department_average(employees: DataFrame) -> DataFrame:
    """Rows paid strictly more than their department's mean salary, with that mean."""
    means = (employees.where(F.col("department").isNotNull())
             .groupBy("department").agg(F.avg("salary").alias("avg_dept_salary")))
    joined = employees.join(small_aggregate(means), "department")
    return (joined.where(F.col("salary") > F.col("avg_dept_salary"))
            .select(*EMPLOYEE_COLS, "department", "salary", "avg_dept_salary"))


def above_department_average_job(spark: SparkSession, root: str) -> DataFrame:
    return above_department_average(_employees(spark, root))


ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH m AS (SELECT department, avg(salary) AS avg_dept_salary FROM employees
           WHERE department IS NOT NULL GROUP BY department)
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary, m.avg_dept_salary
FROM employees e JOIN m ON e.department = m.department
WHERE e.salary > m.avg_dept_salary
"""


def department_top_earners(employees: DataFrame) -> DataFrame:
    """Rows whose salary equals their department's highest salary; ties all kept."""
    tops = (employees.where(F.col("department").isNotNull())
            .groupBy("department").agg(F.max("salary").alias("top_salary")))
    joined = employees.join(small_aggregate(tops), "department")
    return (joined.where(F.col("salary") == F.col("top_salary"))
            .select(*EMPLOYEE_COLS, "department", "salary"))


def department_top_earners_job(spark: SparkSession, root: str) -> DataFrame:
    return department_top_earners(_employees(spark, root))


DEPARTMENT_TOP_EARNERS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.department, e.salary
FROM employees e
WHERE e.department IS NOT NULL
  AND e.salary = (SELECT max(salary) FROM employees x WHERE x.department = e.department)
"""


# ------------------------------------------------------------------ ordering

def _salary_order(ascending: bool):
    salary = F.col("salary").asc_nulls_first() if ascending else F.col("salary").desc_nulls_last()
    return [salary, F.col("employee_id").asc(), F.col("first_name").asc(), F.col("last_name").asc()]


def salary_running_total(employees: DataFrame) -> DataFrame:
    """Company-wide running total of salaries from the highest paid down.

    A global window would put every employee in one task; the distributed
    sequence operator range-partitions the table instead.
    """
    cols = employees.select(*EMPLOYEE_COLS, "salary")
    seq = ordered_sequence(cols, _salary_order(ascending=False), value_col="salary",
                           position_col="position", running_col="running_total")
    return seq.select("position", *EMPLOYEE_COLS, "salary", "running_total")


def salary_running_total_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_running_total(_employees(spark, root))


SALARY_RUNNING_TOTAL_SQL = """
SELECT row_number() OVER w AS position, employee_id, first_name, last_name, salary,
       sum(salary) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM employees
WINDOW w AS (ORDER BY salary DESC NULLS LAST, employee_id, first_name, last_name)
"""


def department_salary_rank(employees: DataFrame) -> DataFrame:
    """Position, rank and dense rank of each employee by salary within the department.

    The row position comes from the distributed sequence operator; rank and
    dense rank come from the department's distinct salaries (numbered with a
    running count of their rows) and are joined back, so no department-wide
    window is needed.
    """
    base = employees.select(*EMPLOYEE_COLS, "department", "salary")
    positioned = ordered_sequence(base, _salary_order(ascending=False), partition_by=["department"],
                                  position_col="rank_in_dept")
    ranked = distributed_ranks(positioned, "salary", True, ["department"], rank_col="salary_rank",
                               dense_col="salary_dense_rank")
    return ranked.select(*EMPLOYEE_COLS, "department", "salary",
                         F.col("rank_in_dept").cast("int").alias("rank_in_dept"),
                         F.col("salary_rank").cast("int").alias("salary_rank"),
                         F.col("salary_dense_rank").cast("int").alias("salary_dense_rank"))


def department_salary_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return department_salary_rank(_employees(spark, root))


DEPARTMENT_SALARY_RANK_SQL = """
SELECT employee_id, first_name, last_name, department, salary,
       CAST(row_number() OVER (PARTITION BY department
            ORDER BY salary DESC NULLS LAST, employee_id, first_name, last_name) AS INTEGER) AS rank_in_dept,
       CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER)
           AS salary_dense_rank
FROM employees
"""


def salary_neighbours(employees: DataFrame) -> DataFrame:
    """Previous and next salary within the department (ascending), 0 at the edges.

    The rows are sorted once in ranges that exchange only their edges, so a
    large department spreads over all tasks.
    """
    base = employees.select(*EMPLOYEE_COLS, "department", "salary")
    return neighbour_values(base, _salary_order(ascending=True), ["department"], "salary",
                            "prev_salary", "next_salary", default=0.0)


def salary_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_neighbours(_employees(spark, root))


SALARY_NEIGHBOURS_SQL = """
SELECT employee_id, first_name, last_name, department, salary,
       lag(salary, 1, 0) OVER w AS prev_salary, lead(salary, 1, 0) OVER w AS next_salary
FROM employees
WINDOW w AS (PARTITION BY department ORDER BY salary ASC NULLS FIRST, employee_id, first_name, last_name)
"""


def top_paid_employees(employees: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-paid rows overall (distributed top-k, then numbered)."""
    order = _salary_order(ascending=False)
    top = employees.select(*EMPLOYEE_COLS, "department", "salary").orderBy(*order).limit(k)
    # The window below sees only the k rows kept by the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      *EMPLOYEE_COLS, "department", "salary")


def top_paid_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return top_paid_employees(_employees(spark, root))


TOP_PAID_EMPLOYEES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id, first_name, last_name)
            AS INTEGER) AS position,
       employee_id, first_name, last_name, department, salary
FROM employees
ORDER BY salary DESC NULLS LAST, employee_id, first_name, last_name
LIMIT 3
"""


# --------------------------------------------------------------- row labels

def salary_bands(employees: DataFrame) -> DataFrame:
    """Salary band, age group and a 10% bonus per employee; NULLs fall to the last label."""
    return employees.select(
        *EMPLOYEE_COLS, "age", "salary",
        bucketize("salary", [60000, 80000], ["Low", "Medium"], "High").alias("salary_category"),
        bucketize("age", [30, 35], ["Young", "Mid-age"], "Senior").alias("age_group"),
        (F.col("salary") * F.lit(1.1)).alias("bonus"))


def salary_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_bands(_employees(spark, root))


SALARY_BANDS_SQL = """
SELECT employee_id, first_name, last_name, age, salary,
       CASE WHEN salary < 60000 THEN 'Low' WHEN salary < 80000 THEN 'Medium' ELSE 'High' END
           AS salary_category,
       CASE WHEN age < 30 THEN 'Young' WHEN age < 35 THEN 'Mid-age' ELSE 'Senior' END AS age_group,
       salary * 1.1 AS bonus
FROM employees
"""


def employee_tenure(employees: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Days employed up to ``as_of``, first anniversary, hire year and month, month label."""
    return tenure(employees, "hire_date", as_of).select(
        *EMPLOYEE_COLS, "hire_date", "days_employed", "first_anniversary", "hire_year", "hire_month",
        "formatted_hire_date")


def employee_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_tenure(_employees(spark, root))


EMPLOYEE_TENURE_SQL = """
SELECT employee_id, first_name, last_name, hire_date,
       CAST(DATE '2024-05-15' - hire_date AS INTEGER) AS days_employed,
       CAST(hire_date + INTERVAL 365 DAY AS DATE) AS first_anniversary,
       CAST(year(hire_date) AS INTEGER) AS hire_year, CAST(month(hire_date) AS INTEGER) AS hire_month,
       strftime(hire_date, '%B %Y') AS formatted_hire_date
FROM employees
"""
