"""Customer retention: who comes back in the months after their first order.

Order lines shrink to one row per customer and month before anything else, so
a customer with very many orders costs no more than any other.  The windows
that fill in empty months run over the finished grid, one row per pair of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers and revenue per starting month and month since then.

    One row per cohort_month (of the customers' first order) and month_number,
    from 0 to the latest month of the table; months in which nobody returned
    have no customers and no revenue.  Repeated lines count as revenue only.
    Lines without a customer or a date belong to no cohort and are left out.
    """
    monthly = (lines.where("customer_id is not null and order_date is not null")
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("spent")))
    started = F.min("month").over(Window.partitionBy("customer_id"))
    seen = monthly.withColumn("cohort_month", started).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent").alias("spent"))

    cohort = Window.partitionBy("cohort_month").orderBy("month")
    latest = F.max("month").over(Window.partitionBy())
    following = F.coalesce(F.add_months(F.lead("month").over(cohort), -1), latest)
    filled = (seen.withColumns({"cohort_size": F.first("customers").over(cohort), "until": following})
              .withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)"))))
    returned = F.col("at") == F.col("month")
    active = F.when(returned, F.col("customers")).otherwise(0)
    number = (F.year("at") - F.year("cohort_month")) * 12 + F.month("at") - F.month("cohort_month")
    return filled.select(
        "cohort_month", number.alias("month_number"), "cohort_size", active.alias("active_customers"),
        (100 * active.cast("double") / F.col("cohort_size")).alias("retention_pct"),
        F.when(returned, F.coalesce("spent", F.lit(0.0))).otherwise(0.0).alias("revenue"))


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Returning customers and their revenue per starting month of the order lines."""
    return customer_retention(read_table(spark, root, "order_lines"))


CUSTOMER_RETENTION_SQL = """
WITH spent AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(quantity * unit_price) AS revenue
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
first_month AS (SELECT customer_id, min(month) AS cohort_month FROM spent GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM first_month GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
        cohort_month, (SELECT max(month) FROM spent), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cohorts),
active AS (
    SELECT cohort_month, month, count(*) AS customers, sum(revenue) AS revenue
    FROM spent JOIN first_month USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS month_number, g.cohort_size,
       coalesce(a.customers, 0) AS active_customers, 100.0 * coalesce(a.customers, 0) / g.cohort_size AS retention_pct,
       coalesce(a.revenue, 0) AS revenue
FROM grid g LEFT JOIN active a USING (cohort_month, month)
"""
