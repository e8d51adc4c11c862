"""DuckDB SQL stating the final results of the purchase-stream queries.

Each query is the batch answer over the whole ``purchase_events`` table that
the stream must reach once every file has been processed.
"""

from __future__ import annotations

STREAM_SLIDING_SALES_SQL = """
WITH e AS (SELECT *, (timestamp // 5000) * 5000 AS s0 FROM purchase_events),
w AS (SELECT s0 AS ws, category, quantity, price FROM e
      UNION ALL SELECT s0 - 5000 AS ws, category, quantity, price FROM e)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, category, count(*) AS transaction_count,
       sum(quantity * price) AS total_sales, avg(price) AS avg_price
FROM w GROUP BY ws, category
"""

STREAM_TUMBLING_SALES_SQL = """
WITH e AS (SELECT *, (timestamp // 15000) * 15000 AS ws FROM purchase_events)
SELECT ws AS window_start_ms, ws + 15000 AS window_end_ms, product, count(*) AS sales_count,
       sum(quantity * price) AS total_revenue
FROM e
WHERE ws + 15000 <= (SELECT max(timestamp) FROM purchase_events) - 30000
GROUP BY ws, product
"""

STREAM_LIVE_TABLE_SQL = """
SELECT category, count(*) AS transaction_count, sum(quantity * price) AS total_sales,
       avg(quantity * price) AS avg_transaction
FROM purchase_events GROUP BY category
"""

STREAM_SESSIONS_SQL = """
WITH e AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY customer ORDER BY timestamp) < 1800000
                          THEN 0 ELSE 1 END AS starts
           FROM purchase_events WHERE customer IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY customer ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM e),
g AS (SELECT customer, min(timestamp) AS session_start_ms, max(timestamp) + 1800000 AS session_end_ms,
             count(*) AS events, sum(quantity * price) AS revenue
      FROM s GROUP BY customer, sid)
SELECT * FROM g WHERE session_end_ms <= (SELECT max(timestamp) FROM purchase_events) - 3600000
"""

STREAM_ANOMALIES_SQL = """
WITH b AS (SELECT product, avg(price) AS mean_price, stddev_samp(price) AS stddev_price
           FROM purchase_events GROUP BY product)
SELECT e.timestamp, e.customer, e.product, e.price, b.mean_price, b.stddev_price,
       (e.price - b.mean_price) / b.stddev_price AS z_score
FROM purchase_events e JOIN b ON e.product = b.product
WHERE e.price IS NOT NULL AND b.stddev_price > 0 AND abs(e.price - b.mean_price) > 3 * b.stddev_price
"""

STREAM_INGEST_PURCHASES_SQL = """
SELECT make_timestamp(timestamp * 1000) AS event_time, customer, product, quantity, price, category,
       quantity * price AS total_amount
FROM purchase_events
"""
