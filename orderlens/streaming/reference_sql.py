"""Reference SQL (DuckDB) for the final answers of the streaming jobs, used by the tests."""

_CUR = "cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)"

CURRENT_ORDERS_SQL = "WITH " + _CUR + " SELECT * FROM cur"

MONTHLY_LATE_RATE_SQL = "WITH " + _CUR + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS period, COUNT(*) AS n_orders,
       COUNT(order_delivered_customer_date) AS n_delivered,
       SUM(CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                THEN 1 ELSE 0 END) AS n_late,
       CASE WHEN COUNT(order_delivered_customer_date) = 0 THEN NULL ELSE
         SUM(CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                  THEN 1 ELSE 0 END) / COUNT(order_delivered_customer_date) END AS late_rate
FROM cur GROUP BY 1
"""

MISSED_HANDOVER_ALERTS_SQL = """
WITH t AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date,
         o.extracted_at
  FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o USING (order_id)
  WHERE i.shipping_limit_date < o.order_delivered_carrier_date
  QUALIFY row_number() OVER (PARTITION BY i.order_id, i.order_item_id ORDER BY o.extracted_at) = 1
)
SELECT *, epoch_us(order_delivered_carrier_date - shipping_limit_date) / 3.6e9 AS hours_late FROM t
"""

SELLER_REVIEW_SCORES_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score FROM order_reviews),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
SELECT s.seller_id, COUNT(*) AS n_reviews,
       AVG(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) AS avg_score,
       SUM(CASE WHEN review_score IN (1, 2) THEN 1 ELSE 0 END)
         / NULLIF(SUM(CASE WHEN review_score BETWEEN 1 AND 5 THEN 1 ELSE 0 END), 0) AS share_low
FROM r JOIN s USING (order_id) GROUP BY s.seller_id
"""

HOURLY_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders)
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end, COUNT(DISTINCT order_id) AS n_orders
FROM o GROUP BY 1
"""
