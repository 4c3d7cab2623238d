WITH moves AS (
  SELECT DISTINCT *, date_trunc('month', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'))::DATE AS month
  FROM stock_moves WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL
), restocks AS (
  SELECT product_id, month AS next_month, lag(month) OVER (PARTITION BY product_id ORDER BY month) AS last_month
  FROM (SELECT DISTINCT product_id, month FROM moves WHERE quantity_change > 0 AND month IS NOT NULL)
)
SELECT product_id, last_month, next_month,
       CAST(date_diff('month', last_month, next_month) - 1 AS INTEGER) AS missing_months,
       CAST(coalesce((SELECT -sum(quantity_change) FROM moves m
                      WHERE m.product_id = r.product_id AND m.quantity_change < 0
                        AND m.month > r.last_month AND m.month < r.next_month), 0) AS BIGINT) AS outbound
FROM restocks r WHERE date_diff('month', last_month, next_month) > 1
