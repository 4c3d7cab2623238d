WITH ids AS (
  SELECT 'sales' AS feed, 'T' AS prefix, transaction_id AS id FROM retail_txns
  UNION ALL SELECT 'inventory', 'IN', inventory_id FROM stock_moves
  UNION ALL SELECT 'bookings', 'B', booking_id FROM bookings
  UNION ALL SELECT 'payments', 'PM', payment_id FROM payments
), numbers AS (
  SELECT feed, CAST(NULL AS INTEGER) AS part, CAST(substr(id, length(prefix) + 1) AS BIGINT) AS n
  FROM ids WHERE regexp_full_match(id, prefix || '[0-9]{1,18}')
  UNION
  SELECT topic, "partition", "offset" FROM flight_messages
  WHERE topic IN ('flight-bookings', 'flight-payments')
)
SELECT feed, part AS "partition", before + 1 AS first_missing, n - 1 AS last_missing,
       n - before - 1 AS missing
FROM (SELECT *, lag(n) OVER (PARTITION BY feed, part ORDER BY n) AS before FROM numbers)
WHERE n - before > 1
