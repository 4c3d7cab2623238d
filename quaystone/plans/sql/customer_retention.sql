-- Share of each first-booking month's customers who book in every month from then on.
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', try_strptime(booking_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
  FROM bookings WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL
    AND try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
months AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM a), (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT cohort, CAST(datediff('month', cohort, m.month) AS INTEGER) AS months_since,
       count(DISTINCT c.customer_id) AS customers, count(a.customer_id) AS active,
       count(a.customer_id) / count(DISTINCT c.customer_id) AS share
FROM c JOIN months m ON m.month >= cohort
LEFT JOIN a ON a.customer_id = c.customer_id AND a.month = m.month
GROUP BY cohort, m.month
