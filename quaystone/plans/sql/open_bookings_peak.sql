-- Per day, the most bookings open at once: at every second in which one opens, and at
-- midnight, those opened by then less those closed by then.
WITH b AS (
  SELECT DISTINCT booking_id, try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS t FROM bookings
), p AS (
  SELECT booking_id, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS t FROM payments
), spans AS (
  SELECT b.booking_id, b.t AS opened,
         least(coalesce(min(p.t), b.t + INTERVAL 1 HOUR), b.t + INTERVAL 1 HOUR) AS closed
  FROM b LEFT JOIN p ON p.booking_id = b.booking_id AND p.t >= b.t
  WHERE b.booking_id IS NOT NULL AND b.t IS NOT NULL GROUP BY b.booking_id, b.t
), days AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS d
), moments AS (
  SELECT opened AS m FROM spans UNION SELECT d FROM days
), is_open AS (
  SELECT m, count(s.booking_id) AS n
  FROM moments LEFT JOIN spans s ON s.opened <= m AND s.closed > m
  GROUP BY m
), peaks AS (
  SELECT CAST(m AS DATE) AS day, max(n) AS peak, arg_min(m, (-n, m)) AS moment FROM is_open GROUP BY 1
)
SELECT CAST(d AS DATE) AS day,
       (SELECT count(*) FROM spans WHERE CAST(opened AS DATE) = CAST(d AS DATE)) AS bookings,
       peak, CASE WHEN peak > 0 THEN moment END AS peak_at
FROM days JOIN peaks ON peaks.day = CAST(d AS DATE)
