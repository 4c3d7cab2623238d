-- Daily share of bookings paid within an hour, with successful matched payments.
WITH b AS (
  SELECT DISTINCT booking_id, try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS booking_time
  FROM bookings
), bk AS (
  SELECT * FROM b WHERE booking_id IS NOT NULL AND booking_time IS NOT NULL
), p AS (
  SELECT DISTINCT booking_id, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS payment_time,
         payment_status FROM payments
), flags AS (
  SELECT bk.booking_id, bk.booking_time,
         count(p.booking_id) > 0 AS matched,
         count(CASE WHEN p.payment_status = 'succeeded' THEN 1 END) > 0 AS succeeded
  FROM bk LEFT JOIN p ON p.booking_id = bk.booking_id AND p.payment_time >= bk.booking_time
                      AND p.payment_time <= bk.booking_time + INTERVAL 1 HOUR
  GROUP BY bk.booking_id, bk.booking_time
)
SELECT CAST(booking_time AS DATE) AS booking_date, count(*) AS bookings,
       count(CASE WHEN matched THEN 1 END) AS matched,
       count(CASE WHEN succeeded THEN 1 END) AS succeeded,
       CAST(count(CASE WHEN matched THEN 1 END) AS DOUBLE) / count(*) AS match_rate
FROM flags GROUP BY CAST(booking_time AS DATE)
