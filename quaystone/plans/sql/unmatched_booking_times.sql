-- (booking id, booking time, first later payment time) of bookings with no
-- payment within an hour.
WITH b AS (
  SELECT DISTINCT booking_id, try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS booking_time
  FROM bookings
), bk AS (
  SELECT * FROM b WHERE booking_id IS NOT NULL AND booking_time IS NOT NULL
), p AS (
  SELECT DISTINCT booking_id, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS payment_time
  FROM payments
), firsts AS (
  SELECT bk.booking_id, bk.booking_time, min(p.payment_time) AS first_payment_time
  FROM bk LEFT JOIN p ON p.booking_id = bk.booking_id AND p.payment_time >= bk.booking_time
  GROUP BY bk.booking_id, bk.booking_time
)
SELECT booking_id, booking_time, first_payment_time FROM firsts
WHERE first_payment_time IS NULL OR first_payment_time > booking_time + INTERVAL 1 HOUR
