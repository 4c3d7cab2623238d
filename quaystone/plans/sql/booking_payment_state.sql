-- Payments of every booking and the latest one's time, id and status.
WITH pays AS (
  SELECT booking_id, payment_id, payment_status,
         try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS payment_time
  FROM payments WHERE payment_id IS NOT NULL
), counted AS (
  SELECT booking_id, count(DISTINCT payment_id) AS attempts
  FROM pays WHERE payment_time IS NOT NULL GROUP BY booking_id
), latest AS (
  SELECT * FROM pays WHERE payment_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY payment_time DESC, payment_id DESC,
                             payment_status DESC NULLS LAST) = 1
)
SELECT b.booking_id, coalesce(attempts, 0) AS attempts, payment_time AS last_payment_time,
       payment_id AS last_payment_id, payment_status AS last_status
FROM (SELECT DISTINCT booking_id FROM bookings WHERE booking_id IS NOT NULL) b
LEFT JOIN counted USING (booking_id) LEFT JOIN latest USING (booking_id)
