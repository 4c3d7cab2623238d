-- (booking id, booking time, payment time) of each match between deduplicated
-- bookings and deduplicated payments made within the hour.
WITH b AS (
  SELECT booking_id, customer_id, flight_id,
         try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS booking_time,
         origin, destination, price FROM bookings WHERE booking_id IS NOT NULL
), p AS (
  SELECT payment_id, booking_id, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS payment_time,
         payment_method, payment_status FROM payments WHERE booking_id IS NOT NULL
), bd AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY booking_id, booking_time) = 1
), pd AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY booking_id, payment_time) = 1
)
SELECT bd.booking_id, bd.booking_time, pd.payment_time
FROM bd JOIN pd ON bd.booking_id = pd.booking_id AND pd.payment_time >= bd.booking_time
               AND pd.payment_time <= bd.booking_time + INTERVAL 1 HOUR
