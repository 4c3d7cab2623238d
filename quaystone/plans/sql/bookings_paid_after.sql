-- Every booking with every payment for it made at or after the booking time.
WITH b AS (
  SELECT booking_id, customer_id, flight_id,
         try_strptime(booking_time, '%Y-%m-%d %H:%M:%S') AS booking_time,
         origin, destination, price FROM bookings
), p AS (
  SELECT payment_id, booking_id, try_strptime(payment_time, '%Y-%m-%d %H:%M:%S') AS payment_time,
         payment_method, payment_status FROM payments
)
SELECT b.*, p.payment_id, p.booking_id AS payment_booking_id, p.payment_time,
       p.payment_method, p.payment_status
FROM b JOIN p ON b.booking_id = p.booking_id AND p.payment_time >= b.booking_time
