-- Topic, key and the fields carried by each published flight message.
SELECT 'flight-bookings' AS topic, encode(booking_id) AS key, booking_id, customer_id, flight_id,
       booking_time, origin, destination, price, CAST(NULL AS VARCHAR) AS payment_id,
       CAST(NULL AS VARCHAR) AS payment_time, CAST(NULL AS VARCHAR) AS payment_method,
       CAST(NULL AS VARCHAR) AS payment_status
FROM bookings
UNION ALL
SELECT 'flight-payments', encode(payment_id), booking_id, NULL, NULL, NULL, NULL, NULL, NULL,
       payment_id, payment_time, payment_method, payment_status
FROM payments
