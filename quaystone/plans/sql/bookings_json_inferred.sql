-- Bookings as read back from JSON lines with inferred types, columns by name.
SELECT booking_id, booking_time, customer_id, destination, flight_id, origin,
       CAST(price AS DOUBLE) AS price
FROM bookings
