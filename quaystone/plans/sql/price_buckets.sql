-- Ticket price in ten equal-width buckets over 1000..10000.
SELECT booking_id, price,
       CAST(CASE WHEN price IS NULL THEN NULL
                 WHEN price < 1000 THEN 0
                 WHEN price >= 10000 THEN 11
                 ELSE 1 + floor((CAST(price AS DOUBLE) - 1000) * 10 / 9000) END AS BIGINT) AS bucket
FROM bookings
