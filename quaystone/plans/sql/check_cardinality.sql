-- Booking ids held by a different number of payment and booking rows.
WITH p AS (SELECT booking_id, count(*) AS n FROM payments WHERE booking_id IS NOT NULL GROUP BY 1),
     b AS (SELECT booking_id, count(*) AS n FROM bookings WHERE booking_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.booking_id, b.booking_id) AS booking_id,
       coalesce(p.n, 0) AS payment_rows, coalesce(b.n, 0) AS booking_rows
FROM p FULL OUTER JOIN b ON p.booking_id = b.booking_id
WHERE coalesce(p.n, 0) <> coalesce(b.n, 0)
