-- The 20 customers named in most booking records.
SELECT customer_id AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS rank
FROM bookings WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 20
