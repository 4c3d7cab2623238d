-- Distinct payment methods, most frequent first.
SELECT payment_method AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_method ASC NULLS LAST) AS INTEGER) AS rank
FROM payments GROUP BY payment_method
