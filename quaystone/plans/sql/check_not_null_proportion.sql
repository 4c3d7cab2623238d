-- Payment statuses whose share of payments with a method is outside [0.99, 1].
SELECT payment_status, CAST(count(payment_method) AS DOUBLE) / count(*) AS share
FROM payments GROUP BY payment_status
HAVING CAST(count(payment_method) AS DOUBLE) / count(*) < 0.99
    OR CAST(count(payment_method) AS DOUBLE) / count(*) > 1.0
