-- Forbidden payment statuses present.
SELECT payment_status AS value, count(*) AS n FROM payments
WHERE payment_status IN ('SUCCEEDED', 'unknown') GROUP BY payment_status
