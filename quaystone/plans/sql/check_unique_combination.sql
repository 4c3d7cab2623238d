-- (transaction id, timestamp text) pairs held by more than one sale row.
SELECT transaction_id, "timestamp", count(*) AS n FROM retail_txns
GROUP BY transaction_id, "timestamp" HAVING count(*) > 1
