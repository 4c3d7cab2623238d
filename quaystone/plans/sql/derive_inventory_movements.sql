-- One inventory movement per sale with an id, quantity negated.
SELECT 'IN' || CASE WHEN starts_with(transaction_id, 'T') THEN substr(transaction_id, 2)
                    ELSE transaction_id END AS inventory_id,
       product_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", -quantity AS quantity_change, store_id
FROM retail_txns WHERE transaction_id IS NOT NULL
