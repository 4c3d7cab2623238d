-- Sale records with '' turned into NULL in every string column.
SELECT nullif(transaction_id, '') AS transaction_id, nullif(product_id, '') AS product_id,
       nullif("timestamp", '') AS "timestamp", quantity, unit_price,
       nullif(store_id, '') AS store_id
FROM retail_txns
