-- Key, event time and attributes of each published sale envelope.
WITH s AS (
  SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts FROM retail_txns
)
SELECT encode(transaction_id) AS key, ts AS event_timestamp,
       MAP {'transaction_id': [encode(transaction_id)], 'product_id': [encode(product_id)],
            'event_timestamp': [encode(strftime(ts, '%Y-%m-%d %H:%M:%S'))],
            'quantity': [encode(CAST(quantity AS VARCHAR))],
            'unit_price': [encode(CAST(unit_price AS VARCHAR))],
            'store_id': [encode(store_id)]} AS attributes
FROM s
