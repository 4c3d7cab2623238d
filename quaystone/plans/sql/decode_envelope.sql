-- Every sale envelope decoded from the first value of each attribute.
WITH a AS (
  SELECT decode(attributes['transaction_id'][1]) AS transaction_id,
         decode(attributes['product_id'][1]) AS product_id,
         decode(attributes['event_timestamp'][1]) AS ts,
         decode(attributes['quantity'][1]) AS quantity,
         decode(attributes['unit_price'][1]) AS unit_price,
         decode(attributes['store_id'][1]) AS store_id
  FROM sale_envelopes
)
SELECT transaction_id, product_id, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       TRY_CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,18))) AS INTEGER) AS quantity,
       TRY_CAST(trunc(TRY_CAST(trim(unit_price) AS DECIMAL(38,18))) AS INTEGER) AS unit_price,
       store_id
FROM a
