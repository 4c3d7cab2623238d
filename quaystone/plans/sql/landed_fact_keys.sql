-- Fact, id and time of every landed sale and movement, one row per pair.
SELECT DISTINCT 'sales' AS fact, decode(attributes['transaction_id'][1]) AS record_id,
       try_strptime(decode(attributes['event_timestamp'][1]), '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM sale_envelopes WHERE decode(attributes['transaction_id'][1]) IS NOT NULL
UNION ALL
SELECT DISTINCT 'inventory', inventory_id, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
FROM stock_moves WHERE inventory_id IS NOT NULL
