-- (transaction id, sale time) of each landed sale: envelopes decoded, sales
-- without id dropped, one row per pair.
SELECT DISTINCT decode(attributes['transaction_id'][1]) AS transaction_id,
       try_strptime(decode(attributes['event_timestamp'][1]), '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM sale_envelopes
WHERE decode(attributes['transaction_id'][1]) IS NOT NULL
