-- Inbound, outbound and net stock per product and store, with sell-through.
WITH moves AS (SELECT DISTINCT * FROM stock_moves WHERE inventory_id IS NOT NULL),
agg AS (
  SELECT product_id, store_id,
         CAST(coalesce(sum(CASE WHEN quantity_change > 0 THEN quantity_change END), 0) AS BIGINT) AS inbound,
         CAST(coalesce(sum(CASE WHEN quantity_change < 0 THEN -quantity_change END), 0) AS BIGINT) AS outbound
  FROM moves GROUP BY product_id, store_id
)
SELECT product_id, store_id, inbound, outbound, inbound - outbound AS net,
       CASE WHEN inbound = 0 THEN NULL ELSE CAST(outbound AS DOUBLE) / inbound END AS sell_through
FROM agg
