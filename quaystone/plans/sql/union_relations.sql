-- Sales and stock movements stacked by column name with their source table.
SELECT 'retail_txns' AS _dbt_source_relation, transaction_id, product_id, "timestamp", quantity,
       unit_price, store_id, CAST(NULL AS VARCHAR) AS inventory_id,
       CAST(NULL AS INTEGER) AS quantity_change
FROM retail_txns
UNION ALL
SELECT 'stock_moves', NULL, product_id, "timestamp", NULL, NULL, store_id, inventory_id,
       quantity_change
FROM stock_moves
