-- Every table named like '%_dim', stacked by column name with its source.
SELECT 'product_dim' AS _dbt_source_relation, product_id, name, category, base_price, supplier_id,
       CAST(NULL AS VARCHAR) AS store_id, CAST(NULL AS VARCHAR) AS location,
       CAST(NULL AS BIGINT) AS size, CAST(NULL AS VARCHAR) AS manager
FROM product_dim
UNION ALL
SELECT 'store_dim', NULL, NULL, NULL, NULL, NULL, store_id, location, size, manager FROM store_dim
