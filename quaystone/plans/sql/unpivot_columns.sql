-- The store table long: one row per store and attribute, NULLs kept.
SELECT store_id, 'location' AS field_name, location AS value FROM store_dim
UNION ALL SELECT store_id, 'size', CAST(size AS VARCHAR) FROM store_dim
UNION ALL SELECT store_id, 'manager', manager FROM store_dim
