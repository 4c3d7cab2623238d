-- The store dimension after a replace: exactly the loaded rows.
SELECT store_id, location, size, manager FROM store_dim
