-- The product dimension after a replace: exactly the loaded rows.
SELECT product_id, name, category, base_price, supplier_id FROM product_dim
