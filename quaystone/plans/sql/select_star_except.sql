-- Product columns except supplier id and base price, prefixed.
SELECT product_id AS p_product_id, name AS p_name, category AS p_category FROM product_dim
