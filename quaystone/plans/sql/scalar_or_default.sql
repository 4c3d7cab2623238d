-- The newest change time of product 10017 as text, or the default.
SELECT coalesce(strftime(max(last_update), '%Y-%m-%d %H:%M:%S.%f'), '1900-01-01 00:00:00') AS value
FROM product_changes WHERE id = 10017
