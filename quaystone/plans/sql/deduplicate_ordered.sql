-- One row per product id: the latest change under a total order.
SELECT id, name, category, price, last_update FROM product_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update DESC NULLS LAST,
                           price DESC NULLS LAST, name ASC NULLS LAST, category ASC NULLS LAST) = 1
