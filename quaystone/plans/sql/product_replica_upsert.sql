-- The replica: per id, the winning version among rows with a change time.
SELECT id, name, category, price, last_update FROM product_changes
WHERE last_update IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update DESC,
                           price DESC NULLS LAST, name ASC NULLS FIRST, category ASC NULLS FIRST) = 1
