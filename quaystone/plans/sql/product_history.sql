-- Product versions with their periods; the newest of each product is open.
WITH versions AS (
  SELECT * FROM product_changes WHERE last_update IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, last_update ORDER BY price DESC NULLS LAST,
                             name ASC NULLS FIRST, category ASC NULLS FIRST) = 1
)
SELECT id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY id ORDER BY last_update) AS valid_to,
       lead(last_update) OVER (PARTITION BY id ORDER BY last_update) IS NULL AS is_current,
       name, category, price
FROM versions
