-- Products whose newest version that a feed of whole seconds, float prices and complete
-- rows can carry is not their newest version.
WITH s AS (
  SELECT * FROM product_changes WHERE last_update IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update DESC,
          price DESC NULLS LAST, name ASC NULLS FIRST, category ASC NULLS FIRST) = 1
), c AS (
  SELECT id, name, category, CAST(price AS FLOAT) AS price, date_trunc('second', last_update) AS t
  FROM product_changes
  WHERE last_update IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_trunc('second', last_update) DESC,
          CAST(price AS FLOAT) DESC, name, category) = 1
)
SELECT s.id, CASE WHEN c.id IS NULL THEN 'missing'
                  WHEN c.t < date_trunc('second', s.last_update) THEN 'outdated' ELSE 'changed' END AS difference,
       s.last_update AS source_time, c.t AS copy_time
FROM s LEFT JOIN c ON c.id = s.id
WHERE c.id IS NULL OR c.t < date_trunc('second', s.last_update)
   OR (s.name = c.name AND s.category = c.category AND CAST(s.price AS FLOAT) = c.price) IS NOT TRUE
