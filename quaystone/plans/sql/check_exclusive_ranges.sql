-- Change times shared by more than one version of a product.
WITH v AS (
  SELECT id, last_update AS lower, count(*) AS "rows" FROM product_changes
  WHERE last_update IS NOT NULL GROUP BY id, last_update
), r AS (
  SELECT id, lower, lead(lower) OVER (PARTITION BY id ORDER BY lower) AS upper, "rows" FROM v
)
SELECT id, lower, upper, "rows" FROM r WHERE "rows" > 1
