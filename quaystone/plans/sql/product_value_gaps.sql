WITH history AS (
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
), fields AS (
  SELECT id, valid_from, valid_to, 'name' AS field, name IS NULL AS missing FROM history
  UNION ALL SELECT id, valid_from, valid_to, 'category', category IS NULL FROM history
  UNION ALL SELECT id, valid_from, valid_to, 'price', price IS NULL FROM history
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY valid_from)
          - row_number() OVER (PARTITION BY id, field, missing ORDER BY valid_from) AS run
  FROM fields
)
SELECT id, field, min(valid_from) AS missing_from,
       CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS missing_to, count(*) AS versions
FROM runs WHERE missing GROUP BY id, field, run
