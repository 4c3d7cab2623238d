-- Records drained from the change topic: the published rows' record fields.
SELECT id, strftime(last_update, '%Y-%m-%d %H:%M:%S') AS last_update, name, category,
       CAST(price AS FLOAT) AS price
FROM product_changes
WHERE last_update > TIMESTAMPTZ '1900-01-01 00:00:00+00'
  AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
