-- Products whose winning version at the end of 2024 differs from that at its start.
WITH ranked AS (
  SELECT m.state, p.*, row_number() OVER (PARTITION BY m.state, id ORDER BY last_update DESC,
         price DESC NULLS LAST, name ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
  FROM product_changes p JOIN (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2025-01-01')) m(state, moment)
    ON p.last_update <= m.moment
), o AS (SELECT * FROM ranked WHERE state = 1 AND rn = 1), n AS (SELECT * FROM ranked WHERE state = 2 AND rn = 1)
SELECT n.id, CASE WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.name AS old_name, o.category AS old_category, o.price AS old_price,
       n.name AS new_name, n.category AS new_category, n.price AS new_price
FROM n LEFT JOIN o ON o.id = n.id
WHERE o.id IS NULL OR (o.name, o.category, o.price) IS DISTINCT FROM (n.name, n.category, n.price)
