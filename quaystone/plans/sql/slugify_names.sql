-- Product names as identifier-safe slugs.
WITH s AS (
  SELECT product_id,
         regexp_replace(regexp_replace(lower(name), '[ \-]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS slug
  FROM product_dim
)
SELECT product_id, CASE WHEN regexp_matches(slug, '^[0-9]') THEN '_' || slug ELSE slug END AS name_slug
FROM s
