-- Host, path and 'ref' parameter of each page URL by plain text rules.
WITH u AS (
  SELECT page_id, url,
         replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
         replace(replace(url, 'http://', ''), 'https://', '') AS p
  FROM pages
)
SELECT page_id,
       split_part(split_part(h, '/', 1), '?', 1) AS url_host,
       CASE WHEN contains(p, '/') THEN regexp_extract(p, '^[^/]*/([^?]*)', 1)
            WHEN contains(p, '?') THEN ''
            ELSE p END AS url_path,
       nullif(split_part(split_part(url, 'ref=', 2), '&', 1), '') AS url_ref
FROM u
