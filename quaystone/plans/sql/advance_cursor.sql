-- The next cursor after 1900-01-01 and the rows it covers.
SELECT CASE WHEN max(last_update) > TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN max(last_update)
            ELSE TIMESTAMPTZ '1900-01-01 00:00:00+00' END AS next_cursor,
       count(CASE WHEN last_update > TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN 1 END) AS changed
FROM product_changes
