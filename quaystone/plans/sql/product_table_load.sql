-- The product table after a CSV round trip, over-long text rejected.
SELECT id, name, category, price, last_update FROM product_changes
WHERE coalesce(length(name) <= 50 AND length(category) <= 50, length(name) <= 50,
               length(category) <= 50, true)
