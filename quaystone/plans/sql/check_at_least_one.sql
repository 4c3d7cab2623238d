-- Stores none of whose sales has a unit price.
SELECT store_id, count(*) AS "rows" FROM retail_txns GROUP BY store_id
HAVING count(unit_price) = 0
