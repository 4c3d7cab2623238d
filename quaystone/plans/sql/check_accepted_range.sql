-- Sales whose quantity lies outside 1..99.
SELECT * FROM retail_txns WHERE quantity IS NOT NULL AND (quantity < 1 OR quantity > 99)
