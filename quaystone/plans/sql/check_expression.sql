-- Sales with a quantity that is not positive.
SELECT * FROM retail_txns WHERE quantity IS NOT NULL AND NOT (quantity > 0)
