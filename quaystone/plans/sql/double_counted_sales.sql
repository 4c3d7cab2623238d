-- Sales with several differing versions, and the revenue counted beyond the greatest one.
SELECT transaction_id, count(*) AS versions,
       min(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS first_time,
       max(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS last_time,
       CAST(sum(coalesce(CAST(quantity AS BIGINT) * unit_price, 0)) AS BIGINT) AS counted,
       CAST(sum(coalesce(CAST(quantity AS BIGINT) * unit_price, 0))
            - max(coalesce(CAST(quantity AS BIGINT) * unit_price, 0)) AS BIGINT) AS surplus
FROM (SELECT DISTINCT * FROM retail_txns WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id HAVING count(*) > 1
