-- Each non-null id of the dimension, with its smallest state and segment.
-- uses: customer_360
SELECT customer_id, min(state) AS state, min(segment) AS segment
FROM customer_360
WHERE customer_id IS NOT NULL
GROUP BY customer_id
