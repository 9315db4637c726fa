-- uses: customer_360, silent_customers
SELECT DISTINCT customer_id, segment, silence AS days_since_last_interaction
FROM silent_customers
JOIN customer_360 USING (customer_id)
