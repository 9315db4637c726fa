-- uses: raw_facts
SELECT table_name, customer_id, min(master) AS master_id, count(*) AS row_count
FROM raw_facts
ANTI JOIN raw_customers USING (customer_id)
JOIN (SELECT DISTINCT customer_id AS master FROM raw_customers)
    ON lower(trim(master, ' ')) = lower(trim(customer_id, ' '))
GROUP BY table_name, customer_id
HAVING count(DISTINCT master) = 1
