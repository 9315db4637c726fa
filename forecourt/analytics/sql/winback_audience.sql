-- uses: silent_customers, features_by_id
WITH audience AS (
    SELECT
        coalesce(phone, email) AS address,
        if(phone IS NULL, 'email', 'sms') AS contact_channel,
        customer_id,
        total_revenue,
        silence AS days_inactive
    FROM customer_360
    JOIN silent_customers USING (customer_id)
    JOIN features_by_id USING (customer_id)
    ANTI JOIN (FROM clean_interactions WHERE outcome = 'opt_out') USING (customer_id)
    WHERE total_revenue > 0 AND (phone IS NOT NULL OR contains(email, '@'))
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY total_revenue DESC, customer_id) = 1
)
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS priority FROM audience
