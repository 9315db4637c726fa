-- uses: customer_360
WITH emails AS (
    FROM customer_360 WHERE email <> ''
), patterns AS (
    -- An email with a gap at one place, which either replaces a character or lies between two.
    SELECT *, email[:place] AS before_gap, email[place + 1 + replaced:] AS after_gap
    FROM emails, range(length(email) + 1) AS places (place), range(2) AS kinds (replaced)
)
SELECT DISTINCT
    a.email AS email_a,
    b.email AS email_b,
    a.customer_id AS customer_id_a,
    b.customer_id AS customer_id_b,
    (a.phone = b.phone) IS TRUE AS same_phone,
    (a.birth_date = b.birth_date) IS TRUE AS same_birth_date
FROM patterns AS a
JOIN patterns AS b USING (before_gap, after_gap)
WHERE a.email < b.email
