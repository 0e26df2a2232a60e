-- Per sign-up cohort of the first service record and payment period: subscribers reaching it.
WITH first_rec AS (
    SELECT subid, strftime(account_creation_date, '%Y-%m') AS cohort FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM first_rec GROUP BY cohort),
reached AS (
    SELECT f.cohort, p.payment_period, count(*) AS subscribers
    FROM (SELECT DISTINCT subid, payment_period FROM service_records WHERE payment_period IS NOT NULL) p
    JOIN first_rec f ON f.subid = p.subid
    GROUP BY f.cohort, p.payment_period
)
SELECT r.cohort, r.payment_period, r.subscribers, s.cohort_size, r.subscribers / s.cohort_size AS retention
FROM reached r JOIN sizes s ON r.cohort IS NOT DISTINCT FROM s.cohort
