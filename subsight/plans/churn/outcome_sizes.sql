-- Modelling base rows per (trial completed, refunded, revenue class), null keys left out.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), base AS (
    SELECT s.refund_after_trial_TF, f.trial_completed_TF,
           CASE WHEN s.revenue_net <= 0 THEN '<=0' ELSE '>0' END AS revenue_cat
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
    WHERE s.subid IN (SELECT subid FROM engagement)
)
SELECT trial_completed_TF, refund_after_trial_TF, revenue_cat, count(*) AS rows
FROM base WHERE trial_completed_TF IS NOT NULL AND refund_after_trial_TF IS NOT NULL GROUP BY ALL
