-- Churned (1) and retained (0) subscribers in the modelling base.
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
SELECT CASE WHEN trial_completed_TF = false THEN 1
            WHEN trial_completed_TF AND refund_after_trial_TF IS NOT NULL AND revenue_cat = '<=0' THEN 1
            ELSE 0 END AS label, count(*) AS subscribers
FROM base GROUP BY label
