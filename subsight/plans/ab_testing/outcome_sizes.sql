-- Experiment base rows per (trial completed, refunded, revenue class), null keys left out.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn
        FROM service_records)
    WHERE rn = 1
), base AS (
    SELECT s.subid, s.plan_type, s.retarget_TF, s.account_creation_date, f.num_trial_days, f.trial_completed_TF,
           CASE WHEN s.revenue_net <= 0 THEN '<=0' ELSE '>0' END AS revenue_cat
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
    WHERE contains(s.plan_type, 'uae') AND NOT contains(s.plan_type, '7')
), full_base AS (
    SELECT b.*, s.refund_after_trial_TF FROM base b JOIN subscribers s ON s.subid = b.subid
)
SELECT trial_completed_TF, refund_after_trial_TF, revenue_cat, count(*) AS rows
FROM full_base
WHERE trial_completed_TF IS NOT NULL AND refund_after_trial_TF IS NOT NULL AND revenue_cat IS NOT NULL
GROUP BY ALL
