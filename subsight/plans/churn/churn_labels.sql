-- Churn label per modelling-base subscriber with its three inputs.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), base AS (
    SELECT s.subid, s.refund_after_trial_TF, f.trial_completed_TF, f.customer_service_rep_id,
           CASE WHEN s.revenue_net <= 0 THEN '<=0' ELSE '>0' END AS revenue_cat
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
    WHERE s.subid IN (SELECT subid FROM engagement)
), labelled AS (
    SELECT *, CASE WHEN trial_completed_TF = false THEN 1
                   WHEN trial_completed_TF AND refund_after_trial_TF IS NOT NULL
                        AND revenue_cat IS DISTINCT FROM '>0' THEN 1 ELSE 0 END AS label
    FROM base
)
SELECT subid, trial_completed_TF, refund_after_trial_TF, revenue_cat, label FROM labelled
