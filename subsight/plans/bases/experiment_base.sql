-- Experiment base: UAE-plan subscribers (no '7' in the plan name) joined to
-- their first service record, with cleaned age and revenue class.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn
        FROM service_records)
    WHERE rn = 1
)
SELECT s.* REPLACE (CASE WHEN s.age > 0 AND s.age < 100 THEN s.age END AS age),
       f.customer_service_rep_id, f.num_trial_days, f.billing_channel,
       f.account_creation_date AS account_creation_date_svc, f.trial_completed_TF,
       f.revenue_net_1month, f.last_payment, f.next_payment, f.cancel_date, f.renew, f.row_seq,
       CASE WHEN s.revenue_net <= 0 THEN '<=0' ELSE '>0' END AS revenue_cat
FROM subscribers s JOIN first_rec f ON s.subid = f.subid
WHERE contains(s.plan_type, 'uae') AND NOT contains(s.plan_type, '7')
