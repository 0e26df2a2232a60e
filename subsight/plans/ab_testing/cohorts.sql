-- Experiment arms: every base row once per experiment whose arm it falls in.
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
), tagged AS (
    SELECT 'trial_length' AS experiment,
           CASE WHEN num_trial_days = 14 AND plan_type = 'base_uae_14_day_trial' AND retarget_TF THEN 'A'
                WHEN num_trial_days = 0 THEN 'B' END AS arm,
           subid,
           CASE WHEN num_trial_days = 14 AND plan_type = 'base_uae_14_day_trial' AND retarget_TF
                THEN (revenue_cat = '>0' AND coalesce(trial_completed_TF, false))::INT
                ELSE (revenue_cat = '>0')::INT END AS converted
    FROM base
    UNION ALL
    SELECT 'price_tier',
           CASE WHEN plan_type = 'base_uae_14_day_trial' AND NOT retarget_TF THEN 'A'
                WHEN plan_type = 'high_uae_14_day_trial' AND NOT retarget_TF THEN 'B' END,
           subid,
           (revenue_cat = '>0' AND coalesce(trial_completed_TF, false))::INT
    FROM base
)
SELECT experiment, arm, subid, converted FROM tagged WHERE arm IS NOT NULL
