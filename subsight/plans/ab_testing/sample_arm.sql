-- 33 no-trial rows with the smallest md5-based draw for salt 'trial1', ties by subid.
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
)
SELECT subid, u, converted FROM (
    SELECT subid,
           ('0x' || substr(md5('trial1:' || subid::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u,
           (revenue_cat = '>0')::INT AS converted
    FROM base WHERE num_trial_days = 0)
ORDER BY u, subid LIMIT 33
