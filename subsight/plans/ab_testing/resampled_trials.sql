-- Ten trials of arm A against fresh 33-row samples of the no-trial arm.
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
), arm_a AS (
    SELECT floor((200 * sum((revenue_cat = '>0' AND coalesce(trial_completed_TF, false))::INT) + count(*))
                 / (2 * count(*))) / 100.0 AS p_a
    FROM base WHERE num_trial_days = 14 AND plan_type = 'base_uae_14_day_trial' AND retarget_TF
), arm_b AS (
    SELECT subid, (revenue_cat = '>0')::INT AS converted FROM base WHERE num_trial_days = 0
), draws AS (
    SELECT t.trial, b.subid, b.converted,
           ('0x' || substr(md5('trial' || t.trial::VARCHAR || ':' || b.subid::VARCHAR), 1, 8))::BIGINT
               / 4294967296.0 AS u
    FROM arm_b b, (SELECT range::INT AS trial FROM range(1, 11)) t
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trial ORDER BY u, subid) AS rk FROM draws)
    WHERE rk <= 33
), per_trial AS (
    SELECT t.trial, count(p.subid) AS n_b, coalesce(sum(p.converted), 0)::BIGINT AS conv_b
    FROM (SELECT range::INT AS trial FROM range(1, 11)) t LEFT JOIN picked p ON p.trial = t.trial
    GROUP BY t.trial
), rated AS (
    SELECT per_trial.*, CASE WHEN n_b > 0 THEN floor((200 * conv_b + n_b) / (2 * n_b)) / 100.0 END AS p_b, p_a
    FROM per_trial, arm_a
), z AS (
    SELECT *, round(CASE WHEN n_b > 0 AND p_a * (1 - p_a) > 0
                         THEN (p_b - p_a) / sqrt(p_a * (1 - p_a) / n_b) END, 2) AS z
    FROM rated
)
SELECT trial, n_b, conv_b, p_b, z, z > 1.959964 AS reject FROM z
