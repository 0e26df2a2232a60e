-- Price-tier test: base UAE plan (A) against high UAE plan (B), neither retargeted.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn
        FROM service_records)
    WHERE rn = 1
), base AS (
    SELECT s.plan_type, s.retarget_TF, f.num_trial_days, f.trial_completed_TF,
           CASE WHEN s.revenue_net <= 0 THEN '<=0' ELSE '>0' END AS revenue_cat
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
    WHERE contains(s.plan_type, 'uae') AND NOT contains(s.plan_type, '7')
), counts AS (
    SELECT
        count(*) FILTER (WHERE plan_type = 'base_uae_14_day_trial' AND NOT retarget_TF) AS n_a,
        count(*) FILTER (WHERE plan_type = 'base_uae_14_day_trial' AND NOT retarget_TF
                           AND revenue_cat = '>0' AND trial_completed_TF) AS conv_a,
        count(*) FILTER (WHERE plan_type = 'high_uae_14_day_trial' AND NOT retarget_TF) AS n_b,
        count(*) FILTER (WHERE plan_type = 'high_uae_14_day_trial' AND NOT retarget_TF
                           AND revenue_cat = '>0' AND trial_completed_TF) AS conv_b
    FROM base
), rates AS (
    SELECT *,
        CASE WHEN n_a > 0 THEN floor((200 * conv_a + n_a) / (2 * n_a)) / 100.0 END AS p_a,
        CASE WHEN n_b > 0 THEN floor((200 * conv_b + n_b) / (2 * n_b)) / 100.0 END AS p_b
    FROM counts
), stats AS (
    SELECT *,
        CASE WHEN n_b > 0 AND p_a * (1 - p_a) > 0 THEN (p_b - p_a) / sqrt(p_a * (1 - p_a) / n_b) END AS z
    FROM rates
)
SELECT n_a, conv_a, p_a, n_b, conv_b, p_b, z, 1.959964::DOUBLE AS z_alpha, z > 1.959964 AS reject,
    CASE WHEN p_b <> p_a THEN
        power(1.959964 * sqrt(2 * ((p_a + p_b) / 2) * (1 - (p_a + p_b) / 2))
              + 0.841621 * sqrt(p_a * (1 - p_a) + p_b * (1 - p_b)), 2) / power(p_b - p_a, 2)
    END AS sample_size
FROM stats
