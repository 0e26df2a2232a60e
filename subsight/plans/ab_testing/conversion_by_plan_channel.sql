-- Conversion per plan and acquisition channel over subscribers with a first service record.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn
        FROM service_records)
    WHERE rn = 1
), j AS (
    SELECT s.plan_type, s.attribution_technical,
           coalesce(NOT (s.revenue_net <= 0), true)
             AND (NOT coalesce(f.num_trial_days > 0, false) OR coalesce(f.trial_completed_TF, false)) AS conv
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
)
SELECT plan_type, attribution_technical, count(*) AS subscribers,
       count(*) FILTER (WHERE conv) AS conversions,
       (count(*) FILTER (WHERE conv)) / count(*) AS rate
FROM j GROUP BY ALL
