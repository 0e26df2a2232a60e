-- Size, mean and standardised difference of both arms per experiment and covariate.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), base AS (
    SELECT s.* REPLACE (CASE WHEN s.age > 0 AND s.age < 100 THEN s.age END AS age), f.num_trial_days
    FROM subscribers s JOIN first_rec f ON s.subid = f.subid
    WHERE contains(s.plan_type, 'uae') AND NOT contains(s.plan_type, '7')
), tagged AS (
    SELECT 'trial_length' AS experiment,
           CASE WHEN num_trial_days = 14 AND plan_type = 'base_uae_14_day_trial' AND retarget_TF THEN 'A'
                WHEN num_trial_days = 0 THEN 'B' END AS arm, * FROM base
    UNION ALL
    SELECT 'price_tier',
           CASE WHEN plan_type = 'base_uae_14_day_trial' AND NOT retarget_TF THEN 'A'
                WHEN plan_type = 'high_uae_14_day_trial' AND NOT retarget_TF THEN 'B' END, * FROM base
), long AS (
    SELECT experiment, arm, 'age' AS covariate, age::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
    UNION ALL
    SELECT experiment, arm, 'weekly_consumption_hour' AS covariate, weekly_consumption_hour::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
    UNION ALL
    SELECT experiment, arm, 'num_weekly_services_utilized' AS covariate, num_weekly_services_utilized::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
    UNION ALL
    SELECT experiment, arm, 'num_ideal_streaming_services' AS covariate, num_ideal_streaming_services::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
    UNION ALL
    SELECT experiment, arm, 'male_TF' AS covariate, male_TF::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
    UNION ALL
    SELECT experiment, arm, 'retarget_TF' AS covariate, retarget_TF::DOUBLE AS v FROM tagged WHERE arm IS NOT NULL
), stats AS (
    SELECT experiment, covariate,
           count(v) FILTER (arm = 'A') AS n_a, count(v) FILTER (arm = 'B') AS n_b,
           avg(v) FILTER (arm = 'A') AS mean_a, avg(v) FILTER (arm = 'B') AS mean_b,
           sqrt((var_samp(v) FILTER (arm = 'A') + var_samp(v) FILTER (arm = 'B')) / 2) AS spread
    FROM long GROUP BY experiment, covariate
)
SELECT experiment, covariate, n_a, n_b, mean_a, mean_b, (mean_b - mean_a) / nullif(spread, 0) AS std_diff FROM stats
