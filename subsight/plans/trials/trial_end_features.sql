-- Usage of each trial subscriber that had arrived by the end of the trial, with the later outcome.
WITH first_rec AS (
    SELECT * FROM service_records QUALIFY row_number() OVER (PARTITION BY subid ORDER BY row_seq) = 1
)
SELECT s.subid, s.trial_end_date, s.plan_type, s.attribution_technical, s.retarget_TF,
       count(e.subid) AS duration, max(e.date) AS last_date,
       coalesce(sum(e.app_opens), 0)::BIGINT AS appopen_count, coalesce(sum(e.cust_service_mssgs), 0)::BIGINT AS msg_count,
       coalesce(sum(e.num_videos_completed), 0)::BIGINT AS vd_complt_count,
       coalesce(sum(e.num_videos_more_than_30_seconds), 0)::BIGINT AS vd_30s_count,
       coalesce(sum(e.num_videos_rated), 0)::BIGINT AS vd_rated_count,
       coalesce(sum(e.num_series_started), 0)::BIGINT AS srs_start_count,
       any_value(CASE WHEN f.trial_completed_TF = false THEN 1
                      WHEN f.trial_completed_TF AND s.refund_after_trial_TF IS NOT NULL AND s.revenue_net <= 0 THEN 1
                      ELSE 0 END) AS label
FROM subscribers s JOIN first_rec f ON f.subid = s.subid
LEFT JOIN engagement e ON e.subid = s.subid AND e.ingested_at <= s.trial_end_date
WHERE s.trial_end_date IS NOT NULL
GROUP BY s.subid, s.trial_end_date, s.plan_type, s.attribution_technical, s.retarget_TF
