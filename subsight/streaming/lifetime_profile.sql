-- Lifetime engagement features per subscriber (missing measures as 0).
SELECT subid, count(*) AS duration, count(*) AS active_days, 1.0::DOUBLE AS active_pct,
       sum(coalesce(app_opens, 0))::BIGINT AS appopen_count, avg(coalesce(app_opens, 0)) AS appopen_avg,
       sum(coalesce(cust_service_mssgs, 0))::BIGINT AS msg_count, avg(coalesce(cust_service_mssgs, 0)) AS msg_avg,
       sum(coalesce(num_videos_completed, 0))::BIGINT AS vd_complt_count,
       avg(coalesce(num_videos_completed, 0)) AS vd_complt_avg,
       sum(coalesce(num_videos_more_than_30_seconds, 0))::BIGINT AS vd_30s_count,
       avg(coalesce(num_videos_more_than_30_seconds, 0)) AS vd_30s_avg,
       sum(coalesce(num_videos_rated, 0))::BIGINT AS vd_rated_count, avg(coalesce(num_videos_rated, 0)) AS vd_rated_avg,
       sum(coalesce(num_series_started, 0))::BIGINT AS srs_start_count,
       avg(coalesce(num_series_started, 0)) AS srs_start_avg,
       strftime(min(date), '%B') AS start_month, strftime(max(date), '%B') AS end_month
FROM engagement GROUP BY subid
