-- Every engagement row with its subscriber's row count, totals and means (nulls as 0).
SELECT *,
    count(*) OVER w AS sub_rows,
    sum(coalesce(app_opens, 0)) OVER w AS appopen_sum, avg(coalesce(app_opens, 0)) OVER w AS appopen_avg,
    sum(coalesce(cust_service_mssgs, 0)) OVER w AS msg_sum, avg(coalesce(cust_service_mssgs, 0)) OVER w AS msg_avg,
    sum(coalesce(num_videos_completed, 0)) OVER w AS vd_complt_sum,
    avg(coalesce(num_videos_completed, 0)) OVER w AS vd_complt_avg,
    sum(coalesce(num_videos_more_than_30_seconds, 0)) OVER w AS vd_30s_sum,
    avg(coalesce(num_videos_more_than_30_seconds, 0)) OVER w AS vd_30s_avg,
    sum(coalesce(num_videos_rated, 0)) OVER w AS vd_rated_sum, avg(coalesce(num_videos_rated, 0)) OVER w AS vd_rated_avg,
    sum(coalesce(num_series_started, 0)) OVER w AS srs_start_sum,
    avg(coalesce(num_series_started, 0)) OVER w AS srs_start_avg
FROM engagement
WINDOW w AS (PARTITION BY subid)
